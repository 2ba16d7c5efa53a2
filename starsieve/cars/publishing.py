"""Publish the enriched and curated listing tables and load the warehouse."""

from pyspark.sql import DataFrame

from starsieve.cars import listings, snowflake
from starsieve.cars.rules import LISTING_SUITE
from starsieve.operators import profiling
from starsieve.operators.quality import Report, Suite
from starsieve.session import run_concurrently
from starsieve.sources.outputs import OutputFolder

ENRICHED_TABLE = "listings_enriched"
CURATED_TABLE = "listings_curated"
QUARANTINE_TABLE = "listings_set_aside"


def publish_enriched(enriched: DataFrame, out: OutputFolder) -> DataFrame:
    """Write and export the enriched listings, and report row counts by match type."""
    stored = out.warehouse("working").write(ENRICHED_TABLE, enriched, "replace")
    match_counts, _ = run_concurrently(
        out.spark,
        [
            stored.groupBy("match_kind").count().collect,
            lambda: out.write_csv(f"staging/{ENRICHED_TABLE}", stored),
        ],
    )
    out.write_report("reports/price_matches", dict(match_counts))
    return stored


def publish_curated(enriched: DataFrame, out: OutputFolder) -> Report:
    """Write and export the curated listings, and run non-blocking data quality checks."""
    stored = out.warehouse("working").write(CURATED_TABLE, enriched, "replace")
    report, *_ = run_concurrently(
        out.spark,
        [
            lambda: Suite.load(LISTING_SUITE.save(out.root / "suites")).run(stored),
            lambda: out.write_csv(f"exports/{CURATED_TABLE}", stored),
            lambda: out.write_csv(
                "reports/listing_nulls", profiling.profile_nulls(stored)
            ),
        ],
    )
    out.write_report("reports/listing_validation", report.as_dict())
    return report


def load_warehouse(enriched: DataFrame, out: OutputFolder) -> None:
    """Load materialized enriched listings, quarantining those with a null id, brand or model."""
    out.write_parquet(QUARANTINE_TABLE, enriched.where(~listings.has_required_fields()))
    snowflake.load_snowflake(enriched, out.warehouse())
