"""Retail batch pipeline, from staging through to the profiling reports."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.ordering import add_row_numbers_in_file_order
from starsieve.operators.profiling import compute_value_shares
from starsieve.plans.stages import run_stages
from starsieve.retail import facts, reports, staging
from starsieve.retail.profile import profile_exports
from starsieve.session import run_concurrently
from starsieve.sources.files import Location
from starsieve.sources.inputs import repartition_small_input
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.scratch import materialize


def _read_staged(out: OutputFolder, name: str) -> DataFrame:
    return out.read_parquet(f"staging/{name}")


def _extract(data_dir: str, out: OutputFolder) -> None:
    read_table = partial(staging.read_source, out.spark, data_dir)
    staging.stage_tables(
        {name: read_table(name) for name in staging.TABLE_SCHEMAS}, out
    )


def _transform(out: OutputFolder) -> None:
    messages_df = _read_staged(out, staging.MESSAGES_TABLE)
    # Each read lists files and runs a schema inference job, so reuse it for validation and joins.
    lookups = facts.Lookups(cache(partial(_read_staged, out))).for_messages(messages_df)
    lookups.require_unique_keys()
    sales_df = facts.build_transactions(
        repartition_small_input(messages_df), *facts.SALE_COLUMNS
    )
    fact_df = out.write_parquet(f"staging/{facts.FACT_TABLE}", lookups.enrich(sales_df))
    out.write_parquet(f"staging/{facts.DAILY_TABLE}", facts.daily_totals(fact_df))


def _load(out: OutputFolder) -> None:
    """Commit the staged fact and daily tables to the warehouse together, then export as CSV."""
    warehouse = out.warehouse()
    schemas = {
        facts.FACT_TABLE: facts.FACT_SCHEMA,
        facts.DAILY_TABLE: facts.DAILY_SCHEMA,
    }
    with warehouse.together():
        for name, schema in schemas.items():
            warehouse.adopt(
                name, schema, Location(out.spark, out.latest(f"staging/{name}"))
            )
    exports = (
        partial(out.write_csv, f"exports/{name}", warehouse.read(name))
        for name in schemas
    )
    run_concurrently(out.spark, exports)


def _build_category_reports(
    fact_df: DataFrame, tallied: bool = False
) -> dict[str, DataFrame]:
    return {
        "category_tickets": reports.ticket_sizes(fact_df, tallied),
        "rare_pairs": reports.rare_pairs(fact_df, tallied),
    }


def _profile(out: OutputFolder, categories: bool = True) -> None:
    """Write the profiling reports.

    Pass ``categories=False`` to defer the category reports to ``_report`` and reuse its scan.
    """
    fact_df = out.warehouse().read(facts.FACT_TABLE)
    tables = {
        "monthly_customers": reports.monthly_customers(
            reports.count_active_customers(fact_df)
        )
    }
    if categories:
        tables |= _build_category_reports(fact_df)
    run_concurrently(
        out.spark, [partial(out.write_reports, tables), partial(profile_exports, out)]
    )


def _report(out: OutputFolder) -> None:
    fact_df, daily_df = map(
        out.warehouse().snapshot().read, (facts.FACT_TABLE, facts.DAILY_TABLE)
    )
    aggregated_df = materialize(reports.aggregate_facts(fact_df))
    out.write_reports(
        {
            **_build_category_reports(aggregated_df, tallied=True),
            "currency_mix": compute_value_shares(
                aggregated_df, "currency", weight="n_facts"
            ),
            "top_regions": reports.top_regions(aggregated_df),
            "regional_customers": reports.count_active_customers(fact_df).where(
                "breakdown = 'region'"
            ),
            "weekly_trend": reports.weekly_trend(daily_df),
        }
    )


def run_retail_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage, transform, load and profile the retail tables; return the stored daily totals."""
    out = OutputFolder(spark, out_dir)
    run_stages(
        out.root / "runs" / "retail_batch",
        {
            "extract": partial(_extract, data_dir, out),
            "transform": partial(_transform, out),
            "load": partial(_load, out),
            "profile": partial(_profile, out),
        },
    )
    return out.warehouse().read(facts.DAILY_TABLE)


def run_retail_files(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Build the warehouse and all reports from the five CSV sources; return the stored fact table.

    Messages with the same transaction ID and timestamp are ordered by file name, then row position.
    """
    out = OutputFolder(spark, out_dir)

    def extract() -> None:
        sources = staging.read_source_files(spark, source_dir, line_breaks=line_breaks)
        messages_df = add_row_numbers_in_file_order(
            sources[staging.MESSAGES_TABLE], "row_id"
        )
        staging.stage_tables(sources | {staging.MESSAGES_TABLE: messages_df}, out)

    run_stages(
        out.root / "runs" / "retail_files",
        {
            "extract": extract,
            "transform": partial(_transform, out),
            "load": partial(_load, out),
            "profile": partial(_profile, out, categories=False),
            "report": partial(_report, out),
        },
    )
    return out.warehouse().read(facts.FACT_TABLE)
