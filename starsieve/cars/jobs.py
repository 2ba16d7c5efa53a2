"""Jobs for used-car listings and new-car offers."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.cars import extract, listings, pricing, publishing, reports, snowflake
from starsieve.cars.deliveries import AdvertWarehouse
from starsieve.cars.rules import LISTING_SUITE, WAREHOUSE_CONSTRAINTS
from starsieve.operators import profiling
from starsieve.sources.inputs import read_table, repartition_small_input
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.pages import read_pages
from starsieve.sources.scratch import materialize

BRAND_QUARTERS_SQL = """
    SELECT brand, calendar_year, calendar_quarter, count(*) AS total_listings
    FROM fact_listings
    JOIN dim_model USING (model_id)
    JOIN dim_brand USING (brand_id)
    JOIN dim_date USING (date_id)
    GROUP BY brand, calendar_year, calendar_quarter
"""


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings table."""
    return read_table(spark, data_dir, "car_listings", listings.RAW_SCHEMA)


def _read_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.clean(read_listings(spark, data_dir))


def _read_latest_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return listings.get_latest_listings(_read_clean_listings(spark, data_dir), *columns)


def _materialize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(offer_prices(spark, data_dir))


def _build_enriched_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Build the enriched listings, caching fuzzy matches for later runs if ``out_dir`` is set."""
    cleaned = listings.clean(repartition_small_input(read_listings(spark, data_dir)))
    brands = brand_country_extract(spark, data_dir)
    match_cache = (
        OutputFolder(spark, out_dir).warehouse("offer_matches") if out_dir else None
    )
    return pricing.enrich(
        cleaned, _materialize_prices(spark, data_dir), brands, match_cache
    )


def _prepare_warehouse_output(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> OutputFolder:
    out = OutputFolder(spark, out_dir)
    if not out.warehouse().exists(snowflake.FACT_TABLE):
        publishing.load_warehouse(
            materialize(_build_enriched_listings(spark, data_dir, out_dir)), out
        )
    return out


def ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Overwrite the raw table with the listing files in ``data_dir``."""
    working_store = OutputFolder(spark, out_dir).warehouse("working")
    return listings.ingest_listing_files(data_dir, working_store, line_breaks)


def clean_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse listing dates, normalise text columns, flag duplicates and publish the table."""
    out = OutputFolder(spark, out_dir)
    raw = repartition_small_input(read_listings(spark, data_dir))
    return listings.publish_clean(raw, out.warehouse("working"), out)


def brand_country_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand-to-country lookup from fetched magazine pages."""
    return extract.extract_brand_countries(read_pages(spark, data_dir))


def price_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, price and link from every offer card in the fetched price lists."""
    return extract.extract_offer_cards(read_pages(spark, data_dir)).drop("fetched_at")


def pagination_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each price list's links to recover its page order and find where pagination stops."""
    return extract.follow_pagination(read_pages(spark, data_dir))


def offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the scraped new-car offers into one numeric price and currency per title."""
    schema = "offer_id bigint, title string, price_raw string"
    return pricing.price_list(read_table(spark, data_dir, "new_car_prices", schema))


def edit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest title by edit distance for each brand and model without an exact match."""
    return pricing.match_by_edit_distance(
        _read_clean_listings(spark, data_dir), _materialize_prices(spark, data_dir)
    )


def weighted_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched brand and model to a title, tolerating extra words and typos."""
    return pricing.match_by_weighted_score(
        _read_clean_listings(spark, data_dir), _materialize_prices(spark, data_dir)
    )


def price_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the listings enriched with brand country and new-car price."""
    enriched = _build_enriched_listings(spark, data_dir, out_dir)
    return publishing.publish_enriched(enriched, OutputFolder(spark, out_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of listings with an exact title match, a fuzzy match and no match."""
    priced = pricing.with_new_price(
        _read_clean_listings(spark, data_dir), _materialize_prices(spark, data_dir)
    )
    return profiling.compute_value_shares(priced, "match_kind")


def quality_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the curated listings and run non-blocking data quality checks."""
    enriched = _build_enriched_listings(spark, data_dir, out_dir)
    report = publishing.publish_curated(enriched, OutputFolder(spark, out_dir))
    return report.as_frame(spark).drop("critical", "observed_value")


def quality_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten listings that violate each rule, to help debug validation failures."""
    priced = pricing.with_new_price(
        _read_clean_listings(spark, data_dir), _materialize_prices(spark, data_dir)
    )
    projected = priced.select(
        "row_id", "listing_id", "model", "model_year", "price_clean", "currency"
    )
    return LISTING_SUITE.first_offenders(materialize(projected), "row_id")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings that would violate the warehouse's not-null, unique and length constraints."""
    enriched = pricing.with_country(
        _read_clean_listings(spark, data_dir), brand_country_extract(spark, data_dir)
    )
    with_key = enriched.withColumn("listing_key", listings.listing_key())
    audit = WAREHOUSE_CONSTRAINTS.audit(with_key, "row_id")
    return audit.withColumnRenamed("rule_name", "constraint_name")


def snowflake_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the used-car warehouse, quarantining listings with a null id, brand or model."""
    out = OutputFolder(spark, out_dir)
    publishing.load_warehouse(
        materialize(_build_enriched_listings(spark, data_dir, out_dir)), out
    )
    return snowflake.read_snowflake(out.warehouse())


def warehouse_upsert(
    spark: SparkSession, data_dir: str, out_dir: str, year: int | None = None
) -> DataFrame:
    """Upsert the batch in ``data_dir`` into the advert warehouse, preserving surrogate keys."""
    warehouse = AdvertWarehouse(OutputFolder(spark, out_dir).warehouse("adverts"))
    warehouse.merge(_read_clean_listings(spark, data_dir), year)
    return warehouse.read()


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sql: str = BRAND_QUARTERS_SQL,
) -> DataFrame:
    """Run SQL against the warehouse tables by name, loading them first if they do not exist."""
    return _prepare_warehouse_output(spark, data_dir, out_dir).warehouse().sql(sql)


def warehouse_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the standard reports from the warehouse, loading it first if needed."""
    out = _prepare_warehouse_output(spark, data_dir, out_dir)
    overview = reports.market_overview(snowflake.read_for_reports(out.warehouse()))
    return out.write_csv("reports/car_market", overview)


def date_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the listing dates and write it as Parquet."""
    dates = snowflake.build_date_dimension(
        _read_latest_listings(spark, data_dir, "listing_date")
    )
    return OutputFolder(spark, out_dir).write_parquet(snowflake.DATE_TABLE, dates)


def brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by listing count and compute their mean asking price."""
    return reports.brand_ranking(
        _read_latest_listings(spark, data_dir, "brand", "price_usd")
    )


def price_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean asking prices by fuel and by transmission."""
    return reports.price_by_feature(
        _read_latest_listings(spark, data_dir, "fuel", "transmission", "price_usd")
    )


def mileage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mileage by model year."""
    return reports.mileage_by_year(
        _read_latest_listings(spark, data_dir, "model_year", "mileage_km")
    )


def listings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by the brand's country of origin."""
    facts = _read_latest_listings(spark, data_dir, "brand")
    brands = brand_country_extract(spark, data_dir)
    return reports.listings_by_country(pricing.with_country(facts, brands))
