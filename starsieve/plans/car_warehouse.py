"""Pipeline that builds the used-car warehouse from listing files and fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.cars import extract, listings, pricing, publishing, snowflake
from starsieve.plans.stages import run_stages
from starsieve.sources.outputs import OutputFolder
from starsieve.sources.pages import read_pages
from starsieve.sources.scratch import materialize


def run_car_sources(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Ingest and clean the listings, enrich them with offer card prices, then validate and load.

    ``data_dir`` contains the fetched pages. Returns the stored fact table joined to its dimensions.
    """
    out = OutputFolder(spark, out_dir)
    working_store = out.warehouse("working")

    def enrich_with_prices() -> None:
        pages_df = read_pages(spark, data_dir)
        clean_df = working_store.read(listings.CLEAN_TABLE)
        prices_df = materialize(
            pricing.build_price_list_from_cards(extract.extract_offer_cards(pages_df))
        )
        brands_df = extract.extract_brand_countries(pages_df)
        match_store = out.warehouse("card_matches")
        enriched_df = pricing.enrich(
            clean_df.drop("is_duplicate"), prices_df, brands_df, match_store
        )
        publishing.publish_enriched(enriched_df, out)

    stages = {
        "ingest": lambda: listings.ingest_listing_files(
            source_dir, working_store, line_breaks
        ),
        "clean": lambda: listings.publish_clean(
            working_store.read(listings.RAW_TABLE), working_store, out
        ),
        "price": enrich_with_prices,
        "curate": lambda: publishing.publish_curated(
            working_store.read(publishing.ENRICHED_TABLE), out
        ),
        "load": lambda: publishing.load_warehouse(
            working_store.read(publishing.CURATED_TABLE), out
        ),
    }
    run_stages(out.root / "runs" / "car_sources", stages)
    return snowflake.read_snowflake(out.warehouse())
