"""The table of fetched web pages: one row per fetch, with null ``html`` if it failed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.sources.inputs import read_table, repartition_small_input

PAGE_SCHEMA = (
    "page_id bigint, url string, page_kind string, fetched_at timestamp, html string"
)

# Use small partitions: HTML parsing costs far more per byte than column expressions do.
_BYTES_PER_TASK = 128 * 1024


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scraped pages, including failed fetches."""
    return read_table(spark, data_dir, "scraped_pages", PAGE_SCHEMA)


def filter_successful_fetches(pages: DataFrame, page_filter: Column | str) -> DataFrame:
    """Return successful fetches matching a page kind or predicate, repartitioned for parsing if needed."""
    predicate = (
        F.col("page_kind") == page_filter
        if isinstance(page_filter, str)
        else page_filter
    )
    return repartition_small_input(
        pages.where(predicate & F.isnotnull("html")).drop("page_kind"), _BYTES_PER_TASK
    )
