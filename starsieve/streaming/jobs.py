"""Incremental jobs that ingest the files added to an input table's folder since the last run."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.retail.jobs import read_lookups
from starsieve.retail.staging import MESSAGES_TABLE
from starsieve.sources.inputs import table_path
from starsieve.sources.outputs import OutputFolder
from starsieve.streaming.cars import PriceFeed
from starsieve.streaming.exams import ExamQualityFeed
from starsieve.streaming.retail import DailyTotalsFeed, FactFeed


def retail_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new transaction messages into the fact table."""
    folder = OutputFolder(spark, out_dir).root / "retail_facts"
    return FactFeed(folder, read_lookups(spark, data_dir)).drain(
        table_path(data_dir, MESSAGES_TABLE)
    )


def retail_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily paid totals from new transaction messages."""
    folder = OutputFolder(spark, out_dir).root / "retail_totals"
    feed = DailyTotalsFeed(folder, read_lookups(spark, data_dir))
    return feed.drain(table_path(data_dir, MESSAGES_TABLE))


def exam_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine new exam results, and keep running counts per period."""
    feed = ExamQualityFeed(OutputFolder(spark, out_dir).root / "exam_quality")
    return feed.drain(table_path(data_dir, "exam_results"))


def car_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the new-car price list from newly fetched pages."""
    feed = PriceFeed(OutputFolder(spark, out_dir).root / "car_prices")
    return feed.drain(table_path(data_dir, "scraped_pages"))
