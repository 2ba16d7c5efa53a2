"""Tests that streaming jobs match batch results regardless of micro-batch splits and restarts."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starsieve.exams.jobs import read_exams
from starsieve.retail.facts import Lookups
from starsieve.retail.jobs import read_lookups
from starsieve.retail.staging import MESSAGES_TABLE, TABLE_SCHEMAS, read_source
from starsieve.sources.inputs import create_small_df
from starsieve.sources.pages import read_pages
from starsieve.streaming.cars import PriceFeed
from starsieve.streaming.exams import ExamQualityFeed
from starsieve.streaming.retail import DailyTotalsFeed, FactFeed
from tests.helpers import assert_same_rows, to_sorted_tuples


def run_stream_with_crash(feed_factory, df, source_path):
    """Stream shuffled files, crash between the second batch's write and commit, then restart."""
    df.repartition(5).write.parquet(source_path)
    failing_feed = feed_factory()
    original_apply = failing_feed.apply

    def apply_then_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash")

    failing_feed.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_feed.drain(source_path, files_per_batch=1)
    feed = feed_factory()
    feed.drain(source_path, files_per_batch=2)
    return feed


def test_streaming_fact_table_matches_batch(spark, odd, folder, tmp_path):
    messages_df = read_source(spark, odd.dir, MESSAGES_TABLE)
    lookups = read_lookups(spark, odd.dir)
    feed = run_stream_with_crash(
        lambda: FactFeed(folder, lookups), messages_df, str(tmp_path / "in")
    )
    assert_same_rows(feed.result(), odd.expected("retail/winning_messages"))


def test_streaming_daily_totals_match_batch(spark, odd, folder, tmp_path):
    messages_df = read_source(spark, odd.dir, MESSAGES_TABLE)
    lookups = read_lookups(spark, odd.dir)
    source_path = str(tmp_path / "in")
    feed = run_stream_with_crash(
        lambda: DailyTotalsFeed(folder, lookups), messages_df, source_path
    )
    assert_same_rows(feed.result(), odd.expected("retail/daily_totals"))


@pytest.fixture
def arrive(spark, folder, tmp_path):
    """Return a function that streams (row_id, txn_id, day, amount, status) and returns totals."""
    tables = {
        "retail_customers": [("c", None, "NA")],
        "retail_products": [("p", "tools", None)],
        "exchange_rates": [("USD", "1")],
        "country_regions": [("NA", "NA")],
    }
    lookups = Lookups(
        lambda name: create_small_df(spark, tables[name], TABLE_SCHEMAS[name])
    )
    feed = DailyTotalsFeed(folder, lookups)

    def ingest_messages(*messages):
        now = datetime(2026, 1, 1, tzinfo=UTC)
        rows = [
            (
                row_id,
                txn_id,
                "c",
                "p",
                f"2025/03/{day:02d} 12:00",
                amount,
                "USD",
                status,
                now,
            )
            for row_id, txn_id, day, amount, status in messages
        ]
        source_path = str(tmp_path / "in")
        create_small_df(spark, rows, TABLE_SCHEMAS[MESSAGES_TABLE]).write.parquet(
            source_path, "append"
        )
        return to_sorted_tuples(
            feed.drain(source_path).select("txn_date", "total_usd", "n")
        )

    return ingest_messages


def test_retracting_large_amounts_leaves_no_rounding_error(arrive):
    amounts = ["5", "1" + "0" * 30, "1234567890123456", "1" + "0" * 400]
    assert arrive(
        *((9 + n, str(n), 9, amount, "paid") for n, amount in enumerate(amounts))
    )
    arrive((1, "1", 9, "1", "refunded"), (3, "3", 9, "1", "refunded"))
    assert arrive((2, "2", 9, "1", "refunded")) == [(date(2025, 3, 9), 5.0, 1)]


def test_late_higher_priority_message_retracts_previous_amount_exactly(arrive):
    large_amount = "99999999999999.9"
    oversized_amount = "1" + "0" * 30
    arrive(
        (5, "a", 9, "0.1", "paid"),
        (6, "b", 9, large_amount, "paid"),
        (7, "c", 9, oversized_amount, "paid"),
    )
    arrive((8, "d", 8, "3", "paid"), (9, "a", 10, "7", "paid"))
    late_messages = (
        (1, "b", 9, "1", "refunded"),
        (10, "c", 1, "2", "paid"),
        (11, "d", 1, None, "paid"),
    )
    totals = arrive(*late_messages)
    assert totals == [(date(2025, 3, 1), 2.0, 2), (date(2025, 3, 9), 0.1, 1)]


def test_each_streamed_exam_is_accepted_or_quarantined_exactly_once(
    spark, odd, folder, tmp_path
):
    exams_df = read_exams(spark, odd.dir)
    feed = run_stream_with_crash(
        lambda: ExamQualityFeed(folder), exams_df, str(tmp_path / "in")
    )
    expected_counts = odd.expected("streaming/exam_fault_counts")
    assert_same_rows(feed.result(), expected_counts)
    quarantined_df = feed.quarantine()
    assert_same_rows(
        feed.accepted().unionByName(quarantined_df.drop("faults")), exams_df
    )
    assert quarantined_df.where("size(faults) > 0").count() == sum(
        expected_counts["n_quarantined"].to_pylist()
    )


def test_latest_prices_use_fetch_time_not_arrival_order(
    spark, sample, folder, tmp_path
):
    pages_df = read_pages(spark, sample.dir)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    feed = run_stream_with_crash(
        lambda: PriceFeed(folder, 3), pages_df, str(tmp_path / "in")
    )
    assert len(folder.glob("progress/state/0/[0-9]*")) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    assert_same_rows(feed.result(), sample.expected("streaming/latest_prices"))
