"""End-to-end job tests for the code paths used only on large datasets.

Hot keys are salted, and only the bounded lists of hot keys and offsets are broadcast.
"""

import pytest

from starsieve.cars import jobs as cars
from starsieve.context import jobs as context
from starsieve.exams import jobs as exams
from starsieve.hiring import jobs as hiring
from starsieve.retail import jobs as retail
from tests.helpers import get_physical_plan

REFERENCE_QUERIES = {
    cars.clean_load: "cars/clean_listings",
    cars.pagination_walk: "cars/list_walks",
    context.town_extract: "context/town_populations",
    exams.score_boxes: "exams/score_boxes",
    exams.warehouse_sql: "exams/school_type_trend",
    hiring.duplicate_emails: "hiring/repeated_applications",
    retail.fact_load: "retail/transaction_facts",
    retail.rejected_rows: "retail/rejected_messages",
    retail.rolling_rows: "retail/smoothed_rows",
}


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (cars.mileage_by_year, "price_usd"),
        (hiring.dashboard, "first_name"),
        (retail.currency_mix, "amount"),
        (retail.top_regions, "received_at"),
    ],
)
def test_deduplication_does_not_prevent_column_pruning(
    spark, settings, tiny, job, unread
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    assert unread not in get_physical_plan(job(spark, tiny.dir))
