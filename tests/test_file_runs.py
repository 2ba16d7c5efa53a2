"""Tests that pipelines produce the same results from CSV input as from Parquet input."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starsieve.cars import jobs as cars
from starsieve.exams import layout
from starsieve.exams import jobs as exams
from starsieve.hiring.ingest import SOURCE_COLUMNS
from starsieve.operators.profiling import compute_value_shares
from starsieve.plans.car_warehouse import run_car_sources
from starsieve.plans.hiring_reporting import run_hiring_files
from starsieve.plans.retail_batch import run_retail_files
from starsieve.retail import reports, staging
from starsieve.sources.delimited import COMMA_SEPARATED, SEMICOLON_SEPARATED
from starsieve.sources.inputs import read_table
from tests.helpers import assert_same_rows, to_records
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def shipped(odd, tmp_path_factory):
    """Return the edge-case tables with empty strings as nulls, as after a CSV round trip.

    The offers table is replaced with the extracted offer cards.
    """
    cards = odd.expected("cars/offer_cards").sort_by(
        [("page_id", "ascending"), ("card_no", "ascending")]
    )

    def transform(name, rows):
        if name == "new_car_prices":
            return [
                card | {"offer_id": index}
                for index, card in enumerate(to_records(cards))
            ]
        return [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]

    return write_tables(Path(odd.dir), tmp_path_factory.mktemp("shipped"), transform)


def test_hiring_pipeline_loads_reporting_store_with_stable_ids(
    spark, shipped, out, tmp_path
):
    applications_df = read_table(spark, shipped.dir, "candidates")
    source_df = applications_df.repartitionByRange(3, "candidate_id")
    source_df = source_df.sortWithinPartitions("candidate_id")
    SEMICOLON_SEPARATED.write(
        source_df.drop("candidate_id").toDF(*SOURCE_COLUMNS), f"{tmp_path}/in"
    )
    ids = sorted(row["candidate_id"] for row in to_records(applications_df))
    expected = to_records(shipped.expected("hiring/clean_candidates"))
    for row in expected:
        row["id"] = ids.index(row.pop("candidate_id")) + 1
    for _ in range(2):
        assert_same_rows(
            run_hiring_files(spark, f"{tmp_path}/in", out.root.uri), expected
        )
    assert out.latest("reports/hires_by_breakdown") and out.latest(
        "reports/hires_by_country_and_year"
    )


def test_car_pipeline_enriches_listings_with_offer_card_prices(
    spark, shipped, out, tmp_path
):
    COMMA_SEPARATED.write(cars.read_listings(spark, shipped.dir), f"{tmp_path}/in")
    surrogate_keys = ("listing_sk", "brand_id", "model_id", "location_id")
    expected = to_records(cars.snowflake_load(spark, shipped.dir).drop(*surrogate_keys))
    assert any(row["price_clean"] for row in expected)
    for _ in range(2):
        stored_df = run_car_sources(spark, f"{tmp_path}/in", shipped.dir, out.root.uri)
        assert_same_rows(stored_df.drop(*surrogate_keys), expected)
    overview_df = cars.warehouse_reports(spark, "no such folder", out.root.uri)
    assert_same_rows(overview_df, shipped.expected("cars/market_overview"))


@pytest.fixture
def retail_files(spark, shipped, tmp_path):
    """Write the five retail sources as CSV and return their directory."""
    for name, columns in staging.SOURCE_COLUMNS.items():
        df = staging.read_source(spark, shipped.dir, name)
        if name == staging.MESSAGES_TABLE:
            df = df.repartitionByRange(4, "row_id").sortWithinPartitions("row_id")
        COMMA_SEPARATED.write(df.select(*columns), f"{tmp_path}/in/{name}.csv")
    return f"{tmp_path}/in"


def test_retail_pipeline_loads_files_without_row_ids(spark, shipped, out, retail_files):
    stored_df = run_retail_files(spark, retail_files, out.root.uri)
    assert_same_rows(stored_df, shipped.expected("retail/transaction_facts"))
    assert_same_rows(
        out.warehouse().read("daily_totals"), shipped.expected("retail/daily_totals")
    )
    assert len(out.root.glob("reports/[a-z]*")) == 9


def test_retail_reports_share_fact_table_scan(
    spark, shipped, out, retail_files, monkeypatch
):
    inputs_per_write = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            inputs_per_write.append(set(writer._df.inputFiles()))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    fact_df = run_retail_files(spark, retail_files, out.root.uri)
    # One scan each: daily totals, export, monthly customers, regional customers, shared aggregate.
    assert inputs_per_write.count(set(fact_df.inputFiles())) == 5

    standalone_reports = [
        ("currency_mix", "currency_mix", compute_value_shares(fact_df, "currency")),
        ("top_regions", "top_regions", reports.top_regions(fact_df)),
        ("rare_pairs", "rare_pairs", reports.rare_pairs(fact_df)),
        ("category_tickets", "ticket_sizes", reports.ticket_sizes(fact_df)),
    ]
    for name, query_name, report_df in standalone_reports:
        exported_df = out.read_csv(f"reports/{name}", report_df.schema)
        assert_same_rows(exported_df, shipped.expected(f"retail/{query_name}"))
