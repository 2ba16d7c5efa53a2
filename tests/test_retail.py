"""Tests comparing retail jobs with reference SQL, and approximations with exact values."""

import pytest

from starsieve.operators.profiling import compute_value_shares
from starsieve.operators.quality import QualityError
from starsieve.retail import facts, jobs, profile, reports, staging
from starsieve.sources.delimited import COMMA_SEPARATED
from starsieve.sources.inputs import create_small_df
from tests.helpers import assert_same_rows, to_records

SQL_NAMES_BY_JOB = {
    jobs.fact_load: "retail/transaction_facts",
    jobs.profile_summary: "retail/export_profile",
    jobs.rejected_rows: "retail/rejected_messages",
    jobs.orphan_keys: "retail/orphan_keys",
    jobs.currency_mix: "retail/currency_mix",
    jobs.top_regions: "retail/top_regions",
    jobs.active_customers: "retail/active_customers",
    jobs.category_tickets: "retail/ticket_sizes",
    jobs.rare_pairs: "retail/rare_pairs",
    jobs.rolling_rows: "retail/smoothed_rows",
    jobs.weekly_trend: "retail/weekly_trend",
    jobs.amount_outliers: "retail/amount_outliers",
    jobs.amount_boxes: "retail/amount_boxes",
    jobs.amount_histograms: "retail/amount_histograms",
}


@pytest.mark.parametrize("job", SQL_NAMES_BY_JOB)
def test_jobs_match_reference_sql(spark, data, job):
    assert_same_rows(job(spark, data.dir), data.expected(SQL_NAMES_BY_JOB[job]))


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_reports_match_for_preaggregated_and_raw_facts(spark, copies):
    sales = [
        ("EU", "DE", "toys", "EUR", 1.5),
        ("EU", "DE", "toys", None, -4.0),
        (None, "DE", "toys", "EUR", 8.0),
        (None, None, "toys", "USD", 16.0),
        ("NA", None, None, "USD", 32.0),
        ("NA", "US", "cars", "USD", float("inf")),
        ("", "", "", "", None),
        (None, None, None, None, 64.0),
    ]
    schema = "region string, country string, category string, currency string, amount_usd double"
    fact_df = create_small_df(spark, sales * copies, schema)
    aggregated_df = reports.aggregate_facts(fact_df)
    for report in (reports.rare_pairs, reports.ticket_sizes):
        assert_same_rows(report(aggregated_df, tallied=True), report(fact_df))
    assert_same_rows(reports.top_regions(aggregated_df), reports.top_regions(fact_df))
    shares = compute_value_shares(aggregated_df, "currency", weight="n_facts")
    assert_same_rows(shares, compute_value_shares(fact_df, "currency"))


def test_approx_customer_counts_are_within_five_percent(spark, data):
    approx = jobs.active_customers_approx(spark, data.dir).toArrow()
    exact = data.expected("retail/exact_customers")
    assert_same_rows(
        approx.drop_columns("approx_customers"), exact.drop_columns("n_customers")
    )
    sort_keys = [(name, "ascending") for name in ("grain", "txn_month", "region")]
    estimates = approx.sort_by(sort_keys)["approx_customers"].to_pylist()
    assert estimates == pytest.approx(
        exact.sort_by(sort_keys)["n_customers"].to_pylist(), 0.05, 2
    )


def test_approx_density_error_is_within_one_percent_of_peak(spark, data):
    approx = jobs.amount_density_approx(spark, data.dir).toArrow()
    exact = data.expected("retail/exact_densities")
    assert_same_rows(approx.drop_columns("density"), exact.drop_columns("density"))
    for measure in ("amount", "amount_usd"):
        approx_density, exact_density = (
            [
                point["density"]
                for point in to_records(curve)
                if point["measure_name"] == measure
            ]
            for curve in (approx.sort_by("point_no"), exact.sort_by("point_no"))
        )
        assert min(approx_density) >= 0
        assert max(
            abs(a - b) for a, b in zip(approx_density, exact_density)
        ) <= 0.01 * max(exact_density)


def test_duplicate_lookup_key_fails_load_before_any_write(spark, out, altered):
    data = altered(exchange_rates={"currency": "USD"})
    with pytest.raises(QualityError, match="exchange_rates: 6 repeated"):
        jobs.fact_load(spark, data.dir, out.root.uri)
    assert not out.root.exists()


def test_fact_and_rejected_row_counts_reconcile_with_input(spark, odd, out):
    fact_count = jobs.fact_load(spark, odd.dir, out.root.uri).count()
    jobs.rejected_rows(spark, odd.dir, out.root.uri)
    rejection_counts = out.read_report("reports/rejections")
    assert len(rejection_counts) == 7
    messages = staging.read_source(spark, odd.dir, staging.MESSAGES_TABLE)
    assert fact_count + sum(rejection_counts.values()) == messages.count()
    assert (
        out.read_csv(f"exports/{facts.FACT_TABLE}", facts.FACT_SCHEMA).count()
        == fact_count
    )


@pytest.mark.parametrize(
    "ts", ["0001-01-01 00:00:00", "1582-10-10T12:00:00Z", "9999/12/31 23:59"]
)
def test_sales_with_boundary_timestamps_are_stored_and_exported(spark, altered, ts):
    data = altered(retail_transactions={"ts": ts})
    for job in (jobs.fact_load, jobs.profile_summary):
        assert_same_rows(job(spark, data.dir), data.expected(SQL_NAMES_BY_JOB[job]))


def test_profile_detects_corrupted_export(spark, tiny, out):
    fact_df = jobs.fact_load(spark, tiny.dir)
    # Simulate corruption: duplicate three fact rows and give the copies unparseable timestamps.
    invalid_df = fact_df.limit(3).withColumn("ts", fact_df.status)
    corrupted_df = fact_df.withColumn("ts", fact_df.ts.cast("string")).unionByName(
        invalid_df
    )
    out.write_csv(f"exports/{facts.FACT_TABLE}", corrupted_df)
    out.write_csv(f"exports/{facts.DAILY_TABLE}", facts.daily_totals(fact_df))
    profile.profile_exports(out)
    summary = out.read_report(profile.SUMMARY_REPORT)
    assert summary["fact_shape"] == [fact_df.count() + 3, 13]
    assert (summary["duplicates_txn_id"], summary["invalid_ts"]) == (3, 3)
    assert (
        list(summary["top_nulls"].values())
        == sorted(summary["top_nulls"].values())[::-1]
    )


@pytest.mark.parametrize(
    ("mode", "nulled"), [("keep_na", [""]), ("na_is_null", ["", "NA"])]
)
def test_staging_preserves_values_except_null_tokens(
    spark, odd, out, folder, mode, nulled
):
    sources = {
        name: staging.read_source(spark, odd.dir, name).select(*columns)
        for name, columns in staging.SOURCE_COLUMNS.items()
    }
    for name, df in sources.items():
        COMMA_SEPARATED.write(df, (folder / f"{name}.csv").uri)
    staging.stage_tables(staging.read_source_files(out.spark, folder.uri), out)
    staging.stage_tables(staging.read_source_files(out.spark, folder.uri, mode), out)
    for name, df in sources.items():
        assert_same_rows(out.read_parquet(f"staging/{name}"), df.replace(nulled, None))
