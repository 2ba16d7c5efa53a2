"""Tests for the hiring jobs. All names and emails are synthetic."""

import pytest

from starsieve.hiring import cleaning, ingest, jobs, reports
from starsieve.sources.inputs import create_small_df
from tests.helpers import assert_same_rows, to_sorted_tuples

REFERENCE_QUERIES = {
    jobs.clean_load: "hiring/clean_candidates",
    jobs.dashboard: "hiring/hires_by_breakdown",
    jobs.country_year_pivot: "hiring/hires_by_country_and_year",
    jobs.cleaning_summary: "hiring/cleaning_summary",
    jobs.duplicate_emails: "hiring/repeated_applications",
    jobs.date_formats: "hiring/date_forms",
    jobs.country_variants: "hiring/country_spellings",
    jobs.numeric_profile: "hiring/numeric_profile",
    jobs.null_profile: "hiring/null_profile",
    jobs.correlations: "hiring/correlations",
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_jobs_match_reference_sql(spark, data, job):
    assert_same_rows(job(spark, data.dir), data.expected(REFERENCE_QUERIES[job]))


def test_ids_follow_file_order_and_continue_across_loads(out, tmp_path):
    def write_csv(filename, *first_names):
        lines = [
            f"{first_name}; x ;;31/02/2020;NA;3;;;7.5;" for first_name in first_names
        ]
        (tmp_path / filename).write_text(
            "\n".join([";".join(ingest.SOURCE_COLUMNS), *lines])
        )
        return str(tmp_path / filename)

    warehouse = out.warehouse()
    ingest.ingest_application_files(
        [write_csv("2.csv", "c", "c"), write_csv("1.csv", "b", '"a;\nz"')], warehouse
    )
    stored = to_sorted_tuples(
        ingest.ingest_application_files(write_csv("0.csv", "d"), warehouse)
    )
    assert [row[:2] for row in stored] == [
        (1, "b"),
        (2, "a;\nz"),
        (3, "c"),
        (4, "c"),
        (5, "d"),
    ]
    assert stored[0][2:] == (" x ", None, "31/02/2020", "NA", 3, None, None, 7.5, None)


def test_clean_load_is_idempotent_and_reports_removed_duplicates(spark, odd, out):
    jobs.clean_load(spark, odd.dir, out.root.uri)
    row_count = jobs.clean_load(spark, odd.dir, out.root.uri).count()
    summary = odd.expected("hiring/cleaning_summary").to_pylist()[0]
    assert row_count == summary["rows_after"]
    assert (
        out.read_report("reports/hiring_cleaning")["repeats_removed"]
        == summary["rows_removed"]
    )


def test_hired_column_is_added_once_and_never_null(spark, out):
    scores = [(1, 7.0, 7.0), (2, 6.9, 9.0), (3, None, 9.0), (4, float("nan"), 9.0)]
    schema = "id int, code_challenge_score double, technical_interview_score double"
    out.warehouse("working").replace(
        "applications", create_small_df(spark, scores, schema)
    )
    for _ in range(2):
        flagged_df = jobs.add_hired_column(spark, out.root.uri, "applications")
        assert flagged_df.columns == ["id", *cleaning.SCORES, "hired"]
        assert to_sorted_tuples(flagged_df.select("id", "hired")) == [
            (1, 1),
            (2, 0),
            (3, 0),
            (4, 0),
        ]


def test_numeric_profile_of_all_missing_column_has_zero_count_and_null_statistics(
    spark,
):
    schema = ", ".join(f"{name} double" for name in reports.NUMERIC_COLUMNS)
    applications_df = create_small_df(spark, [(None, 5.0, float("nan"))], schema)
    profile = to_sorted_tuples(reports.numeric_profile(applications_df))
    assert profile[0] == ("code_challenge_score", 1, 0, 5.0, None, *[5.0] * 7, 0)
    assert [row[1:] for row in profile[1:]] == [(0, 1, *[None] * 9, 0)] * 2
