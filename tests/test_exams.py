"""Tests for the exam jobs against reference SQL, and for star schema invariants."""

from itertools import takewhile

import pytest

from starsieve.context.places import SpellingMap
from starsieve.exams import jobs, layout
from starsieve.operators.columns import MissingColumnsError
from starsieve.sources.inputs import read_table
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_records,
    to_sorted_tuples,
)

REFERENCE_QUERIES = {
    jobs.typed_table: "exams/typed_exams",
    jobs.cleaning_report: "exams/cleaning_balance",
    jobs.enriched_null_profile: "exams/enriched_gaps",
    jobs.null_profile: "exams/gap_ranking",
    jobs.value_inventory: "exams/value_inventory",
    jobs.ordinal_codes: "exams/code_book",
    jobs.feature_matrix: "exams/feature_matrix",
    jobs.nominal_fill: "exams/nominal_fill",
    jobs.context_enrich: "exams/curated_exams",
    jobs.context_match_rate: "exams/figure_match_rates",
    jobs.unmatched_towns: "context/unlisted_towns",
    jobs.place_key_conflicts: "context/key_conflicts",
    jobs.place_remap_report: "context/remap_effect",
    jobs.quality_gate: "exams/rule_outcomes",
    jobs.warehouse_sql: "exams/school_type_trend",
    jobs.subject_means: "exams/subject_means",
    jobs.scores_by_hdi: "exams/means_by_development",
    jobs.scores_by_poverty: "exams/means_by_poverty",
    jobs.scores_by_background: "exams/means_by_background",
    jobs.department_high_rate: "exams/department_rates",
    jobs.department_extremes: "exams/department_extremes",
    jobs.town_high_rate: "exams/town_rates",
    jobs.town_top_bottom: "exams/venue_extremes",
    jobs.score_histograms: "exams/score_histograms",
    jobs.score_density: "exams/score_densities",
    jobs.score_boxes: "exams/score_boxes",
}


def test_large_spelling_map_uses_join_and_matches_inline_lookup(spark, odd):
    aliases_df = read_table(spark, odd.dir, "place_aliases")
    names_df = jobs.read_exams(spark, odd.dir).select(*layout.PLACE_LEVELS)
    inline_df, joined_df = (
        SpellingMap(aliases_df, n).to_keys(names_df, layout.PLACE_LEVELS)
        for n in (500, 5)
    )
    assert "Join" in get_physical_plan(joined_df)
    assert "Join" not in get_physical_plan(inline_df)
    assert_same_rows(joined_df, inline_df)


def test_report_prunes_unused_columns(spark, settings, tiny):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(jobs.department_high_rate(spark, tiny.dir))
    assert "punt_global" in plan
    assert "punt_ingles" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.town_high_rate,
        jobs.town_top_bottom,
        jobs.place_remap_report,
        jobs.place_key_conflicts,
    ],
)
def test_reports_normalise_names_per_distinct_spelling_not_per_row(spark, tiny, job):
    plan_lines = get_physical_plan(job(spark, tiny.dir)).splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if "FileScan" in line and "estu_" in line
    ]
    assert scan_indices
    for scan_index in scan_indices:
        scan_stage = takewhile(
            lambda line: "Exchange" not in line, plan_lines[scan_index::-1]
        )
        assert "translate" not in "".join(scan_stage)


def test_town_quartiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = {}
    for exam in to_records(data.expected("exams/exam_answers")):
        score = exam["punt_global"]
        index = exam["estu_inse_individual"]
        values = {
            "punt_global": score and float(round(score)),
            "estu_inse_individual": index,
        }
        for measure, value in values.items():
            if exam["town_code"] is not None and value is not None:
                groups.setdefault((exam["town_code"], measure), []).append(value)
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(jobs.town_quartiles_approx(spark, data.dir))
    }
    assert actual.keys() == groups.keys()
    for key, (n, min_value, *quartiles, max_value) in actual.items():
        values = sorted(groups[key])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quartile]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def test_same_exams_in_new_period_add_only_a_date_dimension_member(spark, out, altered):
    for period in ("20251", "20252"):
        batch = altered(exam_results={layout.PERIOD: period})
        growth_df = jobs.star_append(spark, batch.dir, out.root.uri)
    added_df = growth_df.where("periodo = 20252 AND n_new > 0").select(
        "dimension_name", "first_new_id"
    )
    assert to_sorted_tuples(added_df) == [("fecha", 2)]


def test_enriched_null_profile_matches_table_null_counts(spark, tiny):
    enriched = jobs.clean_enrich(spark, tiny.dir).toArrow()
    profile_df = jobs.enriched_null_profile(spark, tiny.dir)
    null_counts = dict(profile_df.select("column_name", "n_null_after").collect())
    assert all(
        enriched[name].null_count == null_counts.get(name, 0)
        for name in enriched.column_names
    )
