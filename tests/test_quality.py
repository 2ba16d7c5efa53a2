"""Tests for data quality rule suites and key validation."""

import random

import pytest

from starsieve.operators import quality
from starsieve.operators.columns import MissingColumnsError
from starsieve.operators.keys import validate_keys
from starsieve.operators.quality import QualityError, Suite
from starsieve.sources.inputs import create_small_df
from tests.helpers import to_sorted_tuples

SCHEMA = "row_id int, id int, score double, floor double, name string"
SUITE = Suite(
    "all_kinds",
    (
        quality.NotNull("has_id", "id", critical=True),
        quality.Unique("one_id", "id"),
        quality.InRange("in_range", "score", 0, 10),
        quality.InRange("not_negative", "score", low=0),
        quality.AtLeastColumn("above_floor", "score", "floor"),
        quality.HasType("is_text", "name", "string"),
        quality.HasType("is_long", "id", "bigint"),
        quality.FitsLength("fits", {"name": 2}),
        quality.RowCount("few", 1, 3),
    ),
)


@pytest.fixture
def rows(spark):
    records = [
        (1, 7, 10.0, 10.0, "ñé"),
        (2, 7, -1.0, 0.0, "abc"),
        (3, None, None, 0.0, None),
        (4, 8, 11.0, None, ""),
    ]
    return create_small_df(spark, records, SCHEMA)


def findings(report):
    return {
        o.rule_name: (o.n_checked, o.unexpected_count, o.success)
        for o in report.outcomes
    }


def test_each_rule_type_reports_checked_and_unexpected_counts(rows):
    assert findings(SUITE.run(rows)) == {
        "has_id": (4, 1, False),
        "one_id": (3, 2, False),
        "in_range": (3, 2, False),
        "not_negative": (3, 1, False),
        "above_floor": (4, 3, False),
        "is_text": (4, 0, True),
        "is_long": (4, 4, False),
        "fits": (4, 1, False),
        "few": (4, None, False),
    }


def test_unexpected_percent_is_none_for_empty_input(spark):
    report = SUITE.run(create_small_df(spark, [], SCHEMA))
    assert {outcome.unexpected_percent for outcome in report.outcomes} == {None}
    assert [o.rule_name for o in report.outcomes if not o.success] == ["is_long", "few"]


def test_suite_save_load_round_trip(folder):
    assert Suite.load(SUITE.save(folder)) == SUITE


def test_enforce_raises_only_on_critical_failures(rows):
    with pytest.raises(QualityError, match="has_id"):
        SUITE.run(rows).enforce()
    SUITE.run(rows.where(SUITE.passes_critical())).enforce()


def test_missing_column_skips_rule_unless_critical(rows):
    report_dict = SUITE.run(rows.drop("floor")).as_dict()
    assert [rule["rule_name"] for rule in report_dict["rules"] if rule["skipped"]] == [
        "above_floor"
    ]
    with pytest.raises(MissingColumnsError, match="has_id"):
        SUITE.run(rows.drop("id"))


def test_violating_rows_are_limited_but_fully_counted(rows):
    violations = SUITE.first_offenders(rows, "row_id", 1).select(
        "rule_name", "row_id", "n_violations"
    )
    assert to_sorted_tuples(violations) == [
        ("above_floor", 2, 3),
        ("fits", 2, 1),
        ("has_id", 3, 1),
        ("in_range", 2, 2),
        ("not_negative", 2, 1),
        ("one_id", 1, 2),
    ]
    assert (
        to_sorted_tuples(
            Suite("sound", SUITE.rules[:5]).first_offenders(rows.limit(1), "row_id")
        )
        == []
    )


def test_audit_lists_every_rule_with_first_violating_row(rows):
    audit_by_rule = {
        rule: rest for rule, *rest in to_sorted_tuples(SUITE.audit(rows, "row_id"))
    }
    assert len(audit_by_rule) == len(SUITE.rules)
    assert [audit_by_rule[rule] for rule in ("has_id", "one_id", "in_range")] == [
        [1, 3],
        [2, 1],
        [2, 2],
    ]
    assert {
        row[1:] for row in to_sorted_tuples(SUITE.audit(rows.limit(1), "row_id"))
    } == {(0, None)}


def test_only_critical_rules_determine_verdict(rows):
    validated = SUITE.with_verdict(rows).select("row_id", "faults", "verdict")
    assert to_sorted_tuples(validated)[1:3] == [
        (2, None, "accepted"),
        (3, ["has_id"], "set_aside"),
    ]


def test_duplicate_and_orphan_key_counts_match_python_sets(spark):
    rng = random.Random(4)
    parent_ids, child_ids = (
        [*rng.choices(range(-200, 200), k=300), -(2**63), 2**63 - 1] for _ in "ab"
    )
    parent, child = (
        create_small_df(spark, [(n,) for n in ids], "id long")
        for ids in (parent_ids, child_ids)
    )
    n_duplicates = len(parent_ids) - len(set(parent_ids))
    n_orphans = len(set(child_ids) - set(parent_ids))
    with pytest.raises(
        QualityError, match=f"id: {n_duplicates} repeated; id: {n_orphans} undefined"
    ):
        validate_keys({"id": parent}, {"id": child})


def test_key_validation_error_names_invalid_keys(spark, rows):
    ids = rows.selectExpr("bigint(id)")
    parent = create_small_df(spark, [(7,)], "id bigint")
    validate_keys(
        {"pair": rows.select("id", "name"), "id": parent}, {"id": ids.where("id = 7")}
    )
    with pytest.raises(
        QualityError, match="own: 1 null; own: 1 repeated; parent: 2 undefined"
    ):
        validate_keys({"own": ids, "parent": parent}, {"parent": ids})
