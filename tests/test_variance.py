"""Tests comparing explained variance with SQL results and a least-squares fit on all rows."""

import numpy as np
import pandas as pd
import pytest

from starsieve.exams import jobs
from starsieve.exams.factors import FACTORS
from starsieve.operators.variance import (
    compute_explained_variance,
    compute_one_way_anova,
)
from starsieve.sources.inputs import create_small_df
from tests.helpers import assert_same_rows, to_sorted_tuples

SCHEMA = "a string, b string, y bigint"


def test_factor_effects_match_sql(spark, data):
    assert_same_rows(
        jobs.factor_effects(spark, data.dir), data.expected("exams/factor_effects")
    )


def test_explained_variance_matches_least_squares(spark, odd):
    factors_pdf = (
        odd.expected("exams/exam_factors").to_pandas().dropna(subset="percentil_global")
    )
    target = factors_pdf["percentil_global"].to_numpy()

    def approx_r2(factors):
        design_matrix = pd.get_dummies(
            factors_pdf[list(factors)], dummy_na=True
        ).to_numpy(float)
        residuals = (
            target
            - design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=1e-9)[0]
        )
        return pytest.approx(1 - residuals.var() / target.var(), abs=1e-9)

    expected = [
        (
            name,
            len(factors_pdf),
            approx_r2([name]),
            approx_r2({*FACTORS} - {name}),
            approx_r2(FACTORS),
        )
        for name in sorted(FACTORS)
    ]
    assert to_sorted_tuples(jobs.percentile_drivers(spark, odd.dir)) == expected


def test_redundant_factor_adds_no_explained_variance(spark):
    df = create_small_df(
        spark, [("p", "u", 0), ("p", "u", 2), (None, "v", 4), (None, "v", 6)], SCHEMA
    )
    actual = to_sorted_tuples(compute_explained_variance(df, ["a", "b"], "y"))
    assert actual == [(name, 4, *[pytest.approx(0.8)] * 3) for name in "ab"]


def test_explained_variance_is_undefined_for_constant_or_null_target(spark):
    df = create_small_df(
        spark, [("q", None, 3), ("p", None, 3), ("r", "u", None)], SCHEMA
    )
    assert to_sorted_tuples(compute_one_way_anova(df, ["a", "b"], ["y"])) == [
        ("a", "y", 2, 2, "p", "p", 0, None, None)
    ]
    assert to_sorted_tuples(compute_explained_variance(df, ["a"], "y")) == [
        ("a", 2, None, None, None)
    ]
    assert (
        to_sorted_tuples(compute_explained_variance(df.where("y IS NULL"), ["a"], "y"))
        == []
    )


def test_counts_duplicates_and_treats_null_and_empty_string_as_distinct_categories(
    spark,
):
    rows = [("", "u", 1)] * 20 + [
        (None, "u", 9),
        (None, None, 4),
        ("p", "", 2),
        ("p", None, 7),
    ]
    rows += [("", "", 5), ("q", "u", 3), ("q", "u", -6)]
    target = np.array([y for *_, y in rows])

    def approx_r2(*factor_indices):
        categories = {(index, row[index]) for row in rows for index in factor_indices}
        design_matrix = np.array(
            [[int(row[i] == label) for i, label in categories] for row in rows]
        )
        residuals = (
            target
            - design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=1e-9)[0]
        )
        return pytest.approx(1 - residuals.var() / target.var(), abs=1e-9)

    df = create_small_df(spark, [*rows, ("r", "w", None)], SCHEMA)
    assert to_sorted_tuples(compute_explained_variance(df, ["b", "a"], "y")) == [
        ("a", 27, approx_r2(0), approx_r2(1), approx_r2(0, 1)),
        ("b", 27, approx_r2(1), approx_r2(0), approx_r2(0, 1)),
    ]
    assert to_sorted_tuples(compute_explained_variance(df, ["a"], "y")) == [
        ("a", 27, approx_r2(0), 0, approx_r2(0))
    ]
