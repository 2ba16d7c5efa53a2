"""Tests for quantiles, box plots, histograms, densities, profiling and sampling against NumPy."""

from collections import Counter

import numpy as np
import pytest
from starsieve.operators import distributions, profiling, sampling
from starsieve.sources.inputs import create_small_df
from tests.helpers import apply, to_records, to_sorted_tuples

RNG = np.random.default_rng(3)
SERIES = {
    "smooth": RNG.lognormal(3, 1, 1500),
    "one value dominates": np.array([7.0] * 900 + [*RNG.integers(-50, 50, 400)]),
    "far outlier": np.append(RNG.normal(0, 1, 500), 1e6),
    "far from zero": 1e9 + RNG.integers(0, 9, 200).astype(float),
    "two": np.array([1.0, 2.0]),
    "constant": np.array([4.0] * 5),
    None: np.array([-3.0]),
}


@pytest.fixture
def values(spark):
    rows = [(name, float(value)) for name, series in SERIES.items() for value in series]
    missing_value_rows = [("smooth", None), ("smooth", float("nan")), ("empty", None)]
    return create_small_df(
        spark, rows + missing_value_rows, "name string, value double"
    )


@pytest.fixture
def counts(values):
    return distributions.count_frequencies(values, ["name"])


def group_by_series(df, order_by):
    groups = {}
    for row in sorted(to_records(df), key=lambda row: row[order_by]):
        groups.setdefault(row["name"], []).append(row)
    return groups


def test_box_statistics_are_exact_across_blocks(as_if_large, counts):
    actual = {
        r.pop("name"): r
        for r in to_records(distributions.compute_box_statistics(counts, ["name"]))
    }
    assert actual.keys() == SERIES.keys()
    for name, series in SERIES.items():
        q1, median, q3 = np.quantile(series, [0.25, 0.5, 0.75])
        inliers = series[
            (series >= q1 - 1.5 * (q3 - q1)) & (series <= q3 + 1.5 * (q3 - q1))
        ]
        expected = {
            "n": len(series),
            "mean_value": series.mean(),
            "min_value": series.min(),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": series.max(),
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
            "n_outliers": len(series) - len(inliers),
        }
        expected_std = (
            pytest.approx(series.std(ddof=1), rel=1e-12) if len(series) > 1 else None
        )
        assert actual[name].pop("std_value") == expected_std
        assert actual[name] == pytest.approx(expected, rel=1e-12)


def test_histograms_match_numpy(counts):
    actual = group_by_series(
        distributions.compute_histogram(counts, ["name"]), "bin_no"
    )
    assert actual.keys() == SERIES.keys()
    for name, series in SERIES.items():
        bin_counts, edges = np.histogram(series, 30)
        assert [row["n"] for row in actual[name]] == bin_counts.tolist()
        assert [row["bin_low"] for row in actual[name]] == pytest.approx(
            edges[:-1], rel=1e-12
        )
        assert [row["bin_high"] for row in actual[name]] == pytest.approx(
            edges[1:], rel=1e-12
        )


@pytest.mark.parametrize(("cells", "tolerance"), [(None, 1e-6), (64, 0.003)])
def test_density_estimates_match_exact_gaussian_kde(counts, cells, tolerance):
    density_df = distributions.estimate_density(
        counts, ["name"], cells_per_bandwidth=cells
    )
    actual = group_by_series(density_df, "point_no")
    assert actual.keys() == SERIES.keys() - {"constant", None}
    for name, points in actual.items():
        series = SERIES[name]
        bandwidth = series.std(ddof=1) * len(series) ** -0.2
        grid = np.linspace(series.min(), series.max(), 200)
        kernels = np.exp(-0.5 * ((grid[:, None] - series) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert [row["x"] for row in points] == pytest.approx(grid, rel=1e-12)
        assert (
            np.abs([row["density"] for row in points] - expected).max()
            < tolerance * expected.max()
        )


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(1, 100_001, numPartitions=8).selectExpr(
        "1 AS k", "double(id) AS value"
    )
    stats = distributions.approximate_quartiles(df, ["k"]).first()
    assert (stats.n, stats.min_value, stats.max_value) == (100_000, 1, 100_000)
    assert [stats.q1, stats.median, stats.q3] == pytest.approx(
        [25_000, 50_000, 75_000], abs=201
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 9.0, 0.1), (float("nan"), 5.0, 7.0)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(profiling.compute_correlations(df, "abc"))
    }
    expected = np.corrcoef([1, 2, 4], [2, 1, 9])[0, 1]
    assert actual["a", "b"] == actual["b", "a"] == (3, pytest.approx(expected))
    assert (actual["a", "c"], actual["c", "c"]) == ((3, None), (4, 1.0))


@pytest.fixture
def classes(spark):
    """Return labelled rows, a third of which are identical except for the ``place`` column."""
    rows = [(n, "common") for n in range(3000)] + [(-1, "common")] * 2000
    rows += [(n, "rare") for n in range(997)] + [(0, "single"), (0, None)]
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    return create_small_df(spark, indexed_rows, "id int, label string, place int")


def draw_sample(df, max_rows, seed=0):
    return to_sorted_tuples(
        sampling.stratified_sample(df, "label", max_rows, ["place"], seed).drop("place")
    )


def test_sample_preserves_class_proportions_without_deduplicating(classes):
    sample = draw_sample(classes, 1200)
    label_counts = Counter(label for _, label in sample)
    assert len(sample) == 1200
    for label, class_size in {"common": 5000, "rare": 997, "single": 1}.items():
        assert abs(label_counts[label] - class_size * 1200 / 5998) <= 1
    assert sample.count((-1, "common")) == pytest.approx(400, abs=60)
    other_ids = [
        row_id for row_id, label in sample if label == "common" and row_id >= 0
    ]
    assert len(set(other_ids)) == len(other_ids)
    assert np.mean(other_ids) == pytest.approx(1500, abs=130)


def test_sample_depends_on_seed_but_not_partitioning(classes):
    assert (
        draw_sample(classes, 50)
        == draw_sample(classes.repartition(3), 50)
        != draw_sample(classes, 50, seed=1)
    )


def test_sample_returns_all_labelled_rows_when_below_limit(classes):
    assert draw_sample(classes, 10_000) == to_sorted_tuples(
        classes.dropna().drop("place")
    )
