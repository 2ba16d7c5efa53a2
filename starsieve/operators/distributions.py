"""Distribution statistics for box plots, histograms and density curves.

The exact operators take a frequency table: the ``by`` columns that identify a group, ``value``
and its count ``n``. Building it aggregates equal values before the shuffle, so neither a skewed
group nor a skewed value overloads a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
HISTOGRAM_BINS = 30
CURVE_POINTS = 200

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39


def count_frequencies(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count the occurrences of each numeric value per group, excluding null and NaN."""
    grouped = df.groupBy(*by, F.col(value_col).cast("double").alias("value"))
    # A conditional count evaluates a derived column only once, unlike filtering first.
    valid_count = F.count_if(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    return grouped.agg(valid_count.alias("n")).where(F.col("n") > 0)


def weighted_mean() -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by its count ``n``."""
    return F.sum(F.col("value") * F.col("n")) / F.sum("n")


def _range_partition(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    partitioned = counts.repartitionByRange(*by, "value")
    return materialize(partitioned.withColumn("_block", F.spark_partition_id()))


def _compute_block_quantiles(
    blocks: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles, using block sizes to sort only the blocks with a target position."""
    positions = {name: (F.col("_total") - 1) * p for name, p in probabilities.items()}

    def contains(position: Column, size_col: str) -> Column:
        return (F.col("_end") - F.col(size_col) <= position) & (
            position < F.col("_end")
        )

    group_window = Window.partitionBy(*by)
    sizes = blocks.groupBy(*by, "_block").agg(F.sum("n").alias("_size"))
    sizes = sizes.withColumns(
        {
            "_end": F.sum("_size").over(group_window.orderBy("_block")),
            "_total": F.sum("_size").over(group_window),
        }
    )
    ranks = F.array(
        *(round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil))
    )
    target_blocks = sizes.where(
        F.exists(ranks, lambda position: contains(position, "_size"))
    )

    running_count = F.sum("n").over(Window.partitionBy(*by, "_block").orderBy("value"))
    values = join_lookup(
        blocks, target_blocks, [*by, "_block"], "inner", null_safe=True
    )
    values = values.withColumn("_end", F.col("_end") - F.col("_size") + running_count)

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains(F.floor(position), "n"), F.col("value")))
        upper = F.max(F.when(contains(F.ceil(position), "n"), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantile_cols = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return values.groupBy(*by).agg(*quantile_cols)


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact quantiles per group, interpolated linearly at position ``p * (n - 1)``."""
    return _compute_block_quantiles(_range_partition(counts, by), by, probabilities)


def outlier_fences() -> dict[str, Column]:
    """Return the lower and upper box plot outlier fences, derived from ``q1`` and ``q3``."""
    margin = (F.col("q3") - F.col("q1")) * WHISKER_IQR_FACTOR
    return {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}


def _sample_stddev(center: Column) -> Column:
    """Aggregate the sample standard deviation. A ``center`` near the mean preserves precision."""
    delta, n = F.col("value") - center, F.col("n")
    sum_of_squares = F.sum(delta * delta * n) - F.pow(F.sum(delta * n), 2) / F.sum(n)
    return F.sqrt(F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), F.sum(n) - 1))


def compute_box_statistics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles, whiskers and outliers per group."""
    blocks = _range_partition(counts, by)
    quartiles = _compute_block_quantiles(blocks, by, QUARTILES).withColumns(
        outlier_fences()
    )
    is_inlier = F.col("value").between(F.col("fence_low"), F.col("fence_high"))
    return (
        join_lookup(blocks, quartiles, by, null_safe=True)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            weighted_mean().alias("mean_value"),
            _sample_stddev(F.col("median")).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def approximate_quartiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max per group in a single pass."""
    quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    stats = df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        quartiles.alias("_quartiles"),
        F.max(value_col).alias("max_value"),
    )
    quartile_cols = [
        F.col("_quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)
    ]
    return stats.where(F.col("n") > 0).select(
        *by, "n", "min_value", *quartile_cols, "max_value"
    )


def _grid_point(step: Column, num_steps: int) -> Column:
    interpolated = F.col("_low") + (F.col("_high") - F.col("_low")) * step / num_steps
    return F.when(step == num_steps, F.col("_high")).otherwise(interpolated)


def compute_histogram(
    counts: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins from each group's min to its max, including empty bins.

    The last bin includes the maximum. A group with one distinct value spans that value +/- 0.5.
    """
    counts = materialize(counts)
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = counts.groupBy(*by).agg(
        (F.min("value") - margin).alias("_low"),
        (F.max("value") + margin).alias("_high"),
    )
    bin_pos = F.try_divide(
        (F.col("value") - F.col("_low")) * bins, F.col("_high") - F.col("_low")
    )
    binned = join_lookup(counts, ranges, by, null_safe=True).select(
        *ranges.columns,
        F.least(F.floor(bin_pos), F.lit(bins - 1)).cast("int").alias("bin_no"),
        "n",
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_no")
    zeros = ranges.select("*", all_bins, F.lit(0).alias("n"))
    totals = (
        binned.unionByName(zeros)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    return totals.select(
        *by,
        "bin_no",
        _grid_point(F.col("bin_no"), bins).alias("bin_low"),
        _grid_point(F.col("bin_no") + 1, bins).alias("bin_high"),
        "n",
    )


def _compute_kde_parameters(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute range, count and Scott's bandwidth for groups with two or more distinct values."""
    means = counts.groupBy(*by).agg(weighted_mean().alias("_mean"))
    bandwidth = _sample_stddev(F.col("_mean")) * F.pow(F.sum("n"), -1 / 5)
    return (
        join_lookup(counts, means, by, null_safe=True)
        .groupBy(*by)
        .agg(
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
            F.sum("n").alias("_total"),
            bandwidth.alias("bandwidth"),
        )
        .where(F.col("_low") < F.col("_high"))
    )


def estimate_density(
    counts: DataFrame,
    by: Sequence[str],
    num_points: int = CURVE_POINTS,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Evaluate each group's Gaussian kernel density estimate on a grid from its min to its max.

    ``scaled_count`` is the density scaled to the group's histogram. The result is exact unless
    ``cells_per_bandwidth`` is set: nearby values are then binned at their mean, which makes the
    cost independent of the number of distinct values. 64 cells keep the error below 0.3%.
    """
    counts = materialize(counts)
    params = materialize(_compute_kde_parameters(counts, by))
    samples = join_lookup(counts, params, by, "inner", null_safe=True, stored=True)
    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    bandwidth = F.col("bandwidth")
    if cells_per_bandwidth:
        cell = F.floor((F.col("value") - low) / bandwidth * cells_per_bandwidth)
        samples = samples.groupBy(*params.columns, cell).agg(
            weighted_mean().alias("value"), F.sum("n").alias("n")
        )

    def to_grid_index(value: Column) -> Column:
        nearest = F.rint((value - low) / span * (num_points - 1))
        return F.greatest(F.lit(0), F.least(F.lit(num_points - 1), nearest)).cast("int")

    def explode_grid(df: DataFrame, first: Column, last: Column) -> DataFrame:
        return df.withColumn("point_no", F.explode(F.sequence(first, last)))

    x = _grid_point(F.col("point_no"), num_points - 1)
    value = F.col("value")
    radius = bandwidth * _KERNEL_CUTOFF
    kernel = F.col("n") * F.exp(F.pow((x - value) / bandwidth, 2) / -2)
    exploded = explode_grid(
        samples, to_grid_index(value - radius), to_grid_index(value + radius)
    )
    kernel_sums = (
        exploded.select(*params.columns, "point_no", kernel.alias("_height"))
        .unionByName(
            explode_grid(params, F.lit(0), F.lit(num_points - 1)),
            allowMissingColumns=True,
        )
        .groupBy(*params.columns, "point_no")
        .agg(F.coalesce(F.sum("_height"), F.lit(0.0)).alias("_height"))
    )
    density = F.col("_height") / (F.col("_total") * bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums.select(
        *by,
        "point_no",
        x.alias("x"),
        "bandwidth",
        density.alias("density"),
        (density * F.col("_total") * span / HISTOGRAM_BINS).alias("scaled_count"),
    )
