"""Column-level data profiling. Each profile scans its input once."""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numbers import nan_to_null, percent
from starsieve.operators.columns import pre_aggregate
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and the ``build_metrics`` aggregates per group and ``column_name``."""
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(metric.alias(name) for name, metric in build_metrics(column).items()),
        )
        for column in columns
    ]
    wide = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.array(*entries).alias("_entries")
    )
    long = wide.select(*by, "n_rows", F.inline("_entries"))
    return long.select(*by, "column_name", "n_rows", *long.columns[len(by) + 2 :])


def null_count(column: Column | str) -> Column:
    """Return an aggregate expression that counts the nulls in a column."""
    return F.count("*") - F.count(column)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of nulls in each column. NaN counts as null."""
    cleaned = replace_nan_with_null(df)
    counts = profile_columns(
        cleaned, df.columns, lambda column: {"n_null": null_count(column)}
    )
    return counts.withColumn("null_pct", percent("n_null", "n_rows"))


def compute_control_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's null count and total string length for load reconciliation."""

    def build_metrics(column: str) -> dict[str, Column]:
        return {"n_null": null_count(column), "n_chars": F.sum(F.length(column))}

    return profile_columns(df, df.columns, build_metrics, by).fillna(0, ["n_chars"])


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct value, including null, of each given string column."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return pre_aggregate(unpivoted, ["column_name", "raw_value"], n_rows=F.count("*"))


def compute_value_shares(
    df: DataFrame, label_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute each non-null label's row count ``n`` and its ``share_pct`` of the group.

    For pre-aggregated input, ``weight`` names the column that holds each row's count.
    """
    n = (
        F.sum(F.when(F.isnotnull(label_col), F.col(weight)))
        if weight
        else F.count(label_col)
    )
    counts = df.groupBy(*by, label_col).agg(n.alias("n")).where(F.col("n") > 0)
    if not by:
        return counts.withColumn(
            "share_pct", percent("n", counts.agg(F.sum("n")).scalar())
        )
    counts = materialize(counts)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    counts = join_lookup(counts, totals, by, null_safe=True)
    return counts.withColumn("share_pct", percent("n", "_total")).drop("_total")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise complete rows.

    The result is null if either column is constant on those rows.
    """

    def correlate(col_a: str, col_b: str) -> Column:
        both_non_null = F.col(col_a).isNotNull() & F.col(col_b).isNotNull()
        x, y = (
            F.when(both_non_null, F.col(column)) for column in sorted((col_a, col_b))
        )
        coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(
            F.lit(col_a).alias("column_a"),
            F.lit(col_b).alias("column_b"),
            F.count(x).alias("n_pairs"),
            F.when(has_variance, 1.0 if col_a == col_b else coefficient).alias(
                "correlation"
            ),
        )

    numeric_df = df.select(
        *(nan_to_null(F.col(c).cast("double")).alias(c) for c in columns)
    )
    entries = F.array(*(correlate(*pair) for pair in product(columns, repeat=2)))
    return numeric_df.agg(entries.alias("_entries")).select(F.inline("_entries"))
