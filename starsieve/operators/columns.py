"""Select, reorder and reshape columns."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.text import as_column


class MissingColumnsError(ValueError):
    """Raised when expected columns are missing from the input schema."""


def drop_columns_strict(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any are missing, since that indicates source schema drift."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnsError(f"Columns to drop are missing: {', '.join(missing)}")
    return rows.drop(*names)


def get_existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in the DataFrame, in the order given."""
    columns = set(rows.columns)
    return [name for name in names if name in columns]


def move_columns_after(rows: DataFrame, anchor: str, names: Sequence[str]) -> DataFrame:
    """Move the given columns directly after ``anchor``. Missing columns are ignored."""
    moved_cols = get_existing_columns(rows, names)
    other_cols = [name for name in rows.columns if name not in moved_cols]
    if anchor not in other_cols:
        return rows
    insert_index = other_cols.index(anchor) + 1
    return rows.select(
        *other_cols[:insert_index], *moved_cols, *other_cols[insert_index:]
    )


def unpivot(
    rows: DataFrame,
    values: Mapping[str, Column | str],
    name_column: str,
    value_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and named value, so several breakdowns share one scan."""
    wide = rows.select(
        *id_columns, *(as_column(value).alias(name) for name, value in values.items())
    )
    return wide.unpivot(list(id_columns), list(values), name_column, value_column)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but a later filter on the column does not evaluate ``value`` again."""
    return rows.withColumn(name, F.explode(F.array(value)))


def pre_aggregate(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Aggregate by raw key values, so expensive expressions run once per distinct value.

    The keys are projected through a generator expression to block predicate pushdown. Otherwise,
    a later filter on them could be pushed below the aggregation and evaluated for every row.
    """
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated.select(F.inline(F.array(F.struct(*keys))), *aggregations)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)
