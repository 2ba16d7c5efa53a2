"""Deduplicate rows by key and find duplicate keys.

Both use aggregations, which reduce each group before the shuffle, whereas a window function would
send the whole group to one task. Null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators.joins import join_lookup


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn, order_by, aggs
) -> DataFrame:
    non_key_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_fn(F.struct(*non_key_cols), F.struct(*order_by)).alias("_row")
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return rows.groupBy(*keys).agg(selected_row, *agg_cols).select(*columns, *aggs)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, plus aggregates over all its rows."""
    return _deduplicate_by_key(rows, keys, F.min_by, order_by, aggs)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggs: Column,
) -> DataFrame:
    """Return each key's row with the highest ``order_by``, plus aggregates over all its rows."""
    return _deduplicate_by_key(rows, keys, F.max_by, order_by, aggs)


def repeated_keys(rows: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_copies``."""
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("n_copies"), *agg_cols)
    return key_counts.where(F.col("n_copies") > 1)


def mark_duplicates(
    rows: DataFrame, keys: Sequence[str], how: str = "left", **aggs: Column
) -> DataFrame:
    """Add ``n_copies`` and per-key aggregates to each row with a duplicate key.

    The added columns are null for a key that occurs once; ``how="inner"`` drops those rows.
    """
    return join_lookup(
        rows, repeated_keys(rows, keys, **aggs), keys, how, null_safe=True
    )
