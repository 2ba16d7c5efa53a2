"""Lookup joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starsieve.sources.inputs import estimate_plan_bytes, create_small_df
from starsieve.sources.scratch import materialize

# Target minimum rows per salt bucket. A key is hot if it has at least twice this many rows.
SLICE_ROWS = 10_000
# Only the most frequent keys are salted; any other has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
_BROADCAST_SAFETY_FACTOR = 256


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_in_memory_bytes(table: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row and per field, plus variable-length data."""

    def get_variable_bytes(field: StructField) -> Column:
        value = table[f"`{field.name}`"]
        if isinstance(field.dataType, StringType | BinaryType):
            return F.octet_length(value)
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        return F.octet_length(value.cast("string")) if is_nested else F.lit(0)

    row_bytes = sum(
        (F.coalesce(get_variable_bytes(f), F.lit(0)) + 8 for f in table.schema),
        F.lit(8),
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _check_broadcast_size(table: DataFrame, stored: bool) -> tuple[DataFrame, bool]:
    """The table, and whether its rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Parquet can be far smaller than the rows it holds, so the planner's estimate decides only the
    clear cases. Any other table is measured, a derived one after it is written out.
    """
    threshold = _get_broadcast_threshold(table)
    estimated_bytes = estimate_plan_bytes(table)
    if not stored and 0 < threshold < estimated_bytes * _BROADCAST_SAFETY_FACTOR:
        table = materialize(table)
        estimated_bytes = estimate_plan_bytes(table)
    if estimated_bytes <= threshold < estimated_bytes * _BROADCAST_SAFETY_FACTOR:
        estimated_bytes = estimate_in_memory_bytes(table)
    return table, estimated_bytes <= threshold


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    stored: bool = False,
    skewed_like: DataFrame | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Join a lookup table to rows with potentially skewed keys, adding its non-key columns.

    A table that passes the size check is broadcast, so ``rows`` is not shuffled. A derived table
    that may be too large is first materialized to measure its size; set ``stored`` to skip the
    write for a table read directly from files. If the table is too large, both sides are shuffled
    and each hot key is salted across several tasks. Hot keys are detected in ``skewed_like`` if
    given: a DataFrame with a similar key distribution that is cheaper to scan than ``rows``.
    If the table has duplicate keys, set ``fans_out`` to detect hot keys by their join output size.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. With ``null_safe``, null matches null.
    Join keys of different types are coerced to the wider type.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    table, can_broadcast = _check_broadcast_size(table, stored)
    if not can_broadcast:
        key_schema = rows.select(*join_keys).union(table.select(*join_keys)).schema
        key_hash = F.xxhash64(
            *(F.col(key.name).cast(key.dataType) for key in key_schema)
        )
        skew_inputs = (
            [skewed_like or rows, table] if fans_out else [skewed_like or rows]
        )
        hot_keys = _find_hot_keys(skew_inputs, key_hash)
        if hot_keys is not None:
            rows, table = _salt(rows, table, key_hash, hot_keys)
            join_keys.append("_salt")

    aliases = {key: f"_table_{key}" for key in join_keys}
    table = table.withColumnsRenamed(aliases)
    operator = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(f"`{key}` {operator} `{alias}`" for key, alias in aliases.items())
    )
    joined = rows.join(
        F.broadcast(table) if can_broadcast else table.hint("merge"), condition, how
    )
    return joined.drop("_salt", *aliases.values())


def _find_hot_keys(dfs: list[DataFrame], key_hash: Column) -> DataFrame | None:
    """Return each hot key's hash and number of salt buckets, or None if no key is hot."""
    counts, *other_counts = (df.groupBy(key_hash.alias("hash")).count() for df in dfs)
    for other in other_counts:
        joined = counts.join(other.withColumnRenamed("count", "partners"), "hash")
        counts = joined.selectExpr("hash", "count * partners AS count")
    counts, spark = counts.where(F.col("count") >= 2 * SLICE_ROWS), counts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = [
        (key_hash, min(count // SLICE_ROWS, 4 * num_partitions))
        for key_hash, count in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return (
        create_small_df(spark, buckets, "_key_hash bigint, _slices int")
        if buckets
        else None
    )


def _salt(
    rows: DataFrame, table: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket and replicate lookup rows across their key's buckets.

    The salt is derived from the partition ID. A recomputed task sees the same rows and therefore
    assigns the same buckets, which a random salt would not guarantee.
    """

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys), key_hash == F.col("_key_hash"), "left")

    num_buckets = F.coalesce("_slices", F.lit(1))
    rows = add_bucket_count(rows).withColumn(
        "_salt", F.spark_partition_id() % num_buckets
    )
    table = add_bucket_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return rows.drop(*hot_keys.columns), table.drop(*hot_keys.columns)
