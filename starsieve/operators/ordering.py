"""Row numbers, rankings and moving averages without a single-partition sort of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.sources.inputs import create_small_df
from starsieve.sources.scratch import materialize

# Maximum number of offsets (one per partition or file) to broadcast; enough for over 100 TB.
_MAX_BROADCAST_OFFSETS = 1_000_000


def _materialize_with_positions(
    df: DataFrame, block_id: Column, col_name: str
) -> DataFrame:
    """Materialize each row's position in its partition so it stays stable after executor loss."""
    position = F.monotonically_increasing_id().alias(col_name)
    return materialize(df.select(position, "*", block_id.alias("_block")))


def _assign_global_positions(df: DataFrame, col_name: str, start: int) -> DataFrame:
    """Convert consecutive per-block positions into one global sequence."""
    block_stats = (
        df.groupBy("_block")
        .agg(F.min(col_name), F.max(col_name), F.count("*"))
        .collect()
    )
    offsets = []
    for block_id, first_position, last_position, row_count in sorted(block_stats):
        if last_position - first_position + 1 != row_count:
            raise ValueError(
                "Only some rows of a file are given, so they cannot be numbered."
            )
        offsets.append((block_id, start - first_position))
        start += row_count
    schema = f"_block {dict(df.dtypes)['_block']}, _shift bigint"
    offsets_df = create_small_df(df.sparkSession, offsets, schema)
    if len(offsets) <= _MAX_BROADCAST_OFFSETS:
        offsets_df = F.broadcast(offsets_df)
    joined = df.join(offsets_df, "_block", "left")
    return joined.withColumn(col_name, F.col(col_name) + F.col("_shift")).drop(
        "_block", "_shift"
    )


def add_row_numbers(
    df: DataFrame, col_name: str, order_by: Sequence[Column | str] = (), start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers beginning at ``start``.

    Numbers follow ``order_by`` using a range-partitioned sort. Without it, the order is arbitrary
    and the rows are not shuffled. Only one summary row per partition is collected to the driver.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = _materialize_with_positions(ordered, F.spark_partition_id(), col_name)
    # The first partition always writes a file, so if there is only one, its positions start at 0.
    if len(indexed.inputFiles()) == 1:
        return indexed.withColumn(col_name, F.col(col_name) + start).drop("_block")
    return _assign_global_positions(indexed, col_name, start)


def add_stored_row_numbers(df: DataFrame, col_name: str, start: int = 1) -> DataFrame:
    """Number the rows of complete Parquet files by path and row index, without copying them."""
    position = F.col("_metadata.row_index").alias(col_name)
    indexed = df.select(position, "*", F.col("_metadata.file_path").alias("_block"))
    return _assign_global_positions(indexed, col_name, start)


def add_row_numbers_in_file_order(
    df: DataFrame, col_name: str, start: int = 1
) -> DataFrame:
    """Number rows read directly from files by file path, then by position within the file."""
    offset = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    split = F.concat_ws("\t", "_metadata.file_path", offset)
    return _assign_global_positions(
        _materialize_with_positions(df, split, col_name), col_name, start
    )


def get_next_sequence_value(df: DataFrame, col_name: str) -> int:
    """Return the column's maximum plus one, or 1 if it has no values."""
    max_row = df.select(col_name).orderBy(F.desc(col_name)).first()
    return (max_row[0] or 0) + 1 if max_row else 1


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank_no``. Each task emits only its top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_and_bottom_n(
    df: DataFrame, n: int, value_col: str, tiebreaker: str
) -> DataFrame:
    """Return the top and bottom ``n`` rows by non-null value, labeled in ``list_name``."""
    non_null = df.where(F.col(value_col).isNotNull())
    top_rows, bottom_rows = (
        top_n(non_null, n, [direction(value_col), tiebreaker]).select(
            F.lit(name).alias("list_name"), "*"
        )
        for name, direction in (("top", F.desc), ("bottom", F.asc))
    )
    return top_rows.unionByName(bottom_rows)


def add_moving_average(
    df: DataFrame,
    position_col: str,
    value_col: str,
    width: int,
    col_name: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Add the average of ``value_col`` over each row and the preceding ``width - 1`` positions.

    ``position_col`` must hold non-negative integers. Rows are partitioned into blocks that are
    averaged independently, each including a copy of the previous block's trailing rows.
    """
    block_size = max(block_size, width)
    source_block = F.floor(F.col(position_col) / block_size)
    last_block = F.floor((F.col(position_col) + width - 1) / block_size)
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(source_block, last_block))
    )
    window = (
        Window.partitionBy("_block").orderBy(position_col).rangeBetween(1 - width, 0)
    )
    averaged = replicated.withColumn(col_name, F.avg(value_col).over(window))
    return averaged.where(F.col("_block") == source_block).drop("_block")
