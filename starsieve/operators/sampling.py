"""Reproducible random sampling with an exact sample size."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.sources.inputs import create_small_df

MAX_CLASSES = 10_000


def _allocate_quotas(class_counts: dict, sample_size: int) -> Iterator[tuple]:
    """Yield each label with its proportional quota and the rejection threshold for random keys."""
    total, cumulative = sum(class_counts.values()), 0
    for label, count in sorted(class_counts.items()):
        # Rounding the cumulative allocation ensures that the quotas sum to the sample size.
        quota = (
            cumulative + count
        ) * sample_size // total - cumulative * sample_size // total
        # By the Chernoff bound, P(fewer than `quota` keys fall below this threshold) < 1e-21.
        yield label, quota, (quota + 10 * math.sqrt(quota) + 100) / count
        cumulative += count


def stratified_sample(
    df: DataFrame,
    label_col: str,
    sample_size: int,
    id_cols: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows, or all if there are fewer, preserving class proportions.

    Rows without a label are excluded. Each row gets a random key by hashing ``id_cols``, which must
    uniquely identify it, and the rows with the lowest keys in each class are selected. The sample
    is therefore independent of row order and partitioning. Rows above the rejection threshold are
    filtered out during the scan (Meng 2013, "Scalable simple random sampling"), so only about
    ``sample_size`` rows are shuffled.
    """
    labelled_df = df.dropna(subset=[label_col])
    class_counts = dict(labelled_df.groupBy(label_col).count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} classes.")
    if sum(class_counts.values()) <= sample_size:
        return labelled_df

    schema = (
        f"`{label_col}` {dict(df.dtypes)[label_col]}, _quota bigint, _cut_off double"
    )
    quotas_df = create_small_df(
        df.sparkSession, list(_allocate_quotas(class_counts, sample_size)), schema
    )
    random_key = F.xxhash64(F.lit(seed), *id_cols) / 2.0**64 + 0.5
    candidates_df = labelled_df.join(F.broadcast(quotas_df), label_col).where(
        random_key <= F.col("_cut_off")
    )
    rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(random_key, *id_cols)
    )
    return (
        candidates_df.withColumn("_place", rank)
        .where("_place <= _quota")
        .select(*df.columns)
    )
