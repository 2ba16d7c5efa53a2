"""Run vectorised text functions on executors in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.llm.arrays import batch_by_weight
from starsieve.llm.expressions import text_bytes
from starsieve.sources.inputs import as_schema
from starsieve.workers import ship_package

# Texts are never split, so one that exceeds this limit gets its own batch.
BATCH_BYTES = 1 << 21


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_table_builder(
    df: DataFrame, schema: StructType | str
) -> Callable[[Sequence], pa.Table]:
    """Return a function for tasks on ``df`` to convert columns to an Arrow table of ``schema``."""
    spark = df.sparkSession
    ship_package(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        as_schema(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.table(list(columns), schema=arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield column sequences matching ``schema``."""
    build_table = make_table_builder(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield from build_table(columns).to_batches()
            release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Array, pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of keys and texts. It returns columns for any number of rows."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        keys, texts = batch.columns
        for batch_slice in batch_by_weight(
            pc.binary_length(texts).to_numpy() + 1, batch_bytes
        ):
            yield func(keys[batch_slice], texts[batch_slice])

    return map_batches(
        df.select(F.col(key).cast("long"), text_bytes()), process_batch, schema
    )


def make_text_udf_column(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Build an Arrow UDF column with one value per text. Only the text is serialised to Python."""
    ship_package(df.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        batch_slices = batch_by_weight(
            pc.binary_length(texts).to_numpy() + 1, batch_bytes
        )
        values = pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in batch_slices]
        )
        release_memory()
        return values

    return F.arrow_udf(process_batch, return_type)(text_bytes())
