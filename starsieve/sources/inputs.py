"""Read input tables and estimate their size without scanning them."""

from collections.abc import Iterable, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_MIN_BYTES_PER_TASK = 512 * 1024
_MAX_REPARTITION_BYTES = 512 * 1024 * 1024


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{column}` string" for column in columns)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an input table, inferring the schema from its files if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader that picks up files regardless of modification time.

    By default, Spark ignores files more than a week older than the latest one it has seen.
    """
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{10_000 * 365}d"
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few constants or aggregates, with a size known to the optimizer."""
    schema = as_schema(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _count_row_groups(spark: SparkSession, uri: str) -> int:
    """Count the row groups in a Parquet file, which limit its read parallelism."""
    jvm = spark._jvm
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def repartition_small_input(
    df: DataFrame, bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small Parquet input with too few row groups before expensive per-row work.

    Other inputs already have enough splits and are returned without a shuffle.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    size_bytes = estimate_plan_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    if num_partitions < 2 or size_bytes > _MAX_REPARTITION_BYTES:
        return df
    files = [uri for uri in df.inputFiles() if uri.endswith(".parquet")]
    min_splits = num_partitions / 2
    needs_repartition = (
        0 < len(files) < min_splits
        and sum(_count_row_groups(spark, uri) for uri in files) < min_splits
    )
    return df.repartition(num_partitions) if needs_repartition else df
