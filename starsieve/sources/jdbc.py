"""JDBC access to tables in a relational database such as MySQL, PostgreSQL or SQLite."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.sources.inputs import create_small_df
from starsieve.sources.scratch import materialize
from starsieve.sources.stores import TableStore, conform_to_schema

# Substrings of the table-not-found errors from MySQL, PostgreSQL (also Derby) and SQLite.
_TABLE_NOT_FOUND_MESSAGES = ("doesn't exist", "does not exist", "no such table")


class JdbcStore(TableStore):
    """A table store backed by a database whose JDBC driver is on Spark's classpath.

    ``split_by`` maps each table to an integer partition column used to split reads across at most
    ``connections`` tasks. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    Each task writes in one transaction, but a write as a whole is not atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        split_by: Mapping[str, str] | None = None,
        connections: int = 8,
        batch_size: int = 50_000,
        **options: str,
    ):
        self.spark = spark
        self.split_by = split_by or {}
        self.connections = connections
        self.options = {
            "url": url,
            "numPartitions": connections,
            "batchsize": batch_size,
            "fetchsize": batch_size,
            **options,
        }

    def _load(self, name: str, **options) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", dbtable=name, **self.options, **options
        )

    def _save(self, name: str, df: DataFrame, mode: str, **options) -> None:
        df.write.save(format="jdbc", mode=mode, dbtable=name, **self.options, **options)

    def exists(self, name: str) -> bool:
        try:
            return bool(self._load(name).columns)
        except (Py4JJavaError, PySparkException) as error:
            if any(message in str(error) for message in _TABLE_NOT_FOUND_MESSAGES):
                return False
            raise

    def read(self, name: str) -> DataFrame:
        unpartitioned_df = self._load(name)
        partition_col = self.split_by.get(name)
        if partition_col is None:
            return unpartitioned_df
        non_null_df = unpartitioned_df.select(partition_col).dropna()
        bounds = [
            non_null_df.orderBy(order(partition_col)).first()
            for order in (F.asc, F.desc)
        ]
        if bounds[0] is None:
            return unpartitioned_df
        return self._load(
            name,
            partitionColumn=partition_col,
            lowerBound=bounds[0][0],
            upperBound=bounds[1][0] + 1,
        )

    def create(self, name: str, schema: StructType | str) -> None:
        self._save(name, create_small_df(self.spark, [], schema), "ignore")

    def append(self, name: str, df: DataFrame) -> None:
        self._save(
            name, materialize(conform_to_schema(df, self._load(name).schema)), "append"
        )

    def replace(self, name: str, df: DataFrame) -> None:
        self._save(name, materialize(df), "overwrite")

    def refill(self, name: str, df: DataFrame) -> None:
        conformed_df = materialize(conform_to_schema(df, self._load(name).schema))
        self._save(name, conformed_df, "overwrite", truncate=True)

    def add_column(
        self, name: str, column: str, data_type: str, default: int | float
    ) -> None:
        """Add a column by recreating the table, since Spark's JDBC writer cannot alter one."""
        self.replace(
            name, self.read(name).withColumn(column, F.lit(default).cast(data_type))
        )
