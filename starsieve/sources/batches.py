"""An append table written in numbered batches.

A batch becomes visible only once it is fully written, and rewriting a batch number supersedes the
earlier attempt. Writes are therefore idempotent: retrying an interrupted load adds no duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsieve.session import wide_rows
from starsieve.sources.files import SUCCESS_MARKER, VERSION_GLOB, Location
from starsieve.sources.inputs import as_schema, create_small_df
from starsieve.sources.stores import conform_to_schema


def _folder_name(batch: int) -> str:
    return f"{batch:010d}"


def _batch_glob_from(start_batch: int) -> str:
    """Build a glob for batch folders from ``start_batch`` onward, to avoid listing earlier ones."""
    name = _folder_name(start_batch)
    later_patterns = [
        f"{name[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(name)
        if digit != "9"
    ]
    return "{" + ",".join([name, *later_patterns]) + "}"


class AppendTable:
    """A Parquet table made up of numbered batches, each optionally partitioned by one column."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.folder = folder
        self.schema = as_schema(schema)
        self.partition_by = partition_by

    def batches(self, start_batch: int = 0) -> dict[int, str]:
        """Map each committed batch from ``start_batch`` onward to its folder, in ascending order."""
        markers = self.folder.glob(
            f"{_batch_glob_from(start_batch)}/{VERSION_GLOB}/{SUCCESS_MARKER}"
        )
        return {int(marker.parent.parent.name): marker.parent.uri for marker in markers}

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        version_uri = (self.folder / _folder_name(batch)).next_version().uri
        with wide_rows(rows.sparkSession):
            conform_to_schema(rows, self.schema).write.parquet(
                version_uri, partitionBy=self.partition_by
            )
        return self._scan([version_uri])

    def read(self, start_batch: int = 0) -> DataFrame:
        """Read all committed batches, or read incrementally from ``start_batch`` onward."""
        return self._scan(list(self.batches(start_batch).values()))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_small_df(spark, [], self.schema)
        # Allow partition discovery across multiple root paths, one per batch.
        reader = spark.read.option("ignoreInvalidPartitionPaths", True)
        return reader.schema(self.schema).parquet(*folders)
