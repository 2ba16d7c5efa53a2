"""The table store interface, and helpers for copying tables between stores."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starsieve.sources.inputs import as_schema

WriteMode = Literal["append", "replace", "truncate"]


def get_column_default(field: StructField) -> str | None:
    """Return the column's default as a SQL expression, or None if it has no default."""
    return field.metadata.get("CURRENT_DEFAULT")


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns by name to match the schema, using defaults if missing."""
    source_types = {field.name: field.dataType for field in rows.schema}
    target_schema = as_schema(schema)
    if list(source_types.items()) == [
        (field.name, field.dataType) for field in target_schema
    ]:
        return rows

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        default = None if field.name in source_types else get_column_default(field)
        source = F.col(field.name) if default is None else F.expr(default)
        return source.cast(field.dataType).alias(field.name)

    return rows.select(*map(conform_column, target_schema))


class TableStore(ABC):
    """A store of named tables. The input to any write may be derived from the target table."""

    spark: SparkSession

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of the table."""

    @abstractmethod
    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not already exist."""

    @abstractmethod
    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to an existing table."""

    @abstractmethod
    def replace(self, name: str, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``."""

    @abstractmethod
    def refill(self, name: str, rows: DataFrame) -> None:
        """Overwrite the data of an existing table, keeping its definition."""

    @abstractmethod
    def add_column(
        self, name: str, column: str, data_type: str, default: int | float
    ) -> None:
        """Add a column, using the default value for existing rows."""

    def together(self) -> AbstractContextManager:
        """Commit the changes made in the block atomically, if the store supports it."""
        return nullcontext()

    def snapshot(self) -> "TableStore":
        """Return a snapshot for consistent reads across tables, if the store supports it."""
        return self

    def ensure_column(
        self, name: str, column: str, data_type: str, default: int | float
    ) -> bool:
        """Add a column if it is missing, and return whether it was added."""
        if column.lower() in map(str.lower, self.read(name).columns):
            return False
        self.add_column(name, column, data_type, default)
        return True

    def write(self, name: str, rows: DataFrame, mode: WriteMode) -> DataFrame:
        """Write rows in the given mode, creating the table if needed, and return the table."""
        writers = {
            "append": self.append,
            "replace": self.replace,
            "truncate": self.refill,
        }
        if mode not in writers:
            raise ValueError(
                f"Unknown write mode {mode!r}; choose one of {sorted(writers)}."
            )
        if mode != "replace":
            self.create(name, rows.schema)
        writers[mode](name, rows)
        return self.read(name)


def copy_table(
    source: TableStore,
    target: TableStore,
    name: str,
    mode: WriteMode,
    target_name: str | None = None,
) -> int:
    """Copy a whole table to another store, partition by partition, and return the row count."""
    rows = source.read(name)
    row_count = rows.count()
    target.write(target_name or name, rows, mode)
    return row_count
