"""A database of Parquet tables with atomic multi-table commits."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starsieve.session import wide_rows
from starsieve.sources.files import VERSION_GLOB, Location
from starsieve.sources.inputs import as_schema
from starsieve.sources.journal import CommitLog
from starsieve.sources.stores import TableStore, conform_to_schema

# Serializes commits and temp view registration across the threads of one application.
_warehouse_lock = Lock()


@dataclass(frozen=True)
class _TableMetadata:
    """A table's definition and data folders, given relative to the table root or as full URIs."""

    columns: dict
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The table's Spark schema."""
        return StructType.fromJson(self.columns)


class Warehouse(TableStore):
    """Tables under one folder, with one writing application at a time and any number of readers.

    Data files are immutable. Every write goes to a new folder, and takes effect when the next
    manifest, which lists the folders of all tables, is committed. A load that fails at any point
    therefore leaves all tables unchanged.
    """

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder.absolute()
        self._manifests = CommitLog(self.folder / "_manifests")
        self._pinned: dict[str, _TableMetadata] | None = None

    def _manifest(self, commit_id: int) -> dict[str, _TableMetadata]:
        return {
            name: _TableMetadata(**table)
            for name, table in self._manifests.read(commit_id).items()
        }

    def _tables(self) -> dict[str, _TableMetadata]:
        if self._pinned is not None:
            return self._pinned
        return self._manifest(self._manifests.last_number())

    def _table(self, name: str) -> _TableMetadata:
        if (table := self._tables().get(name)) is None:
            raise LookupError(f"There is no table {name} in {self.folder.uri}.")
        return table

    def _change(self, changes: dict[str, _TableMetadata]) -> None:
        if self._pinned is not None:
            self._pinned.update(changes)
            return
        with _warehouse_lock:
            last_commit_id = self._manifests.last_number()
            tables = self._manifest(last_commit_id) | changes
            self._manifests.commit(
                last_commit_id + 1,
                {name: asdict(table) for name, table in tables.items()},
            )

    def _store(
        self,
        name: str,
        table: _TableMetadata,
        rows: DataFrame,
        retained_folders: list[str],
    ) -> None:
        """Write rows to a new version folder, and point the table at it and the retained ones."""
        version = (self.folder / name).next_version()
        with wide_rows(rows.sparkSession):
            conform_to_schema(rows, table.schema).write.parquet(
                version.uri, partitionBy=table.partition_by
            )
        new_folders = [version.name]
        if table.partition_by:
            new_folders = [
                f"{version.name}/{partition.name}" for partition in version.glob("*=*")
            ]
        self._change(
            {name: replace(table, folders=retained_folders + new_folders, notes={})}
        )

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        root = self.folder / name
        reader = self.spark.read.schema(table.schema)
        if table.partition_by and table.folders:
            reader = reader.options(basePath=root.uri, ignoreInvalidPartitionPaths=True)
        return reader.parquet(
            *(path if ":/" in path else (root / path).uri for path in table.folders)
        )

    def create(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        if not self.exists(name):
            self._change(
                {name: _TableMetadata(as_schema(schema).jsonValue(), partition_by)}
            )

    def append(self, name: str, rows: DataFrame) -> None:
        table = self._table(name)
        self._store(name, table, rows, table.folders)

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        self._store(
            name, _TableMetadata(rows.schema.jsonValue(), partition_by), rows, []
        )

    def adopt(self, name: str, schema: StructType | str, location: Location) -> None:
        """Create or replace a table backed by external Parquet files, which must not change."""
        self._change(
            {
                name: _TableMetadata(
                    as_schema(schema).jsonValue(), None, [location.absolute().uri]
                )
            }
        )

    def refill(self, name: str, rows: DataFrame) -> None:
        self._store(name, self._table(name), rows, [])

    def replace_partition(
        self, name: str, partition_value: int, rows: DataFrame
    ) -> None:
        """Overwrite one partition with the rows, leaving other partitions unchanged."""
        table = self._table(name)
        retained_folders = [
            folder
            for folder in table.folders
            if not folder.endswith(f"={partition_value}")
        ]
        self._store(
            name,
            table,
            rows.withColumn(table.partition_by, F.lit(partition_value)),
            retained_folders,
        )

    def add_column(
        self, name: str, column: str, data_type: str, default: int | float
    ) -> None:
        table = self._table(name)
        defaults = dict.fromkeys(("CURRENT_DEFAULT", "EXISTS_DEFAULT"), str(default))
        schema = table.schema.add(
            column, DataType.fromDDL(data_type), metadata=defaults
        )
        self._change({name: replace(table, columns=schema.jsonValue())})

    def notes(self, name: str) -> dict[str, int]:
        """Return the statistics recorded for a table since its data last changed."""
        return self._table(name).notes

    def note(self, name: str, **stats: int) -> None:
        """Record statistics on a table's current data, such as its maximum ID, in the manifest."""
        table = self._table(name)
        self._change({name: replace(table, notes=table.notes | stats)})

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all changes in the block atomically in one manifest, unless the block raises.

        Until then, ``read`` on this instance returns the uncommitted data so that it can be
        validated, while all other readers see the previously committed data.
        """
        previous_pinned = self._pinned
        original_tables = self._tables()
        staged_tables = self._pinned = dict(original_tables)
        try:
            yield
        finally:
            self._pinned = previous_pinned
        self._change(
            {
                name: table
                for name, table in staged_tables.items()
                if table != original_tables.get(name)
            }
        )

    def snapshot(self) -> "Warehouse":
        snapshot = copy(self)
        snapshot._pinned = dict(self._tables())
        return snapshot

    def table_names(self) -> list[str]:
        """Return the table names in sorted order."""
        return sorted(self._tables())

    def expired_folders(self) -> list[str]:
        """List unreferenced version folders. They are safe to delete while no job is running."""
        tables = self._tables().items()
        referenced = {
            (name, path.split("/")[0])
            for name, table in tables
            for path in table.folders
        }
        versions = self.folder.glob(f"*/{VERSION_GLOB}")
        return [
            version.uri
            for version in versions
            if (version.parent.name, version.name) not in referenced
        ]

    def sql(self, statement: str, parameters: dict | None = None) -> DataFrame:
        """Run a SQL query on a consistent snapshot, exposing each table by name as a temp view."""
        snapshot = self.snapshot()
        with _warehouse_lock, ExitStack() as cleanup:
            for name in snapshot.table_names():
                snapshot.read(name).createTempView(f"`{name}`")
                cleanup.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(statement, args=parameters)
