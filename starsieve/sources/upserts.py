"""A keyed table whose upsert cost depends on the data a batch touches, not on its history."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starsieve.session import wide_rows
from starsieve.sources.files import VERSION_GLOB, Location
from starsieve.sources.inputs import as_schema, create_small_df
from starsieve.sources.journal import CommitLog
from starsieve.sources.stores import conform_to_schema

_BATCH = "_batch"
_RANGE = "key_range"
_PART = "part"


@dataclass
class _KeyRange:
    """A range of the leading key, from ``low`` (stored as a string) up to the next range's."""

    low: str | None = None
    folders: list[str] = field(default_factory=list)
    rows: int = 0
    compacted_rows: int = 0


class UpsertTable:
    """A table with one current row per key, range-partitioned by the first key column.

    A batch adds one folder to each range that it touches. A range is compacted independently once
    it has ``compact_every`` folders or exceeds twice the larger of ``range_rows`` and its last
    compacted size, and is then split into ranges of about ``range_rows`` rows. A batch becomes
    visible on commit, and rewriting a batch ID supersedes the earlier attempt, so retrying an
    interrupted load is idempotent.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 16,
        range_rows: int = 20_000_000,
    ):
        self.folder = folder
        self.schema = as_schema(schema)
        self.key = list(key)
        self.compact_every = compact_every
        self.range_rows = range_rows
        self._stamped = StructType([*self.schema, StructField(_BATCH, LongType())])
        self._commits = CommitLog(folder / "_commits")

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return self._state().get("batch", -1) + 1

    def notes(self) -> dict[str, int]:
        """Return the statistics committed with the last batch."""
        return self._state().get("notes", {})

    def read(
        self, before: float = float("inf"), keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally as of just before batch ``before``.

        With ``keys_of``, return only rows whose key occurs in it, and skip unrelated ranges.
        """
        ranges = self._ranges(before)
        if keys_of is None or not ranges[0].folders:
            return self._current(ranges).drop(_BATCH)
        leading_key = F.col(self.key[0])
        range_ids, *key_bounds = keys_of.agg(
            F.collect_set(self._range_number(ranges)),
            F.min(leading_key),
            F.max(leading_key),
        ).first()
        matching_ranges = [ranges[range_id] for range_id in range_ids]
        keys_df = keys_of.select(*self.key).distinct()
        df = (
            self._scan(matching_ranges)
            .where(leading_key.between(*key_bounds))
            .join(keys_df, self.key, "semi")
        )
        return self._current(matching_ranges, df).drop(_BATCH)

    def upsert(self, batch_id: int, df: DataFrame, **notes: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the stored batch."""
        ranges = self._ranges(before=batch_id)
        batch_df = conform_to_schema(
            df.withColumn(_BATCH, F.lit(batch_id)), self._stamped
        )
        ranged_df = batch_df.withColumn(_RANGE, self._range_number(ranges))
        if len(ranges) > 1:
            ranged_df = ranged_df.hint("rebalance", F.col(_RANGE))
        folder, stored_df = self._write(batch_id, ranged_df, _RANGE)
        for range_id, count in stored_df.groupBy(_RANGE).count().collect():
            ranges[range_id].folders.append(f"{folder}/{_RANGE}={range_id}")
            ranges[range_id].rows += count
        ranges = self._compact(batch_id, ranges)
        state = {"batch": batch_id, "notes": notes, "ranges": list(map(asdict, ranges))}
        self._commits.commit(self._commits.last_number() + 1, state)
        return stored_df.select(self.schema.names)

    def expired_folders(self) -> list[str]:
        """List the folders not needed for the current state or to replay the last batch."""
        ranges = self._ranges(float("inf")) + self._ranges(before=self.next_batch() - 1)
        root = (self.folder / "batches").absolute()
        referenced = (
            folder.partition(f"/{_PART}=")[0]
            for key_range in ranges
            for folder in key_range.folders
        )
        stored_uris = {
            location.uri for location in root.glob(f"*/{VERSION_GLOB}/{_RANGE}=*")
        }
        return sorted(stored_uris - {(root / name).uri for name in referenced})

    def _state(self, before: float = float("inf")) -> dict:
        states = map(self._commits.read, range(self._commits.last_number(), 0, -1))
        return next((state for state in states if state["batch"] < before), {})

    def _ranges(self, before: float) -> list[_KeyRange]:
        return [_KeyRange(**entry) for entry in self._state(before).get("ranges", [{}])]

    def _range_number(self, ranges: list[_KeyRange]) -> Column:
        """Find the range index of each row's key by binary search. Nulls map to the first range."""
        if len(ranges) == 1:
            return F.lit(0)
        leading_key = self.key[0]
        lower_bounds = F.lit([key_range.low for key_range in ranges[1:]]).cast(
            ArrayType(self.schema[leading_key].dataType)
        )
        strides = F.lit([1 << bit for bit in reversed(range(len(ranges).bit_length()))])

        def advance_search(range_id: Column, stride: Column) -> Column:
            can_advance = F.get(lower_bounds, range_id + stride - 1) <= F.col(
                leading_key
            )
            return F.when(can_advance, range_id + stride).otherwise(range_id)

        return F.aggregate(strides, F.lit(0), advance_search)

    def _write(
        self, batch_id: int, df: DataFrame, *partition_by: str
    ) -> tuple[str, DataFrame]:
        version = (self.folder / f"batches/{batch_id:010d}").next_version()
        with wide_rows(df.sparkSession):
            df.write.parquet(version.uri, partitionBy=list(partition_by))
        stored_df = self.folder.spark.read.schema(df.schema).parquet(version.uri)
        return f"{version.parent.name}/{version.name}", stored_df

    def _scan(self, ranges: list[_KeyRange]) -> DataFrame:
        spark = self.folder.spark
        root = self.folder / "batches"
        folders = [
            (root / folder).uri for key_range in ranges for folder in key_range.folders
        ]
        if not folders:
            return create_small_df(spark, [], self._stamped)
        return spark.read.schema(self._stamped).parquet(*folders)

    def _current(
        self, ranges: list[_KeyRange], df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the ranges, or in their subset ``df`` if given."""
        df = self._scan(ranges) if df is None else df
        if all(len(key_range.folders) <= 1 for key_range in ranges):
            return df.select(self._stamped.names)
        latest_row = F.max_by(F.struct(self._stamped.names), _BATCH).alias("row")
        return df.groupBy(*self.key).agg(latest_row).select("row.*")

    def _compact(self, batch_id: int, ranges: list[_KeyRange]) -> list[_KeyRange]:
        """Rewrite each range that needs compaction as one or more new ranges, sorted by key."""
        to_compact = [
            key_range
            for key_range in ranges
            if len(key_range.folders) >= self.compact_every
            or key_range.rows > 2 * max(self.range_rows, key_range.compacted_rows)
        ]
        if not to_compact:
            return ranges
        leading_key = self.key[0]
        num_partitions = (
            sum(key_range.rows for key_range in to_compact) // self.range_rows + 1
        )
        repartitioned_df = self._current(to_compact).repartitionByRange(
            num_partitions, leading_key
        )
        oversized_ids = [
            range_id
            for range_id, key_range in enumerate(ranges)
            if key_range.rows > self.range_rows
        ]
        part = F.when(
            F.col(_RANGE).isin(oversized_ids), F.spark_partition_id()
        ).otherwise(0)
        ranged_df = repartitioned_df.withColumn(
            _RANGE, self._range_number(ranges)
        ).withColumn(_PART, part)
        sorted_df = ranged_df.sortWithinPartitions(_RANGE, _PART, *self.key)
        folder, stored_df = self._write(batch_id, sorted_df, _RANGE, _PART)

        stats_df = stored_df.groupBy(_RANGE, _PART).agg(
            F.min(leading_key).cast("string"), F.count("*")
        )
        replacements: dict[int, list[_KeyRange]] = {}
        for range_id, part, min_key, count in sorted(stats_df.collect()):
            lower_bound = min_key if range_id in replacements else ranges[range_id].low
            part_folders = [f"{folder}/{_RANGE}={range_id}/{_PART}={part}"]
            replacements.setdefault(range_id, []).append(
                _KeyRange(lower_bound, part_folders, count, count)
            )
        return [
            new
            for range_id, old in enumerate(ranges)
            for new in replacements.get(range_id, [old])
        ]
