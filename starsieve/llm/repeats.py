"""Corpus-wide exact substring deduplication: remove passages that occur in an earlier document.

A single suffix array over the corpus would not fit in memory, so suffixes are sharded by anchor
(see ``fragments``), which colocates all occurrences of a substring. Documents are partitioned into
*blocks* and anchors into the same number of *buckets*. Blocks send buckets two rounds of requests:

1. Count the occurrences of each anchor. A substring with a unique anchor cannot be a duplicate.
2. Find the windows of the remaining fragments that occur in an earlier document. Each bucket uses
   the suffix arrays of its shards, with common prefixes computed by interval expansion on their
   Burrows-Wheeler transforms (see ``suffixes``).

Requests and responses have one row per (block, bucket) pair, with packed arrays as values. Hashes
are used only for routing; duplicates are confirmed by comparing bytes. Texts are shuffled once, and
the shuffle output is reused for both rounds and for the final removal.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.llm import arrays
from starsieve.llm.expressions import text_bytes
from starsieve.llm.fragments import (
    NO_OWNER,
    Fragments,
    find_anchored_runs,
    extract_byte_spans,
)
from starsieve.llm.suffixes import find_min_owners
from starsieve.llm.tasks import release_memory, make_table_builder

# To limit skew, fragments of anchors above this count are spread across all buckets by window.
HOT_OCCURRENCES = 20_000
_MIN_BLOCK_BYTES = 1 << 18
_MAX_TASKS = 100_000
_SHARD_BYTES = (1 << 16) - 1
_SINGLE, _SHARED, _HOT = range(3)

_ANCHOR_SCHEMA = "block int, bucket int, keys binary, counts binary"
_FRAGMENT_SCHEMA = (
    "block int, bucket int, keys binary, owners binary, lengths binary, texts binary"
)
_RESPONSE_SCHEMA = "block int, bucket int, answer binary"
_DEDUPLICATED_SCHEMA = "text binary, removed array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    documents_df: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = True,
    anchor_bytes: int | None = None,
    block_bytes: int = 6 << 20,
    spans: str = "removed",
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns all rows and columns with the deduplicated ``text``. The merged byte ranges that were
    removed are stored in the column named by ``spans``, replacing it if it exists. Substrings are
    matched against the original input and never cross document boundaries. Repetition within a
    single document or id does not trigger removal. Null ids sort last, null texts stay null and an
    empty input yields an empty output. The input is read twice and must not change between reads.

    If ``whole_characters`` is true, partially covered characters are kept. Otherwise, ``text`` is
    returned as binary.

    ``anchor_bytes`` and ``block_bytes`` affect only performance; increase both for terabyte-scale
    corpora. Longer anchors are more often unique, but their fragments overlap more. Larger blocks
    pack requests into fewer rows, but a task needs up to 40 times ``block_bytes`` of memory.
    """
    anchor_size = anchor_bytes or max(2 * min_bytes // 5, min_bytes - 30, 1)
    if not 0 < anchor_size <= min_bytes <= 1000:
        raise ValueError("Lengths must satisfy 0 < anchor_bytes <= min_bytes <= 1000.")
    passthrough_columns = [
        name for name in documents_df.columns if name not in ("text", spans)
    ]
    aliases = {name: f"column_{i}" for i, name in enumerate(passthrough_columns)}
    passthrough_struct = F.struct(
        F.isnull("text").alias("no_text"),
        *(documents_df[f"`{name}`"].alias(alias) for name, alias in aliases.items()),
    )
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_OWNER))
    input_df = documents_df.select(
        owner.alias("owner"), text_bytes(), passthrough_struct.alias("rest")
    )

    layout = _PartitionLayout(
        min_bytes,
        anchor_size,
        _choose_block_count(input_df, block_bytes),
        HOT_OCCURRENCES,
    )
    block_id = F.pmod(F.xxhash64("owner", F.length("text")), F.lit(layout.parts)).cast(
        "int"
    )
    blocks_df = input_df.withColumn("block", block_id)

    def apply_to_blocks(
        responses_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        task = _make_arrow_task(
            input_df,
            lambda docs, responses: func(_DocumentBlock(docs, layout), responses),
            schema,
        )
        cogrouped = layout.deal(blocks_df, "block").cogroup(
            layout.deal(responses_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda docs, responses: task(docs, responses), schema
        )

    anchors_df = layout.apply(
        blocks_df,
        "block",
        lambda docs: _DocumentBlock(docs, layout).anchors(),
        _ANCHOR_SCHEMA,
    )
    anchor_classes_df = layout.apply(
        anchors_df, "bucket", layout.classify_anchors, _RESPONSE_SCHEMA
    )
    anchor_classes_df = anchor_classes_df.withColumn("question", F.lit(1))
    fragments_df = apply_to_blocks(
        anchor_classes_df, _DocumentBlock.fragments, _FRAGMENT_SCHEMA
    )
    duplicates_df = layout.apply(
        fragments_df, "bucket", layout.find_repeats, _RESPONSE_SCHEMA
    )
    deduplicated_df = apply_to_blocks(
        anchor_classes_df.union(duplicates_df.withColumn("question", F.lit(2))),
        lambda block, responses: block.cut(responses, whole_characters),
        StructType(
            [input_df.schema["rest"], *StructType.fromDDL(_DEDUPLICATED_SCHEMA)]
        ).toNullable(),
    )

    text = F.col("text").cast("string" if whole_characters else "binary")
    columns = {name: F.col("rest")[alias] for name, alias in aliases.items()}
    columns["text"] = F.when(~F.col("rest.no_text"), text)
    output_columns = (
        columns[name].alias(name) for name in documents_df.columns if name in columns
    )
    return deduplicated_df.select(*output_columns, F.col("removed").alias(spans))


def _choose_block_count(rows: DataFrame, block_bytes: int) -> int:
    """Choose enough blocks to fit ``block_bytes`` each, or more if cores would otherwise be idle."""
    total_bytes = rows.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        total_bytes // block_bytes + 1,
        min(parallelism, total_bytes // _MIN_BLOCK_BYTES),
    )


def _make_arrow_task(
    rows: DataFrame, func: Callable, schema: StructType | str
) -> Callable[..., pa.Table]:
    build_table = make_table_builder(rows, schema)

    def run_task(*tables: pa.Table) -> pa.Table:
        result = build_table(func(*tables))
        release_memory()
        return result

    return run_task


def _unpack(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat ``dtype`` array and its row offsets."""
    data, offsets = arrays.flatten_binary_column(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class _PartitionLayout:
    """Partitioning settings and bucket-side request handlers."""

    window: int
    anchor: int
    parts: int
    hot_occurrences: int

    def deal(self, rows: DataFrame, part: str) -> GroupedData:
        """Repartition blocks or buckets evenly across tasks and group by the ``part`` column."""
        num_partitions = min(self.parts, _MAX_TASKS)
        return (
            rows.repartitionById(num_partitions, part).toDF(*rows.columns).groupBy(part)
        )

    def apply(
        self, rows: DataFrame, part: str, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block or bucket; it must return the columns of ``schema``."""
        task = _make_arrow_task(rows, func, schema)
        return self.deal(rows, part).applyInArrow(lambda table: task(table), schema)

    def as_key(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket id in the high 32 bits. Buckets receive only the low 32."""
        return (hashes >> 32) * np.uint64(self.parts) >> 32 << 32 | hashes & 0xFFFFFFFF

    def classify_anchors(self, requests: pa.Table) -> tuple:
        """Classify each anchor as single, shared or hot by its corpus-wide count."""
        keys, offsets = _unpack(requests["keys"], np.uint32)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, _unpack(requests["counts"], np.uint32)[0])
        anchor_classes = np.digitize(
            totals, [1, self.hot_occurrences], right=True
        ).astype(np.uint8)
        return (
            requests["block"],
            requests["bucket"],
            arrays.to_binary_column(anchor_classes[codes], offsets),
        )

    def find_repeats(self, requests: pa.Table) -> tuple:
        """Flag each fragment window that also occurs in an earlier document."""
        keys, row_offsets = _unpack(requests["keys"], np.uint32)
        owners, _ = _unpack(requests["owners"], np.int64)
        lengths, _ = _unpack(requests["lengths"], np.uint16)
        data, _ = _unpack(requests["texts"], np.uint8)
        texts = arrays.to_binary_column(data, arrays.lengths_to_offsets(lengths))
        fragments = Fragments(texts, keys, owners, self.window)
        unique, expand_flags = fragments.distinct()
        is_duplicate = expand_flags(self._repeated_windows(unique))
        response_offsets = arrays.lengths_to_offsets(fragments.window_counts())[
            row_offsets
        ]
        return (
            requests["block"],
            requests["bucket"],
            arrays.to_binary_column(is_duplicate, response_offsets),
        )

    def _repeated_windows(self, unique: Fragments) -> np.ndarray:
        """Flag duplicate windows using shards that fit the CPU cache and never split a key."""
        data, offsets = arrays.flatten_binary_column(unique.texts)
        counts = unique.window_counts()
        key_offsets = arrays.run_offsets(unique.keys)
        flags = []
        for key_batch in arrays.batch_by_weight(
            np.diff(offsets[key_offsets]), _SHARD_BYTES
        ):
            shard = slice(key_offsets[key_batch.start], key_offsets[key_batch.stop])
            text = data[offsets[shard.start] : offsets[shard.stop]]
            window_starts = arrays.concat_ranges(
                offsets[shard] - offsets[shard.start], counts[shard]
            )
            owners = np.full(len(text), NO_OWNER)
            owners[window_starts] = np.repeat(unique.owners[shard], counts[shard])
            flags.append(
                (find_min_owners(text, owners, self.window) < owners)[window_starts]
            )
        return np.concatenate(flags)


class _DocumentBlock:
    """The documents of one block, sorted deterministically.

    Every read of the block produces the same requests, so responses do not need to echo them.
    """

    def __init__(self, rows: pa.Table, layout: _PartitionLayout):
        self.layout = layout
        self.rows = rows.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.data, self.offsets = arrays.flatten_binary_column(self.rows["text"])
        runs = find_anchored_runs(self.data, self.offsets, layout.window, layout.anchor)
        self.starts, self.counts, hashes = runs
        self.keys, self.key_of_run = np.unique(
            layout.as_key(hashes), return_inverse=True
        )

    def anchors(self) -> tuple:
        """Build the round 1 requests: each distinct anchor with its count in this block."""
        routing_columns, bucket_offsets = self._address(self.keys)
        return *routing_columns, arrays.to_binary_column(
            np.bincount(self.key_of_run).astype(np.uint32), bucket_offsets
        )

    def fragments(self, responses: pa.Table) -> tuple:
        """Build the round 2 requests: each distinct fragment whose anchor occurs more than once."""
        _, candidates, _ = self._candidates(responses)
        routing_columns, bucket_offsets = self._address(candidates.keys)
        data, offsets = arrays.flatten_binary_column(candidates.texts)
        return (
            *routing_columns,
            arrays.to_binary_column(candidates.owners, bucket_offsets),
            arrays.to_binary_column(np.diff(offsets).astype(np.uint16), bucket_offsets),
            arrays.to_binary_column(data, offsets[bucket_offsets]),
        )

    def cut(self, responses: pa.Table, whole_characters: bool) -> tuple:
        """Return each document's passthrough columns, deduplicated bytes and removed ranges."""
        runs, _, expand_flags = self._candidates(responses)
        is_duplicate = expand_flags(self._answer(responses, 2).view(bool))
        starts, ends = self._cover(
            arrays.concat_ranges(self.starts[runs], self.counts[runs])[is_duplicate]
        )
        if whole_characters:
            starts, ends = self._shrink(starts, ends)

        boundaries = np.column_stack((starts, ends)).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        remaining_bytes = self.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(starts, self.offsets)
        offsets = self.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        removed_spans = pa.ListArray.from_arrays(span_offsets, spans)
        return (
            self.rows["rest"],
            arrays.to_binary_column(remaining_bytes, offsets),
            removed_spans,
        )

    def _address(self, keys: np.ndarray) -> tuple[tuple, np.ndarray]:
        """Group sorted keys by bucket; return the (block, bucket, keys) columns and bucket offsets."""
        bucket_offsets = arrays.run_offsets(keys >> 32)
        buckets = (keys[bucket_offsets[:-1]] >> 32).astype(np.int32)
        blocks = np.full_like(buckets, self.rows["block"][0].as_py())
        return (
            blocks,
            buckets,
            arrays.to_binary_column(keys.astype(np.uint32), bucket_offsets),
        ), bucket_offsets

    @staticmethod
    def _answer(responses: pa.Table, round_number: int) -> np.ndarray:
        round_responses = responses.filter(
            responses["question"].to_numpy() == round_number
        )
        return arrays.flatten_binary_column(
            round_responses.sort_by("bucket")["answer"]
        )[0]

    def _candidates(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, Fragments, Callable]:
        """Return candidate runs, fragments to check, and a function mapping flags back to the runs."""
        anchor_classes = self._answer(responses, 1)
        window = self.layout.window
        runs = np.flatnonzero(anchor_classes[self.key_of_run] != _SINGLE)
        texts = extract_byte_spans(
            self.data, self.starts[runs], self.counts[runs] + window - 1
        )
        owners = self.rows["owner"].to_numpy()[
            arrays.find_item_indices(self.starts[runs], self.offsets)
        ]
        keys = self.keys[self.key_of_run[runs]]
        unique, expand_to_runs = Fragments(texts, keys, owners, window).distinct()
        is_hot = np.isin(unique.keys, self.keys[anchor_classes == _HOT])
        if not is_hot.any():
            return runs, unique, expand_to_runs
        candidates, expand_to_unique = unique.split(
            is_hot, self.layout.as_key
        ).distinct()
        return (
            runs,
            candidates,
            lambda is_duplicate: expand_to_runs(expand_to_unique(is_duplicate)),
        )

    def _cover(self, window_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows within each text. Starts must be sorted ascending."""
        is_doc_start = np.zeros(len(self.data) + 1, bool)
        is_doc_start[self.offsets] = True
        is_span_start = is_doc_start[window_starts]
        is_span_start[:1] = True
        is_span_start[1:] |= np.diff(window_starts) > self.layout.window
        return (
            window_starts[is_span_start],
            window_starts[np.roll(is_span_start, -1)] + self.layout.window,
        )

    def _shrink(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shrink ranges to UTF-8 character boundaries, dropping any that become empty."""
        is_continuation = np.append(self.data & 0xC0 == 0x80, False)
        is_continuation[self.offsets] = False
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        return starts[starts < ends], ends[starts < ends]
