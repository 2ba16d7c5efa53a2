"""Split documents into training sequences whose lengths are powers of two.

A 13-token document yields sequences of 8, 4 and 1 tokens. Sequences are never padded and never
cross document boundaries; each training step uses a batch of equal-length sequences. See Pouransari
et al., "Dataset Decomposition" (2024).
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsieve.llm import arrays, chunks
from starsieve.llm.tasks import map_texts
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_split(
    documents_df: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = 4096,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the ids into segments, longest first.

    Each segment has a ``doc_id``, a ``start`` token offset, a ``length``, the document's total
    ``doc_tokens``, and its token ``ids`` packed as little-endian uint32. A null or empty text yields
    one segment containing only the EOS token. Rows are split independently, including duplicates
    and rows with a null id. Other columns are ignored. No shuffle is required.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError("max_tokens must be a power of two.")
    tokenizer = chunks.broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        encoded, chunk_offsets = _get_encoder(tokenizer.value)(texts)
        data, offsets = arrays.flatten_binary_column(encoded)
        offsets = offsets[chunk_offsets] // 4
        ids = np.insert(data.view("<u4"), offsets[1:], eos_token_id)
        doc_lengths = np.diff(offsets) + 1
        rows, lengths = _split_into_powers_of_two(doc_lengths, max_tokens)
        segment_offsets = arrays.lengths_to_offsets(lengths)
        starts = segment_offsets[:-1] - arrays.lengths_to_offsets(doc_lengths)[rows]
        return (
            doc_ids.take(rows),
            starts,
            lengths,
            doc_lengths[rows],
            arrays.to_binary_column(ids, segment_offsets),
        )

    return map_texts(
        documents_df, "doc_id", split_batch, _SEGMENT_SCHEMA, chunks.BATCH_BYTES
    )


def bucket_by_length(segments_df: DataFrame, batch_tokens: int = 4096) -> DataFrame:
    """Bucket segments by length and assign each a sequence id, longest bucket first.

    Adds a contiguous, zero-based ``sequence_id`` and a ``batch_no``. Sequences with the same length
    and batch number total ``batch_tokens`` tokens, except in a bucket's last batch. Segments are not
    shuffled: each partition is sorted by length and materialized, and only the counts are
    aggregated. Order within a bucket follows the input partition order.
    """
    segments_df = segments_df.drop("sequence_id", "batch_no")
    indexed_df = materialize(
        segments_df.sortWithinPartitions(F.desc("length"), "doc_id", "start").select(
            F.struct("*").alias("piece"),
            "length",
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    partition_stats_df = materialize(
        indexed_df.groupBy("length", "task").agg(
            F.count("*").alias("n"), F.min("place").alias("first")
        )
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("n")
    offsets_df = partition_stats_df.select(
        "length", "task", (preceding_count - F.col("first")).alias("shift")
    )
    bucket_counts = partition_stats_df.groupBy("length").sum("n").collect()
    bucket_offset = sum(
        F.when(F.col("length") < length, n).otherwise(0).cast("long")
        for length, n in bucket_counts
    )

    rank = F.col("place") + F.col("shift")
    batch_size = F.greatest(F.floor(batch_tokens / F.col("length")), F.lit(1))
    return join_lookup(indexed_df, offsets_df, ["length", "task"]).select(
        "piece.*",
        (rank + bucket_offset).alias("sequence_id"),
        F.floor(rank / batch_size).alias("batch_no"),
    )


def _split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lengths into powers of two up to ``max_length``; return each segment's row and size."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // sizes
    counts[:, 1:] &= 1
    rows = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return rows, np.repeat(np.tile(sizes, len(doc_lengths)), counts.ravel())


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> chunks.ChunkCache:
    """Return the worker's cached encoder, which maps text chunks to packed token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(uncached_chunks: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            uncached_chunks, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            encoding.word_ids, np.arange(len(uncached_chunks) + 1)
        )
        return arrays.to_binary_column(np.array(encoding.ids, "<u4"), offsets)

    return chunks.ChunkCache(tokenizer_json, encode)
