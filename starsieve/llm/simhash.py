"""Cluster near-duplicate documents by SimHash, using an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
The index has a posting list per (position, byte). Only pairs that co-occur in at least ``8 - d``
posting lists become candidates for the exact distance check.

A full posting list would hold 1/256 of the corpus, so the index is sharded by a pair's first
matching bytes, and each shard counts matches at the positions after them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsieve.llm.arrays import batch_by_weight, concat_ranges, run_offsets
from starsieve.llm.components import connected_components, find_local_components
from starsieve.llm.tasks import map_batches, make_text_udf_column
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

# Larger shards are salted into parts of about this size. Each pair of parts is compared as a tile.
PART_ROWS = 512
HASH_SEED = 42
_PAIR_BATCH_SIZE = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than a shingle
    is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``fingerprint``, treating null text as empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        )

    fingerprint_col = make_text_udf_column(
        documents, fingerprint_batch, "bigint"
    ).alias("fingerprint")
    return documents.select(F.col("doc_id").cast("long"), fingerprint_col)


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and ``component_id`` (its cluster's minimum ID).

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Identical fingerprints are indexed once, and texts that are null or have no words are clustered
    like any other. Duplicate IDs keep their lowest fingerprint, and null IDs are dropped.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    fingerprints = compute_fingerprints(
        documents.where("doc_id IS NOT NULL"), shingle_words
    )
    deduplicated = fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )
    return cluster_fingerprints(deduplicated, max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, key_bytes: int | None = None
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    ``key_bytes`` is the shard key length and only affects performance. It defaults to two, or
    three if the average shard would exceed ``PART_ROWS``.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "Fingerprints share a byte for certain only up to a distance of 7."
        )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    key_bytes = key_bytes or (2 if nodes.count() <= PART_ROWS * 256**2 else 3)
    components = connected_components(
        _build_edges(nodes, max_distance, min(key_bytes, 7 - max_distance))
    )
    component_lookup = join_lookup(nodes, components, "node", stored=True).select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return join_lookup(fingerprints, component_lookup, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster, with all its columns.

    Rows with a null ID are kept, as are all rows that share a retained ID.
    """
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    duplicate_ids = clusters.where("doc_id != component_id").select("doc_id")
    return join_lookup(documents, duplicate_ids, "doc_id", "anti")


def _build_edges(nodes: DataFrame, max_distance: int, key_bytes: int) -> DataFrame:
    """Build enough edges to connect all distinct fingerprints within ``max_distance``."""
    min_matches = 8 - max_distance - key_bytes
    shards = F.array(*map(_shard_key, combinations(range(8 - min_matches), key_bytes)))
    entries = nodes.select(
        F.struct("fingerprint", "node").alias("entry"), F.inline(shards)
    )

    shard_cols = ["positions", "key"]
    part_counts = entries.groupBy(shard_cols).agg(
        F.ceil(F.count("*") / PART_ROWS).alias("parts")
    )
    entries = join_lookup(entries, part_counts.where("parts > 1"), shard_cols).fillna(
        {"parts": 1}
    )
    salt = F.pmod(F.xxhash64("entry.fingerprint"), "parts")
    replicated = entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiles = replicated.groupBy(
        *shard_cols, F.least(salt, "partner"), F.greatest(salt, "partner")
    ).agg(F.collect_list("entry").alias("entries"))
    return map_batches(
        tiles.where(F.size("entries") > 1).select("positions", "entries"),
        partial(_find_tile_edges, tallied=min_matches, max_distance=max_distance),
        "node bigint, other bigint",
    )


def _shard_key(positions: tuple[int, ...]) -> Column:
    """Build a struct of the byte positions, as a bitset, and the fingerprint masked to them."""
    mask = reduce(
        Column.bitwiseOR,
        (F.shiftleft(F.lit(0xFF).cast("long"), 8 * position) for position in positions),
        F.lit(0).cast("long"),
    )
    return F.struct(
        F.lit(sum(1 << position for position in positions)).alias("positions"),
        F.col("fingerprint").bitwiseAND(mask).alias("key"),
    )


def _find_tile_edges(
    tiles: pa.RecordBatch, tallied: int, max_distance: int
) -> Iterator[tuple]:
    """Yield a spanning forest of the near-duplicate pairs in each batch of tiles.

    Pairs with at least ``tallied`` matching bytes after the shard key are verified by Hamming
    distance.
    """
    sizes = tiles["entries"].value_lengths().to_numpy().astype(np.int64)
    for batch_slice in batch_by_weight(sizes**2, _PAIR_BATCH_SIZE):
        fingerprints, nodes = (
            field.to_numpy()
            for field in tiles["entries"][batch_slice].flatten().flatten()
        )
        fingerprints = fingerprints.view(np.uint64)
        tile_ids = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), sizes[batch_slice]
        )
        left, right, match_counts = _count_shared_bytes(
            fingerprints, tile_ids, tiles["positions"].to_numpy()[tile_ids]
        )
        left = left[match_counts >= tallied]
        right = right[match_counts >= tallied]
        within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield find_local_components(
            nodes[left[within_distance]], nodes[right[within_distance]]
        )


def _count_shared_bytes(
    fingerprints: np.ndarray, tile_ids: np.ndarray, key_positions: np.ndarray
) -> tuple:
    """Return same-tile index pairs with matching bytes after the shard key, and match counts."""
    pairs = []
    for position, values in enumerate(fingerprints.view(np.uint8).reshape(-1, 8).T):
        eligible_rows = np.flatnonzero(key_positions < 1 << position)
        terms = tile_ids[eligible_rows] * 256 + values[eligible_rows]
        order = np.argsort(terms, kind="stable")
        postings = eligible_rows[order]
        bounds = run_offsets(terms[order])
        next_indices = np.arange(1, len(postings) + 1)
        pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - next_indices
        pairs.append(
            np.repeat(postings, pair_counts) * len(fingerprints)
            + postings[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(pairs), return_counts=True)
    return *np.divmod(pairs, len(fingerprints)), match_counts
