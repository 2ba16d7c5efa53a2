"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's ``#`` positions and ignores those at its ``-`` positions.
The masks are chosen so that, wherever the substitutions in a window occur, at least one mask
placement avoids them all. Both tables are joined on the seed, and each candidate match is then
verified by comparing the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.llm import arrays
from starsieve.llm.tasks import map_texts
from starsieve.llm.words import Words
from starsieve.operators.columns import union_all
from starsieve.operators.joins import join_lookup
from starsieve.sources.scratch import materialize

# The Bloom filter of benchmark seeds has at most 2 ** MAX_FILTER_BITS 64-bit blocks (64 MB).
MAX_FILTER_BITS = 23
# Maximum distinct benchmark contexts per seed to compare pairwise with a candidate match.
MAX_CONTEXTS = 64
_SEED_SCHEMA = "id bigint, seed bigint, place int, n_words int, around array<int>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and spaced seed masks, validated to guarantee no false negatives."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-#-###", "###--#-##")

    def __post_init__(self):
        placements = [
            {offset + pos for pos, char in enumerate(mask) if char == "#"}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"No mask fits a window whose words {replaced} are replaced."
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each overlap's ``doc_id``, ``first_word`` and smallest matching ``item_id``.

    An overlap is a run of ``seeds.window`` document words that matches a run in a benchmark item
    with at most ``seeds.substitutions`` substitutions, ignoring case, punctuation and whitespace.
    Items shorter than the window must match exactly and in full. Items that are null, empty or
    shorter than every mask never match.

    Texts are not shuffled. A bounded-size Bloom filter, which has no false negatives, removes
    nearly all seeds of clean text before the join. Skewed seeds shared by many items, as in a
    common preamble, are matched by an equi-join on masked windows instead of pairwise comparison.
    """
    benchmark_seeds = _extract_seeds(benchmark, "item_id", seeds)
    length = F.least("n_words", F.lit(seeds.window)).alias("length")
    index = materialize(
        benchmark_seeds.groupBy("seed", length, "around").agg(
            F.min("id").alias("item_id")
        )
    )
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index)
    )
    probes = materialize(_extract_seeds(documents, "doc_id", seeds, bloom_broadcast))

    context_counts = index.groupBy("seed", "length").count()
    hot_keys = context_counts.where(F.col("count") > MAX_CONTEXTS).drop("count")
    match_dfs = []
    if not hot_keys.isEmpty():
        hot_index = join_lookup(index, hot_keys, hot_keys.columns, "semi")
        match_dfs.append(
            _match_by_exact_masks(
                join_lookup(probes, hot_keys, "seed", "inner"), hot_index, seeds
            )
        )
        index = join_lookup(index, hot_keys, hot_keys.columns, "anti")
    match_dfs.append(_match_by_comparison(probes, index, seeds))
    matches_by_window = union_all(match_dfs).groupBy(
        F.col("id").alias("doc_id"), "first_word"
    )
    return matches_by_window.agg(F.min("item_id").alias("item_id"))


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag (see ``find_overlaps``).

    ``n_overlaps`` counts the document's matching windows; ``item_id`` and ``first_word`` are each
    the minimum over those windows, or null if there are none. Null and empty texts are never
    flagged, and an empty benchmark flags nothing. Rows with the same ID, including a null ID, get
    the same result. Other columns are ignored.
    """
    overlaps = find_overlaps(documents, benchmark, seeds)
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_overlaps"),
        F.min("item_id").alias("item_id"),
        F.min("first_word").alias("first_word"),
    )
    flagged = join_lookup(
        documents.select("doc_id"), overlap_stats, "doc_id", null_safe=True
    )
    contaminated = F.isnotnull("n_overlaps").alias("contaminated")
    return flagged.select("doc_id", contaminated, *overlap_stats.columns[1:]).fillna(
        {"n_overlaps": 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` would not flag, preserving all columns."""
    contaminated_ids = (
        find_overlaps(documents, benchmark, seeds).select("doc_id").distinct()
    )
    return join_lookup(documents, contaminated_ids, "doc_id", "anti", null_safe=True)


def _window_offsets(seeds: SpacedSeeds) -> Column:
    """Return the start offsets, relative to a seed, of the windows that contain it."""
    return F.sequence(F.lit(-seeds.lead), F.lit(0))


def _match_by_comparison(
    probes: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on the seed and keep the surrounding windows within the allowed Hamming distance."""

    def mismatch_cost(actual: Column, expected: Column) -> Column:
        is_padding = (actual == 0) | (expected == 0)
        return F.when(is_padding, seeds.window).otherwise(
            (actual != expected).cast("int")
        )

    def is_match(offset: Column) -> Column:
        costs = F.slice("costs", offset + seeds.lead + 1, F.col("length"))
        max_cost = F.when(
            F.col("length") == seeds.window, seeds.substitutions
        ).otherwise(0)
        return F.aggregate(costs, F.lit(0), lambda acc, x: acc + x) <= max_cost

    benchmark_contexts = index.withColumnRenamed("around", "expected")
    candidates = join_lookup(probes, benchmark_contexts, "seed", "inner", stored=True)
    scored = candidates.withColumn(
        "costs", F.zip_with("around", "expected", mismatch_cost)
    )
    windows = scored.withColumn(
        "shift", F.explode(F.filter(_window_offsets(seeds), is_match))
    )
    return windows.selectExpr("id", "place + shift AS first_word", "item_id")


def _match_by_exact_masks(
    probes: DataFrame, index: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Equi-join the windows around seeds after masking each combination of substitution positions."""
    position_combinations = map(
        list, combinations(range(seeds.window), seeds.substitutions)
    )
    is_full_window = F.size("words") == seeds.window
    ignored_positions = F.when(
        is_full_window, F.lit(list(position_combinations))
    ).otherwise(F.lit([[-1]]))
    window = F.slice("around", F.col("shift") + seeds.lead + 1, F.col("length"))
    masked_words = F.transform(
        "words", lambda word, pos: F.when(~F.array_contains("ignored", pos), word)
    )

    def build_masked_windows(df: DataFrame, *id_exprs: str) -> DataFrame:
        windows = df.withColumn("shift", F.explode(_window_offsets(seeds))).withColumn(
            "words", window
        )
        valid_windows = windows.where(~F.array_contains("words", 0)).selectExpr(
            *id_exprs, "words"
        )
        variants = valid_windows.distinct().withColumn(
            "ignored", F.explode(ignored_positions)
        )
        return variants.withColumn("words", masked_words).drop("ignored")

    item_windows = (
        build_masked_windows(index, "item_id")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_windows = build_masked_windows(probes, "id", "place + shift AS first_word")
    return join_lookup(doc_windows, item_windows, "words", "inner").drop("words")


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the indexed seeds.

    A seed's high bits select a 64-bit block, and its three lowest 6-bit groups select the bits to set.
    """
    index_bits = min(MAX_FILTER_BITS, index.count().bit_length() + 2)
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (0, 6, 12))
    )
    nonzero_blocks = (
        index.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[
        (hashes >> 65 - len(bloom_filter).bit_length()).view(np.int64)
    ]
    positions = np.flatnonzero((blocks >> (hashes & 63) & 1).astype(bool))
    blocks = blocks[positions]
    hashes = hashes[positions]
    return positions[
        (blocks >> (hashes >> 6 & 63) & blocks >> (hashes >> 12 & 63) & 1).astype(bool)
    ]


def _extract_seeds(
    rows: DataFrame, key: str, seeds: SpacedSeeds, bloom_broadcast=None
) -> DataFrame:
    """Extract each text's seeds and their context words, optionally applying a broadcast Bloom filter.

    Words are encoded as odd 32-bit hashes, and positions outside the text are padded with 0.
    """

    def extract_batch(ids: pa.Array, texts: pa.Array) -> tuple:
        words, mask_results = Words(texts), []
        word_hashes = words.hashes()
        for mask in seeds.masks:
            count = max(len(word_hashes) - len(mask) + 1, 0)
            mask_positions = [pos for pos, char in enumerate(mask) if char == "#"]
            seed_hashes = arrays.combine_hashes(
                word_hashes[pos : pos + count] for pos in mask_positions
            )
            positions = (
                np.arange(count)
                if bloom_broadcast is None
                else _probe_bloom_filter(seed_hashes, bloom_broadcast.value)
            )
            text_indices = arrays.find_item_indices(positions, words.offsets)
            in_bounds = positions + len(mask) <= words.offsets[text_indices + 1]
            mask_results.append(
                (
                    seed_hashes[positions[in_bounds]],
                    positions[in_bounds],
                    text_indices[in_bounds],
                )
            )
        seed_hashes, positions, text_indices = map(np.concatenate, zip(*mask_results))

        starts = words.offsets[text_indices]
        ends = words.offsets[text_indices + 1]
        context_positions = positions[:, None] + np.arange(-seeds.lead, seeds.window)
        contexts = word_hashes.take(context_positions, mode="clip").astype(np.int32) | 1
        contexts[
            (context_positions < starts[:, None]) | (context_positions >= ends[:, None])
        ] = 0
        seed_hashes = seed_hashes.view(np.int64)
        contexts = arrays.to_list_column(contexts)
        return (
            ids.take(text_indices),
            seed_hashes,
            positions - starts,
            ends - starts,
            contexts,
        )

    return map_texts(rows, key, extract_batch, _SEED_SCHEMA)
