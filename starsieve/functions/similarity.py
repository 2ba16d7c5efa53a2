"""Fuzzy string similarity scores, from 0 to 100."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.text import sort_words, words
from starsieve.workers import ship_package

# Weighted similarity settings: the weights of token and partial matches, and the length ratios
# at which partial matching starts and above which it is heavily discounted.
TOKEN_WEIGHT = 0.95
PARTIAL_WEIGHT = 0.9
SHORT_PARTIAL_WEIGHT = 0.6
PARTIAL_LENGTH_RATIO = 1.5
SHORT_PARTIAL_LENGTH_RATIO = 8


def prepare_text(text: Column) -> Column:
    """Precompute the fields used for scoring, once per string rather than once per pair."""
    distinct_words = F.sort_array(F.array_distinct(words(text)))
    return F.struct(
        text.alias("text"),
        sort_words(text).alias("sorted"),
        distinct_words.alias("words"),
    )


def _edit_ratio(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right))
    return F.try_divide((max_length - F.levenshtein(left, right)) * 100.0, max_length)


def edit_similarity(left: Column, right: Column) -> Column:
    """Return the best Levenshtein similarity of ``prepare_text`` structs, as is or token-sorted."""
    return F.greatest(
        *(_edit_ratio(left[field], right[field]) for field in ("text", "sorted"))
    )


def to_alphanumeric(text: Column) -> Column:
    """Drop non-ASCII characters, replace punctuation with spaces, lowercase and trim."""
    ascii_only = F.regexp_replace(text, r"[^\x00-\x7F]+", "")
    return F.lower(F.trim(F.regexp_replace(ascii_only, "[^A-Za-z0-9]", " ")))


def _padded_bytes(texts: pa.Array) -> np.ndarray:
    return (
        texts.to_numpy(zero_copy_only=False)
        .astype("S")
        .view(np.uint8)
        .reshape(len(texts), -1)
    )


def _best_ratios(patterns: np.ndarray, texts: np.ndarray, sliding: bool) -> np.ndarray:
    """Score equal-length patterns against whole texts, or against their best sliding window.

    Vectorises the recurrence from Hyyrö 2004, "Bit-parallel LCS-length computation revisited",
    over all pairs and windows. Patterns longer than a machine word fall back to Python integers.
    """
    pattern_length = patterns.shape[1]
    text_lengths = np.count_nonzero(texts, axis=1)[:, None]
    padding, window_size = (
        (pattern_length - 1, pattern_length) if sliding else (0, texts.shape[1])
    )
    texts = np.pad(texts, ((0, 0), (padding, padding)))
    match_masks = np.zeros(texts.shape, np.uint64 if pattern_length <= 64 else object)
    for position in range(pattern_length):
        match_masks[texts == patterns[:, [position]]] |= 1 << position

    starts = np.arange(texts.shape[1] - window_size + 1) - padding
    full_mask = (1 << pattern_length) - 1
    unmatched = np.full((len(patterns), len(starts)), full_mask, match_masks.dtype)
    for step in range(window_size):
        matched = unmatched & match_masks[:, step : step + len(starts)]
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    lcs_lengths = pattern_length - np.bitwise_count(unmatched).astype(np.int64)
    overlap_lengths = (starts + window_size).clip(0, text_lengths) - starts.clip(
        0, text_lengths
    )
    return (200 * lcs_lengths / (pattern_length + overlap_lengths)).max(axis=1)


def _best_comparison_score(readings: pa.Array) -> pa.Array:
    """Return the highest weighted LCS ratio for each list of ``_build_comparison`` structs."""
    patterns, texts, *options = readings.flatten().flatten()
    sliding, weights = (option.to_numpy(zero_copy_only=False) for option in options)
    pattern_lengths, text_lengths = (
        pc.binary_length(column).to_numpy() for column in (patterns, texts)
    )
    batch_keys = (
        pattern_lengths.astype(np.int64) << 8 | np.frexp(text_lengths)[1] << 1 | sliding
    ) * (text_lengths > 0)
    row_indices = readings.value_parent_indices().to_numpy()
    scores = np.zeros(len(readings))
    for batch_key in np.unique(batch_keys[batch_keys >> 8 > 0]):
        indices = np.flatnonzero(batch_keys == batch_key)
        pairs = _padded_bytes(patterns.take(indices)), _padded_bytes(
            texts.take(indices)
        )
        np.maximum.at(
            scores,
            row_indices[indices],
            weights[indices] * _best_ratios(*pairs, batch_key & 1),
        )
    return pa.array(scores)


def _build_comparison(
    pattern: Column, text: Column, sliding: bool, weight: Column | float
) -> Column:
    fields = {
        "part": pattern,
        "text": text,
        "sliding": F.lit(sliding),
        "weight": F.lit(weight),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Return a similarity score that tolerates typos, reordered words and extra words.

    Inputs must go through ``to_alphanumeric`` and then ``prepare_text``. The score is the best of
    several weighted comparisons: the full strings; their sorted and shared tokens; and, when the
    lengths differ widely, the shorter string against its best-matching substring of the longer.
    Spark builds the comparisons and an Arrow UDF scores them. Scores are rounded to 6 decimals.
    """
    ship_package(SparkSession.active())
    is_left_shorter = F.length(left["text"]) <= F.length(right["text"])
    shorter = F.when(is_left_shorter, left["text"]).otherwise(right["text"])
    longer = F.when(is_left_shorter, right["text"]).otherwise(left["text"])
    is_similar_length = F.length(longer) < PARTIAL_LENGTH_RATIO * F.length(shorter)
    shared_tokens = F.array_intersect(left["words"], right["words"])
    sorted_pair = left["sorted"], right["sorted"]
    token_set_pair = [
        F.array_join(F.array_union(shared_tokens, side["words"]), " ")
        for side in (left, right)
    ]
    is_much_shorter = F.length(longer) > SHORT_PARTIAL_LENGTH_RATIO * F.length(shorter)
    weight = F.when(is_much_shorter, SHORT_PARTIAL_WEIGHT).otherwise(PARTIAL_WEIGHT)

    token_comparisons = (
        _build_comparison(*pair, False, TOKEN_WEIGHT)
        for pair in (sorted_pair, token_set_pair)
    )
    partial_comparisons = (
        F.when(
            (F.size(shared_tokens) == 0) & (F.length(pattern) <= F.length(text)),
            _build_comparison(pattern, text, True, TOKEN_WEIGHT * weight),
        )
        for pattern, text in (sorted_pair, sorted_pair[::-1])
    )
    full_comparison = _build_comparison(shorter, longer, False, 1.0)
    comparisons = F.when(
        is_similar_length, F.array(full_comparison, *token_comparisons)
    ).otherwise(
        F.array_compact(
            F.array(
                full_comparison,
                _build_comparison(shorter, longer, True, weight),
                *partial_comparisons
            )
        )
    )

    # The shared tokens occur in both strings, so they can be scored without a comparison.
    shared_length = F.length(F.array_join(shared_tokens, " "))
    shared_ratio = F.when(
        is_similar_length,
        200 * shared_length / (shared_length + F.least(*map(F.length, token_set_pair))),
    )
    shared_score = F.when(
        shared_length > 0, TOKEN_WEIGHT * shared_ratio.otherwise(weight * 100)
    )
    return F.round(
        F.greatest(
            F.arrow_udf(_best_comparison_score, "double")(comparisons), shared_score
        ),
        6,
    )
