"""Fuzzy matching scorers, each with bounds for pruning candidate pairs.

A string's unigrams are its characters. Bigrams and trigrams are extracted after padding both ends
with a space. Trigrams with a space in the middle are excluded, making the n-grams independent of
word order. Each scorer gives the minimum number of n-grams that two strings must share to reach a
score (Ukkonen 1992, the q-gram lemma).
"""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.functions import similarity
from starsieve.functions.text import words


class Lengths(NamedTuple):
    """The lengths of the shorter and the longer string in a pair."""

    short: Column
    long: Column

    @classmethod
    def of(cls, left_col: str, right_col: str) -> "Lengths":
        """Build from two length columns, given in either order."""
        return cls(F.least(left_col, right_col), F.greatest(left_col, right_col))


class Scorer(ABC):
    """Base class for similarity scorers. A higher score means a better match."""

    def form(self, text: Column) -> Column:
        """Normalize the text for comparison."""
        return text

    def core(self, normalized: Column) -> Column:
        """Return the normalized text with its tokens rejoined as they are for scoring."""
        return normalized

    @abstractmethod
    def score(self, left: Column, right: Column) -> Column:
        """Score two normalized strings, each preprocessed with ``similarity.prepare_text``."""

    @abstractmethod
    def grams_needed(
        self, n: int, forms: Lengths, cores: Lengths, min_score: Column
    ) -> Column:
        """Return the minimum n-gram overlap needed to reach ``min_score`` and exceed the tag score.

        The count includes trigrams with a space in the middle. Null means that no pair with these
        lengths can qualify.
        """

    def tags(self, normalized: Column) -> Column | None:
        """Return an array of tags if a shared tag ensures a score regardless of n-gram overlap."""
        return None

    def tag_score(self, forms: Lengths) -> Column:
        """Return the minimum score of two normalized strings of these lengths that share a tag."""
        return F.lit(None)


def _min_shared_ngrams_after_edits(
    n: int, lengths: Lengths, max_edits: Column
) -> Column:
    """Return the minimum n-gram overlap, as each edit alters at most ``n`` in the longer string."""
    min_shared = lengths.long + int(n == 2) - n * max_edits
    return F.when(lengths.long - lengths.short <= max_edits, min_shared)


class NegativeEditDistance(Scorer):
    """Negated Levenshtein distance. The distance never exceeds the longer string's length."""

    def score(self, left: Column, right: Column) -> Column:
        return -F.levenshtein(left["text"], right["text"])

    def grams_needed(
        self, n: int, forms: Lengths, cores: Lengths, min_score: Column
    ) -> Column:
        return _min_shared_ngrams_after_edits(n, forms, F.floor(-min_score))

    def tags(self, normalized: Column) -> Column:
        return F.array(F.lit(""))

    def tag_score(self, forms: Lengths) -> Column:
        return -forms.long


class EditSimilarity(Scorer):
    """See ``similarity.edit_similarity``."""

    def core(self, normalized: Column) -> Column:
        return F.array_join(words(normalized), " ")

    def score(self, left: Column, right: Column) -> Column:
        return similarity.edit_similarity(left, right)

    def grams_needed(
        self, n: int, forms: Lengths, cores: Lengths, min_score: Column
    ) -> Column:
        original_bound, reordered_bound = (
            _min_shared_ngrams_after_edits(
                n, lengths, F.floor(lengths.long * (1 - min_score * 0.01))
            )
            for lengths in (forms, cores)
        )
        return F.least(original_bound, reordered_bound)


def _min_shared_ngrams_in_subsequence(
    n: int, total_length: Column, ratio: Column
) -> Column:
    """Return the minimum n-gram overlap when a common subsequence covers ``ratio`` of two strings.

    They share the subsequence's n-grams, less at most ``n - 1`` for each character outside it.
    """
    return total_length * (ratio * 0.5 - (n - 1) * (1 - ratio)) - (n - 1)


def _partial_match_weight(forms: Lengths) -> Column:
    """Return the partial match weight, or null if the lengths are too close for it to apply."""
    is_short_partial = forms.long > forms.short * similarity.SHORT_PARTIAL_LENGTH_RATIO
    is_partial = forms.long >= forms.short * similarity.PARTIAL_LENGTH_RATIO
    return F.when(is_short_partial, similarity.SHORT_PARTIAL_WEIGHT).when(
        is_partial, similarity.PARTIAL_WEIGHT
    )


class WeightedSimilarity(Scorer):
    """See ``similarity.weighted_similarity``. Uses the distinct tokens as tags."""

    def form(self, text: Column) -> Column:
        return similarity.to_alphanumeric(text)

    def core(self, normalized: Column) -> Column:
        return F.array_join(self.tags(normalized), " ")

    def score(self, left: Column, right: Column) -> Column:
        return similarity.weighted_similarity(left, right)

    def grams_needed(
        self, n: int, forms: Lengths, cores: Lengths, min_score: Column
    ) -> Column:
        total = forms.short + forms.long
        min_ratio = min_score * 0.01
        full_bound = F.when(
            2 * forms.short >= total * min_ratio,
            _min_shared_ngrams_in_subsequence(n, total, min_ratio),
        )
        # Each weighted variant compares all distinct tokens of one string with part of the other.
        ratio = min_ratio / _partial_match_weight(forms).otherwise(
            similarity.TOKEN_WEIGHT
        )
        min_total = 2 * cores.short / (2 - ratio)
        weighted_bound = F.when(
            ratio <= 1, _min_shared_ngrams_in_subsequence(n, min_total, ratio)
        )
        return F.ceil(F.least(full_bound, weighted_bound))

    def tags(self, normalized: Column) -> Column:
        return F.array_distinct(words(normalized))

    def tag_score(self, forms: Lengths) -> Column:
        return _partial_match_weight(forms) * similarity.TOKEN_WEIGHT * 100
