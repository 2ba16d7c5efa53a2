"""Detect license notices in text, including reflowed, truncated or slightly reworded ones.

Winnowing reduces each template to a few word-trigram fingerprints, which are stored in an inverted
index. When a text matches enough of a template's fingerprints on nearby diagonals, a banded
word-level alignment is run around those diagonals. See Schleimer, Wilkerson and Aiken, "Winnowing"
(2003).
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starsieve.llm import arrays
from starsieve.llm.license_texts import TEMPLATES, LicenseTemplate
from starsieve.llm.tasks import make_text_udf_column
from starsieve.llm.words import Words

NGRAM_SIZE = 3
# Every window of this many trigrams (five words) contains at least one fingerprint.
WINNOW_WINDOW = 3
# Maximum number of words an alignment may drift from the matched fingerprints' diagonals.
ALIGNMENT_BAND = 16
MAX_TEMPLATE_CHARS = 32 << 20

# Each alignment cell bit-packs its score, match count and start position in the text, so taking
# the maximum also propagates the last two. A match scores +2; a mismatch or gap scores -1.
_POINT, _MATCHED = 1 << 46, 1 << 30
_MAX_TEMPLATE_WORDS = 30_000
_MATCHES_SCHEMA = (
    "array<struct<license_id: string, coverage: double, start: bigint, end: bigint>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment of text words ``[first, stop)``, of which ``matched`` match the template."""

    score: int
    matched: int
    first: int
    stop: int


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing the notices found anywhere in ``text``, ordered by position.

    Each match has a ``license_id``, a ``coverage`` (the fraction of template words matched) and
    ``start`` and ``end`` offsets in code points. Case, punctuation and whitespace are ignored. When
    matches overlap, the highest-scoring one is kept; ties are broken by higher coverage, then
    template order. Null and empty texts have no matches. Rows are scanned independently without a
    shuffle. Input columns are preserved, except that an existing ``licenses`` column is replaced.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are broadcast, so at most {MAX_TEMPLATE_CHARS} characters."
        )
    _get_template_index(tuple(templates))
    broadcast_templates = documents_df.sparkSession.sparkContext.broadcast(
        tuple(templates)
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return _get_template_index(broadcast_templates.value).scan(texts, min_coverage)

    return documents_df.withColumn(
        "licenses", make_text_udf_column(documents_df, scan_batch, _MATCHES_SCHEMA)
    )


def winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(ngram_hashes, min(WINNOW_WINDOW, len(ngram_hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: np.ndarray, text: np.ndarray, diagonals: range) -> list[Alignment]:
    """Run a banded local alignment and return the best alignment ending on each diagonal.

    On diagonal ``d``, template word ``i`` is compared with text word ``i + d``.
    """
    band = np.array(diagonals)
    gap_penalties = np.arange(len(band)) * _POINT
    cells, best_cells, stops = np.zeros((3, len(band)), np.int64)
    for row, word in enumerate(template):
        positions = band + row
        is_match = (
            (text.take(positions, mode="clip") == word)
            & (positions >= 0)
            & (positions < len(text))
        )
        deletion_cells = np.append(cells[1:], 0) - _POINT
        diagonal_cells = np.where(cells < _POINT, positions.clip(min=0), cells)
        diagonal_cells += np.where(is_match, 2 * _POINT + _MATCHED, -_POINT)
        cells = (
            np.maximum.accumulate(
                np.maximum(diagonal_cells, deletion_cells) + gap_penalties
            )
            - gap_penalties
        )
        improved = is_match & (diagonal_cells > best_cells)
        best_cells[improved], stops[improved] = (
            diagonal_cells[improved],
            positions[improved] + 1,
        )
    fields = np.column_stack(
        (
            best_cells // _POINT,
            best_cells % _POINT // _MATCHED,
            best_cells % _MATCHED,
            stops,
        )
    )
    return [Alignment(*values) for values in fields[best_cells > 0].tolist()]


def _hash_ngrams(word_hashes: np.ndarray) -> np.ndarray:
    num_ngrams = max(len(word_hashes) - NGRAM_SIZE + 1, 0)
    return arrays.combine_hashes(
        word_hashes[i : i + num_ngrams] for i in range(NGRAM_SIZE)
    )


def _hash_words(text: str) -> np.ndarray:
    return Words(pa.array([text.encode()])).hashes()


class _TemplateIndex:
    """Inverted index from each fingerprint to its (template, position) postings."""

    def __init__(self, templates: tuple[LicenseTemplate, ...]):
        self.names = [template.license_id for template in templates]
        self.words = [_hash_words(template.text) for template in templates]
        self.essential = [
            set(_hash_words(template.essential).tolist()) for template in templates
        ]
        lengths = [len(words) for words in self.words]
        if min(lengths, default=0) < NGRAM_SIZE or max(lengths) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Give templates of {NGRAM_SIZE} to {_MAX_TEMPLATE_WORDS} words."
            )
        positions = [winnow(_hash_ngrams(words)) for words in self.words]
        fingerprints = np.concatenate(
            [
                _hash_ngrams(words)[indices]
                for words, indices in zip(self.words, positions)
            ]
        )
        order = np.argsort(fingerprints)
        self.sizes = np.array([len(indices) for indices in positions])
        self.offsets = arrays.run_offsets(fingerprints[order])
        self.prints = fingerprints[order][self.offsets[:-1]]
        self.templates = np.repeat(np.arange(len(templates)), self.sizes)[order]
        self.places = np.concatenate(positions)[order]

    def scan(self, texts: pa.Array, min_coverage: float) -> pa.Array:
        """Return the non-overlapping license matches in each text, ordered by position."""
        words = Words(texts)
        hashes, matches = words.hashes(), []
        for row, template_idx, band in self._candidates(
            hashes, words.offsets, min_coverage
        ):
            text = hashes[words.offsets[row] : words.offsets[row + 1]]
            template_words = self.words[template_idx]
            for score, matched, first, stop in align(template_words, text, band):
                coverage = matched / len(template_words)
                required_words = self.essential[template_idx]
                if coverage >= min_coverage and required_words <= set(
                    text[first:stop].tolist()
                ):
                    matches.append((-score, -coverage, template_idx, row, first, stop))

        notices = [[] for _ in range(len(texts))]
        is_covered = np.zeros(len(hashes), bool)
        for _, neg_coverage, template_idx, row, first, stop in sorted(matches):
            span_covered = is_covered[words.offsets[row] :][first:stop]
            if not span_covered.any():
                span_covered[:] = True
                start, end = words.span(row, first, stop)
                notices[row].append(
                    (self.names[template_idx], -neg_coverage, start, end)
                )
        sorted_notices = [
            sorted(row_notices, key=lambda notice: notice[2]) for row_notices in notices
        ]
        return pa.array(sorted_notices, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, int, range]]:
        """Yield (row, template index, diagonal band) for pairs that share enough fingerprints.

        A changed word affects at most ``NGRAM_SIZE`` trigrams, which sets the minimum hit count.
        """
        positions, hash_indices = arrays.find_hashes(_hash_ngrams(hashes), self.prints)
        counts = np.diff(self.offsets)[hash_indices]
        postings = arrays.concat_ranges(self.offsets[hash_indices], counts)
        positions = np.repeat(positions, counts)
        rows = arrays.find_item_indices(positions, offsets)
        diagonals = positions - offsets[rows] - self.places[postings]
        hits = np.stack((diagonals, self.templates[postings], rows))
        hits = hits[:, positions + NGRAM_SIZE <= offsets[rows + 1]]
        diagonals, templates, rows = hits = hits[:, np.lexsort(hits)]
        is_new_group = (
            np.abs(np.diff(hits, prepend=hits[:, :1])) > [[ALIGNMENT_BAND], [0], [0]]
        ).any(axis=0)
        min_hits = self.sizes * (1 - NGRAM_SIZE * (1 - min_coverage)) / 2
        for first, stop in pairwise(
            arrays.run_offsets(np.cumsum(is_new_group)).tolist()
        ):
            if stop - first >= min_hits[templates[first]]:
                # Cap the band width for notices that repeat many times in a row.
                for low in range(
                    diagonals[first], diagonals[stop - 1] + 1, _MAX_TEMPLATE_WORDS
                ):
                    high = min(low + _MAX_TEMPLATE_WORDS, diagonals[stop - 1])
                    yield rows[first], templates[first], range(
                        low - ALIGNMENT_BAND, high + ALIGNMENT_BAND + 1
                    )


@lru_cache(maxsize=1)
def _get_template_index(templates: tuple[LicenseTemplate, ...]) -> _TemplateIndex:
    return _TemplateIndex(templates)
