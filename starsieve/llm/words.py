"""Split a batch of texts into words, ignoring case, punctuation and whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from starsieve.llm.arrays import lengths_to_offsets, span_hashes

_CODE_POINT_LIMIT = 0x40000


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters, marks and digits and maps others to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_CODE_POINT_LIMIT] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_CODE_POINT_LIMIT))
    ]
    return table


class Words:
    """The flattened words of a batch of UTF-8 texts. A word is a run of letters, marks and digits.

    The words of text ``i`` are at indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        joined = " ".join(decoded).encode("utf-32-le")
        self._letters = _build_lowercase_table().take(np.frombuffer(joined, "<u4"))
        boundaries = np.flatnonzero(
            np.diff(self._letters != 0, prepend=False, append=False)
        )
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in decoded])
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self._letters, self._starts, self._ends)

    def stem_hashes(self, lengths: tuple[int, ...]) -> np.ndarray:
        """Return one row of word prefix hashes per length. Shorter words are hashed in full."""
        ends = np.minimum(self._starts + np.array(lengths)[:, None], self._ends)
        return span_hashes(self._letters, self._starts, ends)

    def span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the start and end code point offsets of words ``[start, stop)`` within a text."""
        word_offset = self.offsets[text_index]
        text_start = self._text_starts[text_index]
        return (
            self._starts[word_offset + start] - text_start,
            self._ends[word_offset + stop - 1] - text_start,
        )
