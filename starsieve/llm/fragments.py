"""Split texts into overlapping fragments so that identical windows always get the same key.

A window is a fixed-length byte string. Its anchor (minimizer) is the shorter substring with the
lowest hash, so it depends only on the window's own bytes. Adjacent windows usually share an anchor
and are grouped into a single fragment keyed by the anchor's hash.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starsieve.llm import arrays

NO_OWNER = np.iinfo(np.int64).max
# Positions within a batch must fit in the low 16 bits of a 32-bit rank.
_BATCH_SIZE = 60_000
_MAX_WINDOWS = 32


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchors' hashes."""
    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - window_size + 1, _BATCH_SIZE):
        sums, scales = arrays.prefix_hashes(
            data[offset : offset + _BATCH_SIZE + window_size - 1]
        )
        hashes = (sums[anchor_size:] - sums[:-anchor_size]) * scales[
            : len(sums) - anchor_size
        ]
        ranks = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        min_ranks = _sliding_minimum(ranks, window_size - anchor_size + 1)
        rank_changes = arrays.run_offsets(min_ranks)[:-1]
        anchor_hashes = hashes[min_ranks[rank_changes] & 0xFFFF]
        hash_changes = arrays.run_offsets(anchor_hashes)[:-1]
        starts.append(offset + rank_changes[hash_changes])
        keys.append(arrays.mix_hashes(anchor_hashes[hash_changes]))
    return np.concatenate(starts), np.concatenate(keys)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> tuple:
    """Group the windows within each text into bounded-length runs that share an anchor.

    Returns each run's start position, window count and anchor hash.
    """
    changes, keys = _find_anchor_changes(data, window_size, anchor_size)
    has_window = np.diff(offsets) >= window_size
    text_starts = offsets[:-1][has_window]
    stops = offsets[1:][has_window] - window_size + 1
    first_runs = arrays.find_item_indices(text_starts, changes)
    runs_per_text = np.searchsorted(changes, stops) - first_runs
    runs = arrays.concat_ranges(first_runs, runs_per_text)
    starts = np.maximum(changes[runs], np.repeat(text_starts, runs_per_text))
    stops = np.minimum(
        np.append(changes, len(data))[runs + 1], np.repeat(stops, runs_per_text)
    )

    n_splits = -((starts - stops) // _MAX_WINDOWS)
    starts = np.repeat(starts, n_splits) + _MAX_WINDOWS * arrays.concat_ranges(
        0, n_splits
    )
    window_counts = np.minimum(np.repeat(stops, n_splits) - starts, _MAX_WINDOWS)
    return starts, window_counts, np.repeat(keys[runs], n_splits)


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping byte spans into a binary column."""
    max_length = lengths.max(initial=1)
    windows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    in_span = np.arange(max_length) < lengths[:, None]
    return arrays.to_binary_column(windows[in_span], arrays.lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Fragments:
    """Text fragments with their keys and source document ids (``owners``)."""

    texts: pa.Array
    keys: np.ndarray
    owners: np.ndarray
    window: int

    def window_counts(self) -> np.ndarray:
        """Return the number of windows in each fragment."""
        return np.diff(arrays.flatten_binary_column(self.texts)[1]) - self.window + 1

    def distinct(self) -> tuple["Fragments", Callable[[np.ndarray], np.ndarray]]:
        """Deduplicate fragments by text, keeping the smallest document id, and sort by key.

        Also returns a function that maps per-window duplicate flags from the deduplicated fragments
        back to the original ones. A flag means that the window occurs in an earlier document.
        """
        encoded = self.texts.dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_unique = len(encoded.dictionary)
        keys = np.empty(n_unique, self.keys.dtype)
        owners = np.full(n_unique, NO_OWNER)
        keys[codes] = self.keys
        np.minimum.at(owners, codes, self.owners)
        order = np.argsort(keys, kind="stable")
        inverse_order = np.empty(n_unique, np.int64)
        inverse_order[order] = np.arange(n_unique)
        unique = Fragments(
            encoded.dictionary.take(order), keys[order], owners[order], self.window
        )
        is_copy = self.owners > owners[codes]
        counts = self.window_counts()
        offsets = arrays.lengths_to_offsets(unique.window_counts())

        def expand_flags(is_duplicate: np.ndarray) -> np.ndarray:
            flags = arrays.to_binary_column(is_duplicate, offsets).take(
                inverse_order[codes]
            )
            return arrays.flatten_binary_column(flags)[0].view(bool) | np.repeat(
                is_copy, counts
            )

        return unique, expand_flags

    def split(
        self, mask: np.ndarray, key_func: Callable[[np.ndarray], np.ndarray]
    ) -> "Fragments":
        """Split the fragments selected by ``mask`` into single windows keyed by content hash."""
        data, offsets = arrays.flatten_binary_column(self.texts)
        n_splits = np.where(mask, self.window_counts(), 1)
        starts = arrays.concat_ranges(offsets[:-1], n_splits)
        is_split = np.repeat(mask, n_splits)
        lengths = np.where(is_split, self.window, np.repeat(np.diff(offsets), n_splits))
        keys = np.repeat(self.keys, n_splits)
        hashes = arrays.span_hashes(
            data, starts[is_split], starts[is_split] + self.window
        )
        keys[is_split] = key_func(hashes)
        owners = np.repeat(self.owners, n_splits)
        return Fragments(
            extract_byte_spans(data, starts, lengths), keys, owners, self.window
        )
