"""Utilities for flat arrays with offsets, used by tasks to store batches of texts, words or links."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_SIZE = 1 << 16


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_item_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position in a flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def batch_by_weight(weights, max_weight: int) -> Iterator[slice]:
    """Yield slices whose total weight is at most ``max_weight``, or that hold one oversized item."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                find_item_indices(
                    cumulative_weights[start] + max_weight, cumulative_weights
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_column(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based value offsets of a binary column, which must have no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap an array's buffer as a binary column. ``offsets`` are in elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column, with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that low and high bits are equally well distributed."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)


def combine_hashes(columns) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. Column order matters."""
    first, *rest = columns
    combined = first.copy()
    for column in rest:
        combined *= np.uint64(_BASE)
        combined += column
    return mix_hashes(combined)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(count, pow(_BASE, -1, 1 << 64), np.uint64))
    return powers * np.uint64(_BASE), inverse_powers


def prefix_hashes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sums and inverse powers of a polynomial rolling hash.

    The hash of ``symbols[i:j]`` is ``(sums[j] - sums[i]) * inverse_powers[i]``.
    """
    powers, inverse_powers = _powers(max(_HASH_BATCH_SIZE, len(symbols)))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    return sums, inverse_powers


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit content hash for each span. Spans must be non-empty and in ascending order.

    ``ends`` may have several rows, to hash spans of several lengths from each start.
    """
    hashes = np.empty(ends.shape, np.uint64)
    max_ends = np.atleast_2d(ends).max(axis=0)
    for batch in batch_by_weight(np.diff(max_ends, prepend=0), _HASH_BATCH_SIZE):
        offset = starts[batch.start]
        sums, inverse_powers = prefix_hashes(symbols[offset : max_ends[batch.stop - 1]])
        local_starts = starts[batch] - offset
        hashes[..., batch] = mix_hashes(
            (sums[ends[..., batch] - offset] - sums[local_starts])
            * inverse_powers[local_starts]
        )
    return hashes


def find_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a small sorted array and return the indices of the matches in both arrays."""
    prefix_filter = np.zeros(1 << 18, bool)
    prefix_filter[known_hashes >> 46] = True
    candidate_indices = np.flatnonzero(prefix_filter[(hashes >> 46).view(np.int64)])
    known_indices = np.searchsorted(known_hashes, hashes[candidate_indices]).clip(
        max=len(known_hashes) - 1
    )
    is_match = known_hashes[known_indices] == hashes[candidate_indices]
    return candidate_indices[is_match], known_indices[is_match]
