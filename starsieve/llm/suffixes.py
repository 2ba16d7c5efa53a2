"""Build the suffix array and bounded longest common prefix (LCP) array for a shard of text.

The text is treated as cyclic, so it needs no sentinel and may contain any byte. The LCP step
follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), expanding a whole level of the queue at once.
"""

import numpy as np

from starsieve.llm.arrays import concat_ranges, run_offsets


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first ``depth`` bytes of each suffix.

    Each iteration sorts the remaining tied suffixes by as many ranks as fit in a 64-bit key.
    """
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = np.zeros(len(tied), np.uint64)
        for step in range(64 // rank_bits):
            keys <<= rank_bits
            keys |= ranks.take(starts + step * sorted_depth % len(text), mode="wrap")
        key_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[key_order]
        bounds = run_offsets(keys[key_order])
        sizes = np.diff(bounds)
        ranks[starts] = np.repeat(tied[bounds[:-1]], sizes)
        sorted_depth *= 64 // rank_bits
        rank_bits = len(text).bit_length()
        tied = tied[np.repeat((sizes > 1) & (sorted_depth < depth), sizes)]
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each row's LCP length with the previous row, given a Burrows-Wheeler transform.

    Level ``n`` extends intervals of rows with a common ``n``-byte prefix backwards by one byte.
    If an extended interval ends at an unvisited boundary, the LCP there is exactly ``n``, and
    only those intervals are extended further. Boundaries that are never visited get ``max_lcp``.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occ, next_occ = np.empty((3, size), np.int32)
    lf_mapping[byte_order] = np.arange(size)
    prev_occ[byte_order], next_occ[byte_order] = np.roll(byte_order, 1), np.roll(
        byte_order, -1
    )
    bounds = run_offsets(bwt[byte_order])
    prev_occ[byte_order[bounds[:-1]]], next_occ[byte_order[bounds[1:] - 1]] = -1, size

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # LF-map each byte's first and last occurrence in an interval to get the new endpoints.
        starts = np.sort(lf_mapping[rows[prev_occ[rows] < np.repeat(starts, widths)]])
        ends = np.sort(lf_mapping[rows[next_occ[rows] >= np.repeat(ends, widths)]]) + 1
        unvisited = lcp[ends] == max_lcp
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = level
        if not len(starts):
            break
    return lcp[:size]


def find_min_owners(text: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Return, per position, the minimum owner over occurrences of its ``length``-byte substring."""
    suffix_array = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        build_lcp_array(text[suffix_array - 1], length) < length
    )
    min_owners = np.empty_like(owners)
    sizes = np.diff(group_starts, append=len(text))
    min_owners[suffix_array] = np.repeat(
        np.minimum.reduceat(owners[suffix_array], group_starts), sizes
    )
    return min_owners
