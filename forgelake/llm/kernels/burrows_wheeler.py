"""LCP array construction from a Burrows-Wheeler transform (Beller, Gog, Ohlebusch and Schnattinger, 2013).

Longest common prefix (LCP) lengths are only needed up to a threshold, so rotations are only sorted to that depth.
Backward extension remains exact for strings up to that length.
"""

import numpy as np

from forgelake.llm.kernels.arrays import (
    TextBuffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


def _sort_and_rank(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the dense rank of each key."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits < 64:
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        packed = (keys << index_bits) | np.arange(len(keys))
        packed.sort()
        order = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = lengths_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
    return order, ranks


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of the rotations, sorted on at least `depth` bytes using prefix doubling."""
    keys = np.zeros(len(data), np.int64)
    for prefix_length in range(1, 5):
        keys = (keys << 8) | np.roll(data, 1 - prefix_length)
    order, ranks = _sort_and_rank(keys, 8 * prefix_length)
    rank_bits = len(data).bit_length()
    while prefix_length < depth and ranks[order[-1]] < len(data) - 1:
        order, ranks = _sort_and_rank(
            (ranks << rank_bits) | np.roll(ranks, -prefix_length), 2 * rank_bits
        )
        prefix_length *= 2
    return order


class BurrowsWheelerIndex:
    """Index over a BWT (the byte preceding each sorted rotation) for vectorized backward extension."""

    def __init__(self, bwt: np.ndarray):
        self.size = size = len(bwt)
        rows = np.argsort(bwt, kind="stable")
        symbols = bwt[rows].astype(np.int64)
        self._occurrences = symbols * size + rows
        self._alphabet = np.flatnonzero(np.bincount(bwt))
        is_same_symbol = symbols[1:] == symbols[:-1]
        self._last_to_first, self._previous, self._next = np.empty((3, size), np.int32)
        self._last_to_first[rows] = np.arange(size)
        self._previous[rows] = np.append(-1, np.where(is_same_symbol, rows[:-1], -1))
        self._next[rows] = np.append(np.where(is_same_symbol, rows[1:], size), size)

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of strings to the intervals of all their one-byte backward extensions."""
        is_wide = stops - starts > 4 * len(self._alphabet)
        bounds = self._extend_by_scan(starts[~is_wide], stops[~is_wide])
        if is_wide.any():
            bounds = map(
                np.concatenate,
                zip(bounds, self._extend_by_rank(starts[is_wide], stops[is_wide])),
            )
        new_starts, new_stops = map(np.sort, bounds)
        return new_starts, new_stops

    def _extend_by_rank(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        base = self._alphabet[:, None] * self.size
        lower, upper = (
            np.searchsorted(self._occurrences, base + rows).astype(np.int32)
            for rows in (starts, stops)
        )
        return lower[lower < upper], upper[lower < upper]

    def _extend_by_scan(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = stops - starts
        rows = concat_ranges(starts, sizes)
        first_rows = rows.compress(self._previous.take(rows) < np.repeat(starts, sizes))
        last_rows = rows.compress(self._next.take(rows) >= np.repeat(stops, sizes))
        return (
            self._last_to_first.take(first_rows),
            self._last_to_first.take(last_rows) + 1,
        )


def lcp_array(bwt_index: BurrowsWheelerIndex, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at `limit`.

    Round `n` extends the intervals of `n`-byte strings. If the row just past an extended interval is unassigned,
    its LCP is set to `n`. Only those intervals advance to the next round. Rows never assigned keep `limit`.
    """
    lcp = np.full(bwt_index.size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([bwt_index.size], np.int32)
    for length in range(limit):
        starts, stops = bwt_index.extend(starts, stops)
        is_unassigned = lcp.take(stops) == limit
        starts = starts.compress(is_unassigned)
        stops = stops.compress(is_unassigned)
        if not len(stops):
            break
        lcp[stops] = length
    return lcp[:-1]


def find_repeated_windows(
    texts: TextBuffer, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Find `window_size`-byte windows that occur at least twice, counting text `i` `copy_counts[i]` times.

    Returns `(text_ids, starts, stops)`, with one entry per run of consecutive window start positions in a text.
    """
    data, offsets = texts
    order = suffix_array(data, window_size)
    group_ids = np.empty(len(data), np.int64)
    group_ids[order] = np.cumsum(
        lcp_array(BurrowsWheelerIndex(data[order - 1]), window_size) < window_size
    )

    # Windows that extend past the end of their text are invalid, so give them zero weight.
    text_ids = offsets_to_segment_ids(offsets)
    weights = copy_counts[text_ids] * (
        np.arange(len(data)) + window_size <= offsets[text_ids + 1]
    )
    repeated = np.flatnonzero(
        (weights > 0) & (np.bincount(group_ids, weights)[group_ids] > 1)
    )
    is_run_start = (np.diff(repeated, prepend=-2) > 1) | (
        np.diff(text_ids[repeated], prepend=-1) > 0
    )
    starts = repeated[is_run_start]
    inclusive_ends = repeated[np.roll(is_run_start, -1)]
    return (
        text_ids[starts],
        starts - offsets[text_ids[starts]],
        inclusive_ends + 1 - offsets[text_ids[starts]],
    )
