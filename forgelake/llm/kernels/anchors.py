"""Content-defined anchors (minimizers). Identical windows have the same anchor regardless of position."""

from typing import NamedTuple

import numpy as np

from forgelake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    leading_bytes,
    mix64,
    concat_ranges,
)

_SLICE_SIZE = 1 << 15
_MAX_RUN_LENGTH = 1024
_SIGN_BIT = -(1 << 63)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. `start` and `stop` are window offsets within `text`.

    `recurs` is true if the anchor occurs more than once in the run; only then can the run contain duplicate windows.
    Runs with different `checksum` values have different bytes.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray
    checksum: np.ndarray


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` bytes using prefix doubling."""
    span = min(8, ngram_size)
    hashes = mix64(leading_bytes(data, slice(len(data) - span + 1), span))
    while span < ngram_size:
        step = min(span, ngram_size - span)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _anchor_changes(
    data: np.ndarray, window_size: int, ngram_size: int, reference: bytes | None
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets where an anchor recurs."""
    changes, anchors, recurrences = [], [], []
    reference_hashes = reference and _ngram_hashes(
        np.frombuffer(reference, np.uint8), ngram_size
    )
    for start in range(0, len(data) - window_size + 1, _SLICE_SIZE):
        hashes = _ngram_hashes(
            data[start : start + _SLICE_SIZE + window_size], ngram_size
        )
        if reference:
            hashes = np.where(
                np.isin(hashes, reference_hashes),
                hashes & ~_SIGN_BIT,
                hashes | _SIGN_BIT,
            )
        minima = _sliding_minima(hashes, window_size - ngram_size + 1)
        change_indices = np.flatnonzero(
            np.concatenate([[start == 0], minima[1:] != minima[:-1]])
        )
        changes.append(start + change_indices)
        anchors.append(minima[change_indices])
        recurrences.append(
            start
            + 1
            + np.flatnonzero(hashes[window_size - ngram_size + 1 :] == minima[:-1])
        )
    return tuple(map(np.concatenate, (changes, anchors, recurrences)))


def find_anchor_runs(
    texts: TextBuffer, window_size: int, ngram_size: int, reference: bytes | None = None
) -> AnchorRuns:
    """Group each text's `window_size`-byte windows into runs by their minimum-hash n-gram of `ngram_size` bytes.

    N-grams that also occur in `reference` are used as anchors only if the window has no others.
    """
    data, offsets = texts
    if len(data) < window_size:
        return AnchorRuns(
            *[np.zeros(0, np.int64)] * 4, np.zeros(0, bool), np.zeros(0, np.int8)
        )
    changes, anchors, recurrences = _anchor_changes(
        data, window_size, ngram_size, reference
    )
    starts = np.union1d(changes, offsets[offsets < len(data)])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window_size + 1
    )

    # Drop windows that cross a text boundary, and split the unbounded runs of periodic text into chunks.
    chunk_counts = (
        np.maximum(stops - starts + _MAX_RUN_LENGTH - 1, 0) // _MAX_RUN_LENGTH
    )
    starts = concat_ranges(starts, chunk_counts, _MAX_RUN_LENGTH)
    text_idx = np.repeat(text_idx, chunk_counts)
    stops = np.minimum(np.repeat(stops, chunk_counts), starts + _MAX_RUN_LENGTH)
    recurs = np.searchsorted(recurrences, starts, "right") < np.searchsorted(
        recurrences, stops
    )
    anchor = anchors[np.searchsorted(changes, starts, "right") - 1]
    prefix_sums = np.cumsum(data, dtype=np.uint8)
    checksum = (
        prefix_sums[stops + window_size - 2] - prefix_sums[starts] + data[starts]
    ).view(np.int8)
    if reference:
        # Runs that just repeat a period of the reference differ only in length, so no anchor can distinguish them.
        checksum[recurs & (anchor >= 0)] = 0
    return AnchorRuns(
        text_idx,
        starts - offsets[text_idx],
        stops - offsets[text_idx],
        anchor,
        recurs,
        checksum,
    )
