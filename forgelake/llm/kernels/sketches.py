"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH band keys."""

import numpy as np

from forgelake.llm.kernels.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 44

# When few elements remain, rounds are batched up to about this many bin assignments. Later rounds never
# overwrite values from earlier ones, so batching does not change the sketch.
_PLACEMENTS = 1 << 14


def similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one row of `num_bins` values per set. Two rows match in a bin with probability equal to Jaccard similarity.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum `(round, value)`. A set is
    done once all its bins are filled. After `num_bins` rounds, round `num_bins + j` assigns all elements to bin `j`,
    so even a singleton set fills every bin. The number of matching bins satisfies Chernoff bounds, as with
    independent MinHashes, but costs `O(size + num_bins log num_bins)` instead of `O(size * num_bins)`.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    set_ids = offsets_to_segment_ids(offsets)
    next_round = 0
    while len(elements):
        phase_end = num_bins if next_round < num_bins else 2 * num_bins
        rounds = np.arange(
            next_round,
            min(next_round + 1 + _PLACEMENTS // len(elements), phase_end),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_RATIO_64)
        bin_ids = (
            ((hashes >> _VALUE_BITS) * num_bins) >> (64 - _VALUE_BITS)
            if next_round < num_bins
            else rounds - num_bins
        )
        values = (rounds << _VALUE_BITS) | (hashes & ((1 << _VALUE_BITS) - 1))
        np.minimum.at(
            sketches.reshape(-1),
            (set_ids * num_bins + bin_ids.view(np.int64)).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each sketch to a signed 64-bit key. Matching keys indicate equal values in the same band."""
    position_salts = np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    return (
        mix64(sketches + position_salts)
        .reshape(len(sketches), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
