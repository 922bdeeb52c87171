"""The exact groups of near duplicates among a bounded number of texts."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from forgelake.llm.kernels.arrays import offsets_to_segment_ids
from forgelake.llm.kernels.words import exact_shingles, shingle_lists

_SHINGLE_BATCH_SIZE = 2048


def is_similar(overlap, size, other_size, percent: int):
    """Whether an `overlap` is `percent` of the union. It takes numbers, arrays or columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _intersection_sizes(
    hashes: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """How many hashes each `chosen` set shares with each set, as products of incidence matrices."""
    sets = offsets_to_segment_ids(offsets)
    _, shingles, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    matters = (holders > 1) & (np.bincount(shingles, np.isin(sets, chosen)) > 0)
    sets = sets[matters[shingles]]
    columns = (np.cumsum(matters) - 1)[shingles[matters[shingles]]]
    overlaps = np.zeros((len(chosen), len(offsets) - 1), np.int64)
    for start in range(0, matters.sum(), _SHINGLE_BATCH_SIZE):
        is_here = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros((len(offsets) - 1, _SHINGLE_BATCH_SIZE), np.float32)
        incidence[sets[is_here], columns[is_here] - start] = 1
        overlaps += (incidence[chosen] @ incidence.T).astype(np.int64)
    return overlaps


def cluster_similar_texts(
    texts: list[bytes], width: int, percent: int, asking: int | None = None
) -> np.ndarray:
    """For each text, the first one to which a chain of links leads. With `asking`, links must touch that many first.

    Otherwise all are compared with the very first, which usually settles most. Those left over ask all others at
    once by their hashed sets. Only a link that joins two groups is confirmed, on the words themselves.
    """
    words = lru_cache(4)(lambda number: exact_shingles(texts[number], width))
    labels = np.arange(len(texts))

    def link(one: int, others) -> None:
        for other in others:
            if labels[one] != labels[other]:
                a, b = words(one), words(other)
                if is_similar(len(a & b), len(a), len(b), percent):
                    labels[labels == max(labels[one], labels[other])] = min(
                        labels[one], labels[other]
                    )

    if asking is None:
        link(0, range(1, len(texts)))
    askers = np.flatnonzero(labels) if asking is None else np.arange(asking)
    if len(askers):
        sets = shingle_lists(pa.array(texts, pa.large_binary()), width)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy()
        sizes = np.diff(offsets)
        for one, overlaps in zip(
            askers.tolist(), _intersection_sizes(hashes, offsets, askers)
        ):
            is_candidate = is_similar(overlaps, sizes[one], sizes, percent) & (
                labels != labels[one]
            )
            link(one, np.flatnonzero(is_candidate).tolist())
    return labels
