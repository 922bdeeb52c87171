"""Flat byte buffers for text batches, with vectorized segment operations and hashing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray


def flatten_texts(texts: pa.Array) -> TextBuffer:
    """Convert an Arrow string or binary array to a `TextBuffer`, treating nulls as empty texts."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_blocks(
    texts: pa.Array, block_size: int = 1 << 18
) -> Iterator[TextBuffer]:
    """Yield blocks of about `block_size` bytes to limit memory use. Texts stay in order and are never split."""
    data, offsets = flatten_texts(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_size, "right") - 1,
        )
        yield TextBuffer(
            data[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` has `lengths[i]` values starting at `starts[i]`, spaced by `step`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. Unsigned 64-bit sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of `mask`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def leading_bytes(
    data: np.ndarray, positions: np.ndarray | slice, count: np.ndarray | int
) -> np.ndarray:
    """Read `count` bytes (at most eight) at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=(1,))[positions]
        & _LOW_BYTE_MASKS[np.minimum(count, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:stop]`."""
    chunk_counts = (stops - starts + 7) >> 3
    positions = concat_ranges(starts, chunk_counts, 8)
    remaining = np.repeat(stops, chunk_counts) - positions
    return segment_sums(
        mix64(
            mix64(leading_bytes(data, positions, remaining))
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        ),
        lengths_to_offsets(chunk_counts),
    )
