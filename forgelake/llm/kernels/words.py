"""Word splitting, shingling and text metrics. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forgelake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    hash_spans,
    mix64,
    offsets_to_segment_ids,
    segment_counts,
    segment_sums,
    iter_text_blocks,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


class WordSpans(NamedTuple):
    """Byte spans of the words in a block. The words of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def _is_uppercase(data: np.ndarray) -> np.ndarray:
    return (data >= ord("A")) & (data <= ord("Z"))


def _split_on_delimiters(texts: TextBuffer, is_delimiter: np.ndarray) -> WordSpans:
    """Return the maximal spans of non-delimiter bytes. Spans never cross text boundaries."""
    is_boundary = np.zeros(len(is_delimiter) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[1:] |= is_delimiter
    is_boundary[:-1] |= is_delimiter
    starts = np.flatnonzero(is_boundary[:-1] & ~is_delimiter)
    return WordSpans(
        starts,
        np.flatnonzero(is_boundary[1:] & ~is_delimiter) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def _split_words(texts: TextBuffer) -> WordSpans:
    return _split_on_delimiters(
        texts, (texts.data == 0x20) | ((texts.data >= 0x09) & (texts.data <= 0x0D))
    )


def _hash_word_windows(
    data: np.ndarray, words: WordSpans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the `width`-word window starting at each word, truncated at the end of its text.

    Returns the hashes and a mask of the full-width windows.
    """
    word_hashes = hash_spans(data, words.starts, words.stops)
    remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(word_hashes)
    )
    window_hashes = word_hashes.copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
    return window_hashes, remaining >= width


def shingle_sets(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes, ignoring ASCII case, and the per-text offsets.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = _split_words(texts)
    window_hashes, is_shingle = _hash_word_windows(
        texts.data | (_is_uppercase(texts.data).view(np.uint8) << 5), words, width
    )
    is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    shingles = window_hashes[is_shingle]
    offsets = np.searchsorted(np.flatnonzero(is_shingle), words.offsets)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    """Compute `shingle_sets` block by block, returning a list of signed 64-bit hashes per text."""
    block_shingles = (shingle_sets(block, width) for block in iter_text_blocks(texts))
    return pa.concat_arrays(
        [
            pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            for hashes, offsets in block_shingles
        ]
    )


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as `shingle_sets`, as word tuples instead of hashes."""
    words = text.lower().split()
    return set(zip(*(words[step:] for step in range(min(width, len(words))))))


def _duplicate_hash_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicate hashes within each text. `n` equal hashes form a chain of `n - 1` pairs."""
    keys = hashes + mix64(text_ids.view(np.uint64))
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _count_repeated_words(
    texts: TextBuffer, words: WordSpans, width: int
) -> np.ndarray:
    window_hashes, is_full_width = _hash_word_windows(texts.data, words, width)
    starts = np.flatnonzero(is_full_width)
    repeat_starts = starts[
        np.concatenate(
            _duplicate_hash_pairs(
                window_hashes[starts], offsets_to_segment_ids(words.offsets)[starts]
            )
        )
    ]
    is_covered = np.zeros(len(window_hashes), bool)
    for step in range(width):
        is_covered[repeat_starts + step] = True
    return segment_counts(is_covered, words.offsets)


def word_counts(texts: TextBuffer, repeat_width: int) -> dict[str, np.ndarray]:
    """Compute the per-text counts documented in `quality_rules.add_text_metrics`."""
    data, offsets = texts
    words = _split_words(texts)
    lines = _split_on_delimiters(texts, data == 0x0A)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.stops
    )
    line_text_ids = offsets_to_segment_ids(lines.offsets)[has_word]
    duplicate_lines, _ = _duplicate_hash_pairs(
        hash_spans(data, lines.starts[has_word], lines.stops[has_word]), line_text_ids
    )
    continuation_bytes = segment_counts((data & 0xC0) == 0x80, offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(words.stops - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": segment_counts(_IS_SYMBOL[data], offsets),
        "n_capitals": segment_counts(_is_uppercase(data), offsets),
        "n_lines": segment_counts(has_word, lines.offsets),
        "n_dup_lines": np.bincount(
            line_text_ids[duplicate_lines], minlength=len(offsets) - 1
        ),
        "n_repeat_words": _count_repeated_words(texts, words, repeat_width),
    }
