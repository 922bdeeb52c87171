"""Batch tokenization with a Hugging Face `tokenizers` file, cached so each distinct word is encoded only once."""

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgelake.llm.kernels.arrays import (
    TextBuffer,
    flatten_texts,
    lengths_to_offsets,
    concat_ranges,
    segment_counts,
)

# Lookup table of bytes that cannot start a UTF-8 whitespace character.
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# If fragmenting this text changes its encoding, tokens can span whitespace, so fall back to encoding whole texts.
_PROBE_TEXT = (
    "It's one of the  12 345 words.\nNext line:\n\n\tin  the ́café 中文 (a) , b \n c "
)

_CACHED_FRAGMENTS = 1 << 20
_FRAGMENT_BATCH_SIZE = 1024


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _spaces_before_words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (data[at] == 0x20) & _BEGINS_WORD[data[np.minimum(at + 1, len(data) - 1)]]


def _fragment_offsets(texts: TextBuffer) -> np.ndarray:
    """Return split offsets before a word's leading space or trailing comma or period, and around isolated newlines."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    spaces = np.flatnonzero(data[:-1] == 0x20)
    newlines = np.flatnonzero(data[1:-1] == 0x0A) + 1
    is_boundary[spaces[_spaces_before_words(data, spaces)]] = True
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    newlines = newlines[
        _BEGINS_WORD[data[newlines + 1]]
        & (data[newlines - 1] > 0x20)
        & (data[newlines - 1] < 0x7F)
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)` using a bounded fragment cache."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._by_fragment = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_fragment = (
            self.encode(flatten_texts(pa.array([_PROBE_TEXT])))[0].tolist()
            == expected_ids
        )

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        boundaries = (
            _fragment_offsets(texts) if self._by_fragment else np.unique(texts.offsets)
        )
        fragments = _to_binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._entries(fragments.dictionary)[
            fragments.indices.to_numpy()
        ]
        counts = self._counts[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._counts)[cache_indices], counts)
        ]
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)],
        )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.large_binary())
        self._ids, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any misses. Fragments must be distinct."""
        if (
            len(self._fragments) > _CACHED_FRAGMENTS
            or len(self._ids) > 8 * _CACHED_FRAGMENTS
        ):
            self._forget()
        cache_indices = np.full(len(fragments), -1)
        matches = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        data, offsets = flatten_texts(fragments)
        is_joinable = (
            _spaces_before_words(data, offsets[:-1])
            & (np.diff(offsets) > 1)
            & self._by_fragment
        )
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (~is_joinable, self._encode_apart),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
            self._learn(fragments.take(misses), encode)
        return cache_indices

    def _learn(self, fragments: pa.Array, encode: Callable[[pa.Array], tuple]) -> None:
        ids, counts = [self._ids], [self._counts]
        for start in range(0, len(fragments), _FRAGMENT_BATCH_SIZE):
            batch = fragments[start : start + _FRAGMENT_BATCH_SIZE]
            token_ids, fragment_ids = encode(batch)
            ids.append(np.array(token_ids, np.uint32))
            counts.append(
                np.bincount(np.asarray(fragment_ids, np.int64), minlength=len(batch))
            )
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)

    def _encode_apart(self, fragments: pa.Array) -> tuple:
        """Encode fragments independently, returning the token ids and each token's fragment index."""
        words = fragments.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, encoding.word_ids

    def _encode_joined(self, fragments: pa.Array) -> tuple:
        """Faster equivalent of `_encode_apart` for fragments whose concatenation splits at the same boundaries."""
        data, offsets = flatten_texts(fragments)
        encoding = self._tokenizer.encode(
            data.tobytes().decode(), add_special_tokens=False
        )
        fragment_ends = np.cumsum(segment_counts((data & 0xC0) != 0x80, offsets))
        return encoding.ids, np.searchsorted(
            fragment_ends, np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
        )
