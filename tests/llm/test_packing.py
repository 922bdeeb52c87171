from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from forgelake.llm.kernels import tokens
from forgelake.llm.kernels.arrays import flatten_texts
from forgelake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    make_df,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    ",",
    "é",
    "é",
    "́",
    "Σ",
    "中",
    "🙂",
    "<|endoftext|>",
]
WHITESPACE_CHARS = [" ", "\n", "\t", "\r", "\x1c", "\x85", " ", " ", "　"]


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by naive best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def encode_texts(encoder: tokens.CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(flatten_texts(pa.array(texts, pa.string())))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=["word_tokenizer", "byte_tokenizer"])
def encoders(request):
    definition = request.getfixturevalue(request.param).definition
    return tokens.CachingEncoder(definition), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, *WHITESPACE_CHARS, " ", "\n"]), max_size=14
        ).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encode_texts(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_FRAGMENTS", 10)
    encoder, reference_tokenizer = encoders
    for text in (prose(seed, 50) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]


def test_encoder_preserves_tokens_spanning_whitespace():
    bpe_tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert encode_texts(tokens.CachingEncoder(bpe_tokenizer.to_str()), ["e e", ""]) == [
        [2, 0],
        [],
    ]


@given(st.lists(st.integers(1, 32), max_size=120))
def test_packing_plan_matches_reference_best_fit_decreasing(lengths):
    loads = Counter()
    for run in best_fit_decreasing(Counter(lengths), 32):
        for i in range(run.count):
            sequence_id = run.sequence + i // run.each
            assert loads[sequence_id] == run.used + i % run.each * run.length
            loads[sequence_id] += run.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit_decreasing(lengths, 32)


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    assert len(list(best_fit_decreasing(counts, 2048))) < 10 * 2048


def test_packed_sequences_preserve_all_document_tokens(spark, word_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 20_000),
        *(prose(seed, seed) for seed in range(1, 60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(500, "twice")] * 2]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_df(spark, rows), "ids"),
        word_tokenizer,
        capacity=64,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), capacity=64)
    actual = packed_df.collect()
    assert all(row[name] == "mine" for row in actual for name in INTERNAL_COLUMN_NAMES)

    reference_tokenizer = Tokenizer.from_str(word_tokenizer.definition)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        pieces = np.split(ids, range(64, len(ids), 64))
        expected += [
            (doc_id, i, 64 * i, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(expected)

    sequences = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert sorted(
        len(ids) // 4 for ids in sequences.values()
    ) == reference_best_fit_decreasing([row.length for row in actual], 64)
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert sorted_rows(
        pack_pieces(
            with_conflicting_columns(pieces_df, "offset").repartition(7), capacity=64
        )
    ) == sorted_rows(actual)


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(make_df(spark, [(9,), (None,)], "length long"), capacity=8)


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert (
        pack_pieces(tokenize_and_split(make_df(spark, []), word_tokenizer)).collect()
        == []
    )
