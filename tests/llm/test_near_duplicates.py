from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import near_duplicates
from forgelake.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    flatten_texts,
    mix64,
    lengths_to_offsets,
)
from forgelake.llm.kernels.linking import cluster_similar_texts
from forgelake.llm.kernels.sketches import similarity_sketches
from forgelake.llm.kernels.words import shingle_sets
from forgelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    apply_random_edits,
    make_df,
    prose,
    make_shingles,
    with_conflicting_columns,
    split_words,
)


def make_shingle_set(text: str | None, width: int) -> set[tuple]:
    return make_shingles(split_words((text or "").encode().lower().decode()), width)


def brute_force_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    sets = [make_shingle_set(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            for member in (merged_group := groups[a] | groups[b]):
                groups[member] = merged_group
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, sets, min_ids)
    ]


def compute_sketches(*sets: np.ndarray, bins: int) -> np.ndarray:
    return similarity_sketches(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        bins,
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\x00", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(flatten_texts(pa.array(texts, pa.string())), width)
    hashed_sets = np.split(hashes, offsets[1:-1])
    expected_sets = [make_shingle_set(text, width) for text in texts]
    assert [len(shingles) for shingles in hashed_sets] == [
        len(shingles) for shingles in expected_sets
    ]
    assert [len({*a} & {*b}) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(expected_sets, 2)
    ]


def test_sketch_keeps_min_hash_per_bin_across_rounds():
    bins = 16
    sets = [mix64(np.arange(size, dtype=np.uint64) + 7) for size in (1, 2, 9, 20_000)]
    for elements, sketch in zip(sets, compute_sketches(*sets, bins=bins)):
        expected = [None] * bins
        for round_index, seed in enumerate(
            np.arange(1, 2 * bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ):
            for hash_value in (
                mix64(elements + seed).tolist() if None in expected else ()
            ):
                bin_index = (
                    (hash_value >> 44) * bins >> 20
                    if round_index < bins
                    else round_index - bins
                )
                value = round_index << 44 | hash_value % (1 << 44)
                expected[bin_index] = min(value, expected[bin_index] or value)
        assert sketch.tolist() == expected


def test_sketch_estimates_jaccard_similarity_within_tolerance():
    estimates = []
    for trial in range(200):
        elements = mix64(np.arange(50, dtype=np.uint64) + 1000 * trial)
        left_sketch, right_sketch = compute_sketches(
            elements[:45], elements[5:], bins=252
        )
        estimates.append(np.mean(left_sketch == right_sketch))
    assert abs(np.mean(estimates) - 0.8) < 0.01
    assert np.std(estimates) < 1.1 * (0.8 * 0.2 / 252) ** 0.5


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abcdefg"), min_size=1, max_size=12).map(" ".join),
        min_size=1,
        max_size=12,
    )
)
def test_block_clustering_matches_brute_force(texts):
    expected = [row[2] for row in brute_force_duplicates(list(enumerate(texts)), 1)]
    assert (
        cluster_similar_texts([text.encode() for text in texts], 1, 80).tolist()
        == expected
    )


def corpus() -> list[tuple]:
    base_text = prose(1, 200)
    long_text = prose(2, 40_000)
    words = [f"w{i}" for i in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ünï cödé 中文 🙂",
        *[base_text] * 30,
        *(apply_random_edits(base_text, seed, 2 + seed % 16) for seed in range(80)),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 10)),
        *("a b c d e f", "a b c d e", "p q r s t", "p q r s"),
        *(long_text, apply_random_edits(long_text, 0, 500)),
        *(prose(seed, 60) for seed in range(10, 30)),
    ]
    return [
        *enumerate(texts),
        (None, base_text),
        (None, prose(3, 40)),
        (5, prose(4, 40)),
        *[(999, prose(5, 40))] * 2,
    ]


@pytest.mark.parametrize("block_nodes", [512, 8])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_nodes
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", block_nodes)
    rows = corpus()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_df(spark, rows), "kept", "node"),
        SimilarityConfig(shingle_words=2),
    )
    assert sorted_rows(groups_df) == sorted_rows(brute_force_duplicates(rows, 2))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, without_broadcasts):
    base_text = prose(1, 300)
    other_text = prose(2, 50)
    rows = [
        (3, base_text),
        (1, apply_random_edits(base_text, 0, 2)),
        (None, base_text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (1, "own"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        [rows[1], *rows[4:]]
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(members, *args, **kwargs):
        candidate_counts.append(members.count())
        return original_verify(members, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 16)
    rows = [
        (doc_id, f"{prose(0, 160)} {prose(doc_id + 1, 30)}") for doc_id in range(400)
    ]
    assert near_duplicate_groups(make_df(spark, rows)).filter("kept").count() == len(
        rows
    )
    assert sum(candidate_counts) < 20 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []
