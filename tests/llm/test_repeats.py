import hashlib
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm import repeats
from forgelake.llm.kernels.anchors import find_anchor_runs
from forgelake.llm.kernels.arrays import flatten_texts
from forgelake.llm.kernels.burrows_wheeler import (
    BurrowsWheelerIndex,
    lcp_array,
    find_repeated_windows,
    suffix_array,
)
from forgelake.llm.queries import repeat_removals
from forgelake.llm.repeats import annotate_repeats, remove_repeats
from forgelake.llm.rows import document_key, text_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    apply_random_edits,
    make_df,
    prose,
    with_conflicting_columns,
)

small_texts = st.lists(
    st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=5
).filter(any)


def remove_repeats_brute_force(
    texts: list[bytes], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            repeat_mask[start : start + window] |= (
                counts[text[start : start + window]] > 1
            )
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(text, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=120), st.integers(1, 20))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    order = suffix_array(data, limit)
    rotations = [(text * (limit + 1))[start : start + limit] for start in order]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert lcp_array(BurrowsWheelerIndex(data[order - 1]), limit).tolist() == expected


@settings(deadline=None)
@given(small_texts, st.integers(1, 12))
def test_repeated_windows_do_not_cross_text_boundaries(texts, window):
    positions = [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    counts = Counter(
        texts[text_index][start : start + window] for text_index, start in positions
    )
    runs = zip(
        *find_repeated_windows(
            flatten_texts(pa.array(texts)), np.ones(len(texts), int), window
        )
    )
    actual = [
        (text_index, start)
        for text_index, run_start, run_end in runs
        for start in range(run_start, run_end)
    ]
    assert actual == [
        (text_index, start)
        for text_index, start in positions
        if counts[texts[text_index][start : start + window]] > 1
    ]


@settings(deadline=None)
@given(
    small_texts,
    st.integers(1, 12),
    st.integers(0, 11),
    st.none() | st.text("ab", min_size=12).map(str.encode),
)
def test_identical_windows_share_anchor_and_repeats_within_run_are_flagged(
    texts, anchor_length, extra_bytes, model
):
    window = anchor_length + extra_bytes
    anchor_by_window = {}
    positions = []
    for text_index, run_start, run_end, anchor, may_repeat, _ in zip(
        *find_anchor_runs(flatten_texts(pa.array(texts)), window, anchor_length, model)
    ):
        windows = [
            texts[text_index][start : start + window]
            for start in range(run_start, run_end)
        ]
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        positions += [(text_index, start) for start in range(run_start, run_end)]
    assert positions == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def make_corpus() -> list[tuple]:
    passage = prose(1, 90)
    base_text = prose(2, 400)
    ascii_text = prose(3, 100).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(100 + i, 70)} {passage} {prose(200 + i, 70)}" for i in range(45)),
        *[base_text] * 40,
        *(apply_random_edits(base_text, seed, 3) for seed in range(4)),
        *(f"{delimiter}{ascii_text[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{ascii_text[:399][::-1]}{delimiter}" for delimiter in "<>"),
        f"{prose(4, 80)} | {prose(5, 50)} | {prose(4, 80)}",
        "x" * 400,
        "y" * 401,
        "to and fro " * 900,
        f"{prose(6, 30_000)} {passage[:450]} {prose(7, 10_000)}",
    ]
    return [
        *enumerate(texts),
        (None, prose(8, 90)),
        (7, prose(9, 90)),
        (900, prose(10, 90)),
        (900, prose(10, 90)),
    ]


@pytest.mark.parametrize("bucket_bytes", [1 << 18, 3000])
def test_removed_spans_match_brute_force_regardless_of_bucket_size(spark, bucket_bytes):
    rows = make_corpus()
    annotated_rows = annotate_repeats(
        with_conflicting_columns(make_df(spark, rows), "spans"),
        bucket_bytes=bucket_bytes,
    ).collect()
    expected = remove_repeats_brute_force(
        [(text or "").encode() for _, text in rows], 400
    )
    actual = (
        (row.doc_id, list(map(tuple, row.spans)), row.kept) for row in annotated_rows
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )
    assert all(
        row[name] == "mine" for row in annotated_rows for name in INTERNAL_COLUMN_NAMES
    )


def test_splits_skewed_buckets_without_oversplitting_periodic_text(spark):
    shared_passage_texts = [
        f"{prose(seed, 70)} {prose(0, 90)} {prose(-seed * 7919, 70)}"
        for seed in range(1, 601)
    ]
    periodic_texts = [
        f"{prose(seed, 9)} {'to be ' * (100 + seed % 120)}{prose(seed + 1, 9)}"
        for seed in range(700, 1300)
    ]
    documents_df = make_df(spark, enumerate(shared_passage_texts + periodic_texts))
    texts_df = documents_df.select(
        document_key().alias("key"), text_bytes().alias("data")
    )
    regions_df = repeats._bucketed_regions(texts_df, 400, bucket_bytes=20_000)
    assert regions_df.count() < 30 * documents_df.count()
    passage_regions_df = (
        regions_df.filter(f"piece.key.id < {len(shared_passage_texts)}")
        .select("region")
        .distinct()
    )
    assert (
        max(
            count
            for _, count in passage_regions_df.groupBy("region.bucket")
            .count()
            .collect()
        )
        < len(shared_passage_texts) / 4
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(
    spark, without_broadcasts
):
    shared_text = prose(1, 20)
    # Both suffixes start with the same UTF-8 lead byte, so the repeat ends mid-character.
    texts = [
        f"first:{shared_text}é one",
        f"second;{shared_text}è two",
        shared_text,
        None,
        "",
        "short",
    ]
    rows = [(doc_id, text, len(text or "")) for doc_id, text in enumerate(texts)]
    cleaned_df = remove_repeats(
        make_df(spark, rows, "doc_id long, text string, n_chars long"), min_bytes=50
    )
    assert sorted_rows(cleaned_df) == [
        (0, "first: one", 10),
        (1, "second; two", 11),
        *rows[3:],
    ]


def test_report_includes_sha256_of_remaining_text(spark, tmp_path):
    text = f"head {prose(1, 90)}"
    make_df(spark, [(1, text), (2, text[5:])]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    size = len(text.encode())
    assert sorted_rows(repeat_removals(spark, str(tmp_path))) == [
        (1, size, size - 5, 1, hashlib.sha256(b"head ").hexdigest()),
        (2, size - 5, size - 5, 1, hashlib.sha256().hexdigest()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert annotate_repeats(make_df(spark, [])).collect() == []
