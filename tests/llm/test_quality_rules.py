import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.kernels.arrays import flatten_texts
from forgelake.llm.kernels.words import word_counts
from forgelake.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_thresholds,
    evaluate_quality,
    add_text_metrics,
    merge_sketches,
    estimate_quantiles,
    sketch,
)
from forgelake.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    make_df,
    prose,
    with_conflicting_columns,
    split_words,
)

GROUPED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
FRAGMENTS = ["a ", "a\n", "B ", "é#", "\r", "\n", "eightbyt", "\x00"]


def brute_force(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count, uppercase_count = (
        len(re.findall(pattern, text or "")) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        uppercase_count,
        len(lines),
    )


def make_hashtag_text(seed: int) -> str:
    return prose(seed, 60).replace(" ", " #")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_counts_match_brute_force(texts):
    counts = word_counts(flatten_texts(pa.array(texts, pa.string())), 5)
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark):
    rows = [
        *((seed, prose(seed, 60), "en", "news") for seed in range(400)),
        *((seed, make_hashtag_text(seed), "de", None) for seed in range(400, 430)),
        (1000, make_hashtag_text(1000), "en", "news"),
        (1001, make_hashtag_text(1001), "de", "rare"),
        (1002, make_hashtag_text(1002), "en", "rare"),
        (1003, make_hashtag_text(1003), None, None),
        (1004, prose(1004, 60), None, None),
        (1005, " ".join("abcdefghijklmnop"), "en", "news"),
    ]
    results = evaluate_quality(
        make_df(spark, rows, GROUPED_DOCS_SCHEMA), min_documents=20
    ).collect()
    rejected = {row.doc_id: row.failed_signals for row in results if not row.kept}
    assert rejected == {
        1000: ["symbols"],
        1002: ["symbols"],
        1003: ["symbols"],
        1005: ["word_length"],
    }


def test_merged_sketches_match_full_sketch_and_approximate_quantiles(spark):
    rows = [
        (seed, f"{prose(seed, 30)}{'x' * seed}", "en", f"s{seed % 3}")
        for seed in range(200)
    ]
    metrics_df = add_text_metrics(make_df(spark, rows, GROUPED_DOCS_SCHEMA))
    merged_df = merge_sketches(
        sketch(metrics_df.filter("doc_id < 70")),
        sketch(metrics_df.filter("doc_id >= 70")),
    )
    assert sorted_rows(merged_df) == sorted_rows(sketch(metrics_df))
    estimated = (
        estimate_quantiles(merged_df, (), 0.1).filter("signal = 'word_length'").first()
    )
    exact = np.quantile(
        [brute_force(row[1])[1] / 30 for row in rows], [0.1, 0.9], method="inverted_cdf"
    )
    assert [estimated.low, estimated.high] == pytest.approx(exact, rel=0.0101)


def test_base_rules_apply_to_edge_case_rows(spark):
    at_repeat_limit, over_repeat_limit = (
        f"a b c d e {prose(1, word_count)} a b c d e" for word_count in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(2, 9),
        prose(2, 10),
        at_repeat_limit,
        over_repeat_limit,
        prose(3, 80_000),
    ]
    rows = [
        *((doc_id, text, None, "web") for doc_id, text in enumerate(texts)),
        *[(None, at_repeat_limit, "en", None)] * 2,
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(
            make_df(spark, rows, GROUPED_DOCS_SCHEMA), "kept", "n_words"
        )
    )
    passing_texts = (prose(2, 10), at_repeat_limit, texts[-1])
    expected = (
        (
            row[0],
            *brute_force(row[1]),
            row[1] not in passing_texts,
            row[1] in passing_texts,
        )
        for row in rows
    )
    assert sorted_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    ) == sorted_rows(expected)


def test_threshold_is_inclusive_and_extra_columns_are_preserved(spark):
    rows = [(count, "#" * count + prose(1, 10), "en", "web") for count in (5, 6)]
    schema = "lang string, source string, signal string, lower double, upper double"
    thresholds_df = make_df(spark, [("en", "web", "symbols", None, 0.5)], schema)
    results = apply_thresholds(
        add_text_metrics(
            with_conflicting_columns(
                make_df(spark, rows, GROUPED_DOCS_SCHEMA), "limits"
            )
        ),
        thresholds_df,
    ).collect()
    assert {row.doc_id: row.kept for row in results} == {5: True, 6: False}
    assert all(row[name] == "mine" for row in results for name in INTERNAL_COLUMN_NAMES)


def test_verdicts_agree_with_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    labelled_df = quality_verdicts(spark, f"{data_root}/sf0.1").join(
        labels_df, "doc_id"
    )
    rows = labelled_df.collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.97
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.05


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_df(spark, [], GROUPED_DOCS_SCHEMA)).collect() == []
