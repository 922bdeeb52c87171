import re
from importlib.resources import files

import duckdb
import pytest

from forgelake import scratch
from forgelake.llm import decontamination
from forgelake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    signature_length,
)
from forgelake.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    apply_random_edits,
    make_df,
    get_physical_plan,
    prose,
    make_shingles,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(
    documents: list[tuple], items: list[tuple], min_overlap_percent: int
) -> list[tuple]:
    def build_shingle_sets(rows):
        return [
            (row_id, make_shingles(re.findall(r"[^\W_]+", (text or "").lower()), 5))
            for row_id, text in set(rows)
        ]

    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in build_shingle_sets(documents)
        for item_id, item_shingles in build_shingle_sets(items)
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= min_overlap_percent * len(item_shingles)
    ]


def corpus() -> tuple[list[tuple], list[tuple]]:
    passages = [
        prose(size, size) for size in (3, 5, 6, 9, 14, 20, 21, 37, 60, 300, 1500)
    ]
    texts = [*EDGE_CASE_TEXTS, passages[0], f"{prose(1, 50_000)} {passages[4]}"]
    for i, passage in enumerate(passages):
        words = passage.split()
        variants = [
            passage,
            ", ".join(words).upper(),
            apply_random_edits(passage, i, 1 + len(words) // 30),
            " ".join(words[: len(words) * 3 // 4]),
            " ".join(words[: len(words) // 4]),
            " ".join(
                [*words[: len(words) // 2], prose(2, 900), *words[len(words) // 2 :]]
            ),
        ]
        for j, variant in enumerate(variants):
            texts.append(f"{prose(2000 + i, 17 * j)} {variant} {prose(3000 + i, 90)}")
    documents = [
        *enumerate(texts),
        (None, passages[5]),
        *[(500, passages[6])] * 2,
        (500, prose(4, 40)),
    ]
    return documents, [
        *enumerate([*passages, *EDGE_CASE_TEXTS]),
        (None, passages[7]),
        (4, passages[4]),
        (77, passages[4]),
    ]


@pytest.mark.parametrize("percent", [50, 90])
def test_matches_brute_force_without_python_udfs(spark, monkeypatch, percent):
    plans, original_stored = [], scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_stored(df, path),
    )
    documents, items = corpus()
    conflicting_dfs = with_conflicting_columns(
        make_df(spark, documents), "item_id"
    ), with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA), "doc_id")
    assert sorted_rows(
        find_contamination(*conflicting_dfs, percent=percent)
    ) == sorted_rows(brute_force_overlaps(documents, items, percent))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_shared_instruction_generates_no_candidates(spark, monkeypatch):
    instruction = prose(7000, 14)
    items = [
        (item_id, f"{instruction} q{item_id} {prose(item_id, 25)}")
        for item_id in range(100)
    ]
    documents = [
        (doc_id, f"{prose(500 + doc_id, 60)} {instruction} d{doc_id}")
        for doc_id in range(100)
    ]
    # The first 22 words contain exactly half of the 36 shingles, most of which fall within the instruction.
    documents += [
        (doc_id, " ".join(items[doc_id % 100][1].split()[: doc_id - 100]))
        for doc_id in (121, 122, 140)
    ]
    candidate_counts = []
    original_verified = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda *args: candidate_counts.append(args[2].count())
        or original_verified(*args),
    )
    matches = sorted_rows(
        find_contamination(
            make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert (
        matches
        == sorted_rows(brute_force_overlaps(documents, items, 50))
        == [(122, 22, 36, 18, 0.5), (140, 40, 36, 36, 1.0)]
    )
    assert candidate_counts == [3]


def test_finds_all_items_dominated_by_shared_instruction(spark):
    instruction = prose(7000, 154)
    items = [
        (item_id, f"{instruction} q{item_id} {prose(item_id, 140 + item_id)}")
        for item_id in range(20)
    ]
    documents = [
        (1, f"{prose(500, 2000)} {instruction} end {prose(501, 2000)}"),
        (2, prose(502, 900)),
    ]
    matches = sorted_rows(
        find_contamination(
            make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert len(matches) == 10 and matches == sorted_rows(
        brute_force_overlaps(documents, items, 50)
    )


def test_drops_only_contaminated_rows(spark, without_broadcasts):
    item_text = prose(1, 30)
    rows = [
        (1, f"{prose(2, 80)} {item_text}"),
        (None, item_text),
        (1, prose(3, 80)),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(make_df(spark, rows)),
        make_df(spark, [(0, item_text)], ITEMS_SCHEMA),
    )
    assert clean_df.columns == ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(rows[2:])


def test_signature_length_is_bounded_for_long_items():
    assert signature_length(257, 256, 1024, 1e-4) < 100
    assert signature_length(462, 51, 1024, 1e-4) < signature_length(
        257, 256, 1024, 1e-4
    )


def test_benchmark_leaks_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_root}/sf0.01/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(
            (files("forgelake.llm") / "sql/benchmark_leaks.sql").read_text()
        ).fetchall()
    assert expected
    assert sorted_rows(benchmark_leaks(spark, f"{data_root}/sf0.01")) == sorted_rows(
        expected
    )


def test_empty_tables_produce_no_matches(spark):
    rows = [(1, prose(1, 30))]
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        sorted_rows(
            drop_contaminated(make_df(spark, rows), make_df(spark, [], ITEMS_SCHEMA))
        )
        == rows
    )
