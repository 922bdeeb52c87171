import math
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgelake.llm.queries import shard_assignments
from forgelake.llm.sharding import (
    assign_shards,
    build_hash_ring,
    walk_ring,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    sorted_rows,
    make_df,
    prose,
    with_conflicting_columns,
)


def get_shard_sizes(rows) -> list[int]:
    """Return the sorted row counts per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(map(len, slots_by_shard.values()))


@given(st.lists(st.integers(0, 14), max_size=80), st.sampled_from([0.0, 0.25]))
def test_walk_ring_matches_row_by_row_assignment(arcs, slack):
    owners = [shard for _, shard in build_hash_ring(5, 3)]
    loads = Counter()
    expected = []

    def is_full(shard: int) -> bool:
        if slack:
            return loads[shard] >= math.ceil((1 + slack) * len(arcs) / 5)
        larger_shard_count = sum(load > len(arcs) // 5 for load in loads.values())
        return loads[shard] >= len(arcs) // 5 + (larger_shard_count < len(arcs) % 5)

    for arc in sorted(arcs):
        shard = next(shard for shard in owners[arc:] + owners if not is_full(shard))
        expected.append((arc, shard, loads[shard]))
        loads[shard] += 1
    runs = walk_ring(Counter(arcs), owners, slack)
    assert [
        (arc, shard, slot + offset)
        for arc, _, count, shard, slot in runs
        for offset in range(count)
    ] == expected


def test_shards_are_balanced_with_hot_key_and_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000)] + ["plain"] * 300),
        *[(7, "hot")] * 200,
        *[(None, None)] * 30,
    ]
    documents_df = with_conflicting_columns(make_df(spark, rows), "shard").withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    actual = assign_shards(documents_df, 16).collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(rows)
    assert all(row[name] == "mine" for row in actual for name in INTERNAL_COLUMN_NAMES)
    assert get_shard_sizes(actual) == [33] * 6 + [34] * 10
    assert sorted_rows(assign_shards(documents_df.repartition(7), 16)) == sorted_rows(
        actual
    )


def test_adding_shard_reassigns_few_rows(spark):
    documents_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(
            assign_shards(documents_df, num_shards).select("doc_id", "shard").collect()
        )
        for num_shards in (16, 17)
    )
    assert (
        1 / 17 - 0.001
        < sum(before[key] != after[key] for key in before) / len(before)
        < 1.6 / 17
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2),
        f"{tmp_path}/shards",
        rows_per_file=30,
    )
    last_part_df = spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1")
    assert [row.slot for row in last_part_df.collect()] == list(range(30, 50))


def test_report_includes_all_documents(spark, data_root):
    assert (
        get_shard_sizes(shard_assignments(spark, f"{data_root}/sf0.01").collect())
        == [62] * 8 + [63] * 8
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_df(spark, []), 4).collect() == []
