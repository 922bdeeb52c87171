from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgelake.llm.rows import join_results, assign_by_plan
from forgelake.operators import joins
from forgelake.operators.rows import constant_rows
from tests.support import assert_same_rows, configured, get_physical_plan


def test_assign_by_plan_distributes_duplicate_rows_across_tasks(spark):
    skewed_hash = F.xxhash64(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))
    df = spark.range(12_000, numPartitions=16).select(
        F.lit(0).alias("kind"), skewed_hash.alias("lot")
    )
    assigned_rows = assign_by_plan(
        df, lambda counts: [(0, 0, counts[0], "all")], "name string"
    ).collect()
    assert sorted(row.place for row in assigned_rows) == list(range(12_000))
    assert [
        row.lot for row in sorted(assigned_rows, key=lambda row: row.place)
    ] == sorted(row.lot for row in assigned_rows)
    assert max(Counter(row.slice for row in assigned_rows).values()) < 12_000 / 5


def test_large_results_are_not_broadcast_and_unmatched_rows_skip_shuffle(
    spark, monkeypatch
):
    shuffled_counts = []
    original_salted_lookup = joins.salted_lookup

    def salted_lookup_spy(facts, *args):
        shuffled_counts.append(facts.count())
        return original_salted_lookup(facts, *args)

    monkeypatch.setattr(joins, "salted_lookup", salted_lookup_spy)
    df = spark.range(400_000).toDF("key")
    results_df = spark.range(0, 400_000, 4).toDF("key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = join_results(df, results_df, "key", "left_anti")
        assert "BroadcastHashJoin [key" not in get_physical_plan(unmatched_df)
        assert unmatched_df.count() == 300_000
    assert 100_000 <= sum(shuffled_counts) < 101_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join_for_duplicate_and_null_keys(
    spark, without_broadcasts, how
):
    df = constant_rows(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, key long"
    )
    results_df = constant_rows(
        spark, [(1, 10), (1, 11), (3, 12), (None, 13)], "key long, value long"
    )
    joined_df = join_results(df, results_df, "key", how)
    expected_df = df.join(results_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)
