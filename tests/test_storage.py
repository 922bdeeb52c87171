"""Tests for versioned tables, bronze tables and scratch storage, including failed and retried writes."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgelake import scratch
from forgelake.operators.rows import constant_rows
from forgelake.plans.refresh import refresh
from forgelake.session import run_concurrently
from forgelake.sources.tables import Table
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_bronze_df,
    get_physical_plan,
    make_bronze_row,
    collect_rows,
    stop_when_publishing,
)

BRONZE_ROW = make_bronze_row("a/b", "2024-01-01", "{}")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "scores"), "key")


@pytest.fixture
def scores(spark):
    return lambda **values: constant_rows(
        spark, values.items(), "key string, value int"
    )


def content(df) -> dict:
    return dict(collect_rows(df, "key", "value"))


def test_reader_keeps_snapshot_when_table_is_replaced(table, scores):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(scores(a=1))
    snapshot_df = table.read()
    table.replace(scores(b=2))
    assert (content(snapshot_df), content(table.read())) == ({"a": 1}, {"b": 2})


def test_failed_write_keeps_current_version_and_leaves_no_orphan_files(table, scores):
    table.replace(scores(a=1), "first")
    with stop_when_publishing("scores"), pytest.raises(SimulatedJobFailure):
        table.replace(scores(b=2), "second")
    assert content(table.read()) == {"a": 1}
    assert len(list(Path(table.path).iterdir())) == 1


def test_merge_inserts_updates_and_deletes_idempotently(table, scores):
    table.merge(scores(kept=1, updated=2, deleted=3), "first")
    scope_df = scores(updated=0, deleted=0, inserted=0).select("key")
    table.merge(scores(updated=None, inserted=4), "second", scope_df)
    table.merge(scores(deleted=5), "third")
    table.merge(scores(kept=99), "second")

    assert content(table.read()) == {
        "kept": 1,
        "updated": None,
        "inserted": 4,
        "deleted": 5,
    }


def test_merge_rewrites_only_affected_buckets(table, scores):
    table.replace(scores(**{f"k{i}": i for i in range(200)}), buckets=16)
    files_before = set(table.read().inputFiles())
    table.merge(scores(k7=-1))
    reopened = Table(table.spark, table.path, "key")
    assert (
        len(files_before) == 16
        and len(set(reopened.read().inputFiles()) - files_before) == 1
    )
    assert content(reopened.read()) == {f"k{i}": i for i in range(200)} | {"k7": -1}
    assert "Exchange" not in get_physical_plan(reopened.read())
    pruned_df = reopened.read(reopened.buckets_of(scores(k7=0)))
    assert len(pruned_df.inputFiles()) == 1 and content(pruned_df)["k7"] == -1


def test_file_listing_does_not_launch_one_task_per_bucket(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    table = Table(session, str(tmp_path), "id")
    tracker = sc.statusTracker()

    def get_job_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    table.replace(session.range(2000), buckets=64)
    job_ids_before = get_job_ids()
    df = table.read()
    [listing_job_id] = get_job_ids() - job_ids_before
    [stage_id] = tracker.getJobInfo(listing_job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= max(sc.defaultParallelism, 8)
    assert (len(df.inputFiles()), df.count()) == (64, 2000)


def test_buckets_are_written_without_dictionary_encoding(table, scores):
    table.replace(scores(**{f"k{i}": 1 for i in range(200)}), buckets=2)
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in Path(table.path).rglob("*.parquet")
    ]
    assert [row_group.column(1).has_dictionary_page for row_group in row_groups] == [
        False,
        False,
    ]


def test_merge_preserves_duplicates_and_existing_null_key_rows(spark, table):
    schema = "key string, value int"
    table.merge(
        constant_rows(
            spark, [(None, 1), ("a", 1), ("a", 1), ("b", 1), ("b", 2)], schema
        )
    )
    table.merge(constant_rows(spark, [(None, 2), ("b", 3), ("b", 3)], schema))
    assert_same_rows(
        table.read(), [(None, 1), (None, 2), ("a", 1), ("a", 1), ("b", 3), ("b", 3)]
    )


def test_upsert_returns_changes_and_skips_publish_when_unchanged(table, scores):
    table.replace(scores(kept=1, newer=1, older=5, tied=2, unknown=None), buckets=4)
    changes_df = table.upsert(
        range(4), scores(newer=2, older=None, tied=2, unknown=0, new=None), ["value"]
    )
    added_rows = [("newer", 2, 1), ("unknown", 0, 1), ("new", None, 1)]
    removed_rows = [("newer", 1, -1), ("unknown", None, -1)]
    assert_same_rows(changes_df, added_rows + removed_rows)
    assert_same_rows(
        table.read(), scores(kept=1, newer=2, older=5, tied=2, unknown=0, new=None)
    )
    assert table.read().columns == ["key", "value"]
    assert table.upsert(range(4), scores(newer=2), ["value"]) is None
    assert len(list(Path(table.path).iterdir())) == 2


def test_large_batch_is_staged_without_materializing_to_scratch(spark, warehouse):
    def make_batch(day: str, shas: range):
        return {
            "raw_commits": make_bronze_df(
                spark,
                [make_bronze_row("a/b", day, f'{{"sha": "{sha}"}}') for sha in shas],
            )
        }

    refresh(warehouse, make_batch("2024-01-01", range(1000)), "first", ["stg_commits"])
    with mock.patch.object(scratch, "_stored", wraps=scratch._stored) as stored_spy:
        refresh(
            warehouse,
            make_batch("2024-01-02", range(400, 1400)),
            "second",
            ["stg_commits"],
        )
    load_counts_df = (
        warehouse.read("stg_commits").groupBy("staged_at").count().orderBy("staged_at")
    )
    assert (
        [count for _, count in load_counts_df.collect()],
        stored_spy.call_count,
    ) == ([400, 1000], 0)


def test_only_folders_unreferenced_by_last_two_versions_are_obsolete(table, scores):
    table.replace(scores(a=1, b=1), "oldest", buckets=16)
    table.merge(scores(a=2), "previous")
    assert table.obsolete_folders() == []
    table.merge(scores(a=3), "current")
    [bucket] = table.buckets_of(scores(a=0))
    assert table.obsolete_folders() == [
        f"{table.path}/00000001-oldest/_bucket={bucket}"
    ]

    Table(table.spark, table.path, "key").remove_own_obsolete()
    assert table.obsolete_folders()
    table.remove_own_obsolete()
    assert (table.obsolete_folders(), content(table.read())) == ([], {"a": 3, "b": 1})


def test_rejects_path_traversal_in_tag(table, scores):
    with pytest.raises(ValueError):
        table.replace(scores(a=1), "../elsewhere")


def test_bronze_append_preserves_duplicates_and_is_idempotent_per_batch(
    spark, warehouse
):
    bronze = warehouse.bronze
    df = make_bronze_df(spark, [BRONZE_ROW, BRONZE_ROW])
    bronze.ensure_tables()
    written = [
        bronze.append("raw_commits", df, batch_id) for batch_id in ("one", "one", "two")
    ]
    bronze.ensure_tables()
    assert written == [True, False, True]
    assert_same_rows(bronze.read("raw_commits"), [BRONZE_ROW] * 4)
    assert_same_rows(bronze.read("raw_commits", "two"), [BRONZE_ROW] * 2)
    assert (
        bronze.read("raw_commits", "three").isEmpty()
        and bronze.read("raw_repositories").isEmpty()
    )


def test_bronze_skips_empty_batch(spark, warehouse):
    warehouse.bronze.ensure_tables()
    assert not warehouse.bronze.append(
        "raw_commits", make_bronze_df(spark, []), "empty"
    )
    assert not list(Path(warehouse.bronze.path("raw_commits")).iterdir())


@pytest.mark.parametrize("column", ["repo_name", "ingested_at", "raw_payload"])
def test_bronze_rejects_entire_batch_with_null_in_required_column(
    spark, warehouse, column
):
    valid_df = make_bronze_df(spark, [BRONZE_ROW])
    warehouse.bronze.ensure_tables()
    with pytest.raises(Exception, match=f"Bronze requires {column}"):
        warehouse.bronze.append(
            "raw_commits",
            valid_df.union(valid_df.withColumn(column, F.lit(None))),
            "bad",
        )
    assert warehouse.read("raw_commits").isEmpty()


def test_scratch_scope_cleans_up_only_its_own_tables(spark, scores):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    files_before = get_input_paths(scratch.materialize(scores(a=1)))
    with scratch.scratch_scope(spark):
        (scoped_files,) = map(
            get_input_paths, run_concurrently(spark, scratch.materialize, [scores(a=2)])
        )
    files_after = get_input_paths(scratch.materialize(scores(a=3)))

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scoped_files and all(
        path.is_relative_to(checkpoint_dir)
        for path in files_before + scoped_files + files_after
    )
    assert [
        path for path in files_before + scoped_files + files_after if path.exists()
    ] == files_before + files_after


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
