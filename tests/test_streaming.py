"""Tests for stream recovery from failures before or after a write, and for late or duplicate rows."""

import json
import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from forgelake.streaming import counters
from forgelake.streaming.models import follow_models
from forgelake.streaming.runner import TriggerConfig
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    commit,
    pull_request,
    make_bronze_row,
    collect_rows,
    stop_when_publishing,
    utc,
)


def append_bronze_batch(warehouse, table: str, batch_id: str, *rows: tuple) -> None:
    warehouse.bronze.ensure_tables()
    warehouse.bronze.append(
        table, make_bronze_df(warehouse.spark, rows).coalesce(1), batch_id
    )


def crash_and_restart(start_query, table: str, afterwards: bool) -> None:
    with stop_when_publishing(table, afterwards), pytest.raises(
        StreamingQueryException
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_late_snapshot_does_not_overwrite_newer_snapshot(warehouse):
    def start_query():
        return follow_models(warehouse, ["stg_pull_requests"])

    append_bronze_batch(
        warehouse,
        "raw_pull_requests",
        "new",
        make_bronze_row("a/b", "2024-06-01", pull_request(1, "closed")),
    )
    start_query().awaitTermination()
    append_bronze_batch(
        warehouse,
        "raw_pull_requests",
        "old",
        *(
            make_bronze_row("a/b", "2024-01-01", pull_request(pr_id, "open"))
            for pr_id in (1, 2)
        )
    )
    crash_and_restart(start_query, "stg_pull_requests", afterwards=False)
    assert dict(
        collect_rows(warehouse.read("stg_pull_requests"), "pr_id", "state")
    ) == {1: "closed", 2: "open"}


@pytest.mark.parametrize("afterwards", [False, True])
def test_daily_counts_recover_from_crash_and_deduplicate_commits(warehouse, afterwards):
    def make_commit_row(sha, commit_time, repo_name="a/b"):
        return make_bronze_row(repo_name, "2024-06-01", commit(sha, date=commit_time))

    noon = "2024-01-01T12:00:00"
    morning = "2024-01-01T06:00:00"
    far_future = "2036-01-01T00:00:00"
    append_bronze_batch(
        warehouse,
        "raw_commits",
        "one",
        make_commit_row("a", noon),
        make_commit_row("a", noon),
        make_commit_row("future", far_future),
    )
    counters.follow_daily_commits(warehouse).awaitTermination()
    append_bronze_batch(
        warehouse,
        "raw_commits",
        "two",
        make_commit_row("a", morning),
        make_commit_row("b", noon),
        make_commit_row("a", noon, "a/fork"),
    )
    crash_and_restart(
        lambda: counters.follow_daily_commits(warehouse), "daily_commits", afterwards
    )
    append_bronze_batch(
        warehouse,
        "raw_commits",
        "three",
        make_commit_row("b", noon),
        make_commit_row("undated", None),
    )
    counters.follow_daily_commits(warehouse).awaitTermination()

    assert_same_rows(
        counters.daily_commits(warehouse).read(),
        [
            ("a/b", date(2024, 1, 1), 2, utc(morning), utc(noon)),
            ("a/fork", date(2024, 1, 1), 1, utc(noon), utc(noon)),
            ("a/b", date(2036, 1, 1), 1, utc(far_future), utc(far_future)),
        ],
    )


def test_load_quality_alert_clears_when_daily_error_rate_drops(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())
    # All three payloads are intentionally invalid.
    append_bronze_batch(
        warehouse,
        "raw_commits",
        "bad",
        *(make_bronze_row("a/b", "2024-06-01", payload) for payload in ("{", "{", "{}"))
    )
    crash_and_restart(
        lambda: counters.follow_load_quality(warehouse), "load_quality", afterwards=True
    )
    assert collect_rows(counters.load_quality(warehouse).read()) == [
        ("raw_commits", date(2024, 6, 1), 3, 2, 1, True)
    ]

    for batch_id, row_count in (("most", 96), ("last", 1)):
        append_bronze_batch(
            warehouse,
            "raw_commits",
            batch_id,
            *[make_bronze_row("a/b", "2024-06-01T23:59:59", commit("a"))] * row_count
        )
    query = counters.follow_load_quality(warehouse, TriggerConfig(max_bytes=1))
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [1, 96]
    assert collect_rows(counters.load_quality(warehouse).read()) == [
        ("raw_commits", date(2024, 6, 1), 100, 2, 1, False)
    ]
    assert set(checkpoint_dir.iterdir()) == scratch_before
