"""Tests for the staging and mart models, using a bronze dataset small enough to verify by hand."""

import hashlib
import json
from datetime import date

import pytest

from forgelake.lake import ViewLake, Lake, open_lake
from forgelake.models import marts
from tests import golden
from tests.support import (
    assert_same_rows,
    make_bronze_dfs,
    commit,
    make_bronze_row,
    collect_rows,
    utc,
    drop_audit_timestamps,
)

EXPECTED_OVERVIEW_ROWS = [
    (1, "acme/api", "acme/api", "acme", "Python", 12, None, None)
    + (4, 3, 5, 2, 1, 2.33, utc("2024-01-07T23:30:00"), utc("2024-01-13")),
    (2, "acme/idle_lib", "acme/idle_lib", "Unknown", None, None, None, None)
    + (0, 0, 0, 0, 0, 0.0, None, None),
]


@pytest.fixture(scope="module")
def lake(spark, golden_export) -> Lake:
    return open_lake(spark, golden_export)


def make_lake(spark, **tables) -> Lake:
    return ViewLake(spark, make_bronze_dfs(spark, tables).get)


def test_repository_is_dropped_when_latest_snapshot_has_no_id(lake):
    columns = ("repo_name", "stars_count", "staged_at")
    expected = [
        ("acme/api", 12, utc(golden.SECOND)),
        ("acme/idle_lib", None, utc(golden.FIRST)),
    ]
    assert_same_rows(lake.read("dim_repositories").select(*columns), expected)


def test_commit_facts(lake):
    derived_columns = (
        "commit_date_day",
        "commit_hour",
        "commit_day_of_week",
        "commit_message_length",
    )
    assert_same_rows(
        lake.read("fct_commits").select(
            "commit_sha", "repo_id", "author_name", *derived_columns
        ),
        [
            ("a1", 1, "ann", date(2024, 1, 7), 23, 1, 6),
            ("a2", 1, "ann", date(2024, 1, 9), 4, 3, 4),
            ("a3", 1, "bob", None, None, None, None),
            ("a4", 1, "Unknown Author", date(2024, 1, 13), 0, 7, 0),
            ("a5", None, "Ann", date(2024, 1, 10), 12, 4, 1),
        ],
    )


def test_pull_request_facts(lake):
    facts_df = lake.read("fct_pull_requests")
    assert_same_rows(
        facts_df.select(
            "pr_id", "state", "author_username", "is_merged", "resolution_time_hours"
        ),
        [
            (10, "closed", "ann", True, 0),
            (11, "closed", "cy", False, 5),
            (12, "closed", "Unknown", True, 2),
            (13, "open", "cy", False, None),
            (14, "draft", "ann", False, None),
        ],
    )


def test_authors_are_matched_by_exact_name(lake):
    as_of = utc("2030-01-01")
    authors_df = marts.dim_authors(
        *lake.read_all("stg_commits", "stg_pull_requests"), as_of=as_of
    )
    expected = [
        ("ann", "z@example.com", 2, 2, 4),
        ("Ann", None, 1, 0, 1),
        ("bob", None, 1, 0, 1),
        ("cy", None, 0, 2, 2),
    ]
    assert_same_rows(
        authors_df.select(*authors_df.columns[:6], "mart_created_at"),
        [(hashlib.md5(row[0].encode()).hexdigest(), *row, as_of) for row in expected],
    )


def test_overview_includes_inactive_repositories_and_excludes_orphan_facts(lake):
    overview = collect_rows(lake.read("mart_repository_overview"))
    assert_same_rows([row[:-1] for row in overview], EXPECTED_OVERVIEW_ROWS)
    assert len({row[-1] for row in overview}) == 1


def test_reading_column_not_declared_for_reuse_raises(spark, golden_export):
    facts_df = (
        open_lake(spark, golden_export)
        .reuse(["stg_commits"], ["commit_sha", "repo_name"])
        .read("fct_commits")
    )
    assert collect_rows(facts_df.filter("repo_id IS NULL"), "commit_sha") == [("a5",)]
    with pytest.raises(Exception, match="stg_commits.commit_date was not announced"):
        collect_rows(facts_df, "commit_hour")


def test_overview_is_unaffected_by_double_encoding_duplicates_and_row_order(spark):
    tables = {
        name: [
            (repo_name, ts, json.dumps(payload), day)
            for repo_name, ts, payload, day in reversed(rows * 2)
        ]
        for name, rows in golden.TABLES.items()
    }
    assert_same_rows(
        drop_audit_timestamps(
            make_lake(spark, **tables).read("mart_repository_overview")
        ),
        EXPECTED_OVERVIEW_ROWS,
    )


def test_deduplication_orders_by_timestamp_date_repository_and_payload_hash(spark):
    tied_rows = [
        make_bronze_row("a/a", "2024-01-02", commit("fingerprint", name))
        for name in ("one", "two", "three")
    ]
    rows = [
        make_bronze_row("a/a", "2024-01-02", commit("stamp", "winner")),
        make_bronze_row("z/z", "2024-01-01", commit("stamp", "loser"), "2024-01-01"),
        make_bronze_row("a/a", "2024-01-02", commit("day", "winner"), "2023-01-01"),
        make_bronze_row("z/z", "2024-01-02", commit("day", "loser")),
        make_bronze_row("z/z", "2024-01-02", commit("repository", "winner")),
        make_bronze_row("a/a", "2024-01-02", commit("repository", "loser")),
        *tied_rows,
    ]
    max_hash_payload = max(
        (text for _, _, text, _ in tied_rows),
        key=lambda text: hashlib.md5(text.encode()).hexdigest(),
    )
    author_by_sha = dict(
        collect_rows(
            make_lake(spark, raw_commits=rows).read("stg_commits"),
            "commit_sha",
            "author_name",
        )
    )
    assert (
        author_by_sha.pop("fingerprint")
        == json.loads(max_hash_payload)["commit"]["author"]["name"]
    )
    assert author_by_sha == dict.fromkeys(("stamp", "day", "repository"), "winner")


def test_renamed_repository_reports_all_facts_under_both_names(spark):
    lake = make_lake(
        spark,
        raw_repositories=[
            make_bronze_row(name, "2024-01-01", {"id": 1})
            for name in ("a/old", "a/new")
        ],
        raw_commits=[
            make_bronze_row("a/old", "2024-01-01", commit("c1")),
            make_bronze_row("a/new", "2024-01-01", commit("c2")),
        ],
    )
    overview_df = lake.read("mart_repository_overview")
    assert dict(collect_rows(overview_df, "repo_name", "total_commits")) == {
        "a/old": 2,
        "a/new": 2,
    }
