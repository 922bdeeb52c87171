"""Tests for build, refresh, serving and the end-to-end pipeline, including injected failures."""

import json
import random
import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from forgelake.lake import Warehouse, open_lake
from forgelake.models.catalog import MODELS
from forgelake.models.queries import dim_repositories
from forgelake.operators.joins import BROADCAST_ROWS
from forgelake.plans import queries
from forgelake.plans.build import build
from forgelake.plans.maintenance import compact_bronze, deduplicate_payloads
from forgelake.plans.refresh import refresh
from forgelake.plans.rollback import list_replaced_batches, roll_back_loads
from forgelake.plans.serve import serve_bronze, serve_models
from forgelake.session import SHUFFLE_PARTITIONS, SPLIT_BYTES
from forgelake.sources.tables import Table
from forgelake.steps import loading
from tests import odd_rows
from tests.definitions import definition
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_bronze_dfs,
    commit,
    get_physical_plan,
    pull_request,
    make_bronze_row,
    run_sql,
    stop_when_publishing,
    utc,
    drop_audit_timestamps,
    write_export,
)

STAGING_MODELS = ("stg_repositories", "stg_commits", "stg_pull_requests")


def assert_models_match(read_model, export: str, model_names=tuple(MODELS)) -> None:
    for name in model_names:
        assert_same_rows(
            drop_audit_timestamps(read_model(name)),
            run_sql(export, definition(name))[1],
        )


def count_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: len(warehouse.tables[name].versions()) for name in MODELS}


@pytest.mark.parametrize(
    ("settings", "is_shuffled"),
    [({}, False), ({BROADCAST_ROWS: "0"}, True), ({SHUFFLE_PARTITIONS: "17"}, True)],
)
def test_facts_are_shuffled_only_when_silver_bucketing_is_not_preserved(
    spark, tmp_path, settings, is_shuffled
):
    session = spark.newSession()
    fact_models = ("fct_commits", "fct_pull_requests")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    tables = {
        "raw_repositories": [make_bronze_row("o/r0", "2024-01-01", {"id": 1})],
        "raw_commits": [
            make_bronze_row(f"o/r{i % 9}", "2024-01-01", commit(f"c{i}"))
            for i in range(200)
        ],
        "raw_pull_requests": [
            make_bronze_row(f"o/r{i % 9}", "2024-01-01", pull_request(i))
            for i in range(200)
        ],
    }
    build(
        warehouse, STAGING_MODELS, bronze=make_bronze_dfs(session, tables)
    ).raise_on_failure()
    for key, value in settings.items():
        session.conf.set(key, value)
    with mock.patch.object(
        Table, "_publish", autospec=True, side_effect=Table._publish
    ) as mock_publish:
        build(warehouse, fact_models).raise_on_failure()

    assert [
        "hashpartitioning" in get_physical_plan(call.args[1])
        for call in mock_publish.call_args_list
    ] == [is_shuffled] * 2
    assert_models_match(
        warehouse.read, write_export(tmp_path / "export", tables), fact_models
    )
    for table in map(warehouse.tables.get, fact_models):
        assert len(table.read().inputFiles()) == table.manifest().buckets
        assert table.buckets_of(table.read({3})) == {3}


@pytest.mark.parametrize(
    ("name", "field"),
    [("stg_commits", ".commit.message"), ("stg_pull_requests", ".title")],
)
def test_build_extracts_fields_only_from_latest_snapshots(
    spark, warehouse, name, field
):
    model = MODELS[name]
    bronze_dfs = make_bronze_dfs(spark, odd_rows.TABLES)
    with mock.patch.object(
        Warehouse, "publish", autospec=True, side_effect=Warehouse.publish
    ) as mock_publish:
        build(warehouse, [name], bronze=bronze_dfs).raise_on_failure()

    after_shuffle, before_shuffle = get_physical_plan(
        mock_publish.call_args.args[2]
    ).split("Exchange")
    assert field in after_shuffle and field not in before_shuffle
    assert (
        re.search("WindowGroupLimit .* Partial", before_shuffle)
        and "parseJson(" not in after_shuffle
    )
    assert_same_rows(warehouse.detail(name), model.compute(bronze_dfs[model.inputs[0]]))


@pytest.mark.parametrize(("own", "used"), [(None, "64m"), ("1g", "1g")])
def test_build_defaults_to_small_splits_and_restores_session_config(
    spark, tmp_path, own, used
):
    session = spark.newSession()
    observed_split_sizes = []
    if own:
        session.conf.set(SPLIT_BYTES, own)
    with mock.patch.object(
        Warehouse,
        "publish",
        lambda *_: observed_split_sizes.append(session.conf.get(SPLIT_BYTES)),
    ):
        build(
            Warehouse(session, str(tmp_path)),
            ["stg_commits"],
            bronze=make_bronze_dfs(session, {}),
        ).raise_on_failure()
    assert (observed_split_sizes, session.conf.get(SPLIT_BYTES, None)) == ([used], own)


def test_build_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="dim_typo"):
        build(warehouse, ["dim_typo"])


def test_refresh_matches_full_build_after_failed_late_and_replayed_batches(
    spark, warehouse, odd_export
):
    def make_batch(*timestamps):
        ingestion_times = set(map(utc, timestamps))
        tables = {
            name: rows
            for name, rows in odd_rows.TABLES.items()
            if name.startswith("raw_")
        }
        return make_bronze_dfs(
            spark,
            {
                name: [row for row in rows if row[1] in ingestion_times]
                for name, rows in tables.items()
            },
        )

    build(warehouse, bronze=make_batch(odd_rows.EARLY)).raise_on_failure()
    latest_batch = make_batch(odd_rows.CUT, odd_rows.LATE)
    for table, fail_after_publish in (("stg_commits", True), ("fct_commits", False)):
        with stop_when_publishing(table, fail_after_publish), pytest.raises(
            SimulatedJobFailure
        ):
            refresh(warehouse, latest_batch, "newest")
    late_arriving_batch = make_batch(odd_rows.MIDDLE, "2024-08-01", odd_rows.LATE)
    refresh(warehouse, late_arriving_batch, "late-and-repeated")
    assert_models_match(warehouse.read, odd_export)
    refresh(warehouse, latest_batch, "newest")
    refresh(warehouse, late_arriving_batch, "late-and-repeated")
    assert_models_match(warehouse.read, odd_export)

    version_counts = count_table_versions(warehouse)
    refresh(warehouse, latest_batch, "newest")
    assert count_table_versions(warehouse) == version_counts


def test_refresh_matches_full_build_when_records_change_repo_or_author(
    spark, warehouse, tmp_path, monkeypatch
):
    rng, tables = random.Random(3), {}
    repo_names = [f"o/r{i}" for i in range(6)]
    authors = ["ann", "bob", "cy", "Unknown", "Unknown Author", None]

    def random_author():
        return rng.choice(authors)

    def random_date():
        return rng.choice(
            [None, *(f"2024-01-{day_of_month}" for day_of_month in range(10, 30))]
        )

    def generate_batch(ingested_at: str, count: int):
        payloads_by_table = {
            "raw_repositories": [
                {"id": rng.choice([1, 2, 3, None])} for _ in range(count // 6)
            ],
            "raw_commits": [
                commit(
                    f"c{rng.randrange(30)}",
                    random_author(),
                    random_date(),
                    email=random_date(),
                )
                for _ in range(count)
            ],
            "raw_pull_requests": [
                pull_request(
                    rng.randrange(30),
                    rng.choice(["open", "closed"]),
                    random_author(),
                    random_date(),
                    merged_at=random_date(),
                )
                for _ in range(count)
            ],
        }
        batch = {
            table: [
                make_bronze_row(rng.choice(repo_names), ingested_at, payload)
                for payload in payloads
            ]
            for table, payloads in payloads_by_table.items()
        }
        tables.update(
            {table: tables.get(table, []) + rows for table, rows in batch.items()}
        )
        return make_bronze_dfs(spark, batch)

    build(warehouse, bronze=generate_batch("2024-02-01", 40)).raise_on_failure()
    monkeypatch.delattr(Warehouse, "publish")
    for ingested_at, count in (("2024-02-03", 20), ("2024-02-02", 5)):
        refresh(warehouse, generate_batch(ingested_at, count), ingested_at)
        assert_models_match(
            warehouse.read, write_export(tmp_path / ingested_at, tables)
        )


def test_merging_one_commit_reads_one_bucket_of_each_large_table(
    spark, warehouse, data_root, monkeypatch
):
    build(
        warehouse, bronze=open_lake(spark, data_root / "sf0.01").read_bronze()
    ).raise_on_failure()
    top_repo = (
        warehouse.read("mart_repository_overview").orderBy("total_commits").tail(1)[0]
    )
    original_read, scanned_buckets = Table.read, {}

    def read_and_track_buckets(table, *args):
        df = original_read(table, *args)
        scanned_buckets.setdefault(Path(table.path).name, set()).update(
            Path(file_path).parent.name for file_path in df.inputFiles()
        )
        return df

    with monkeypatch.context() as patched:
        patched.setattr(Table, "read", read_and_track_buckets)
        commit_row = make_bronze_row(
            top_repo.repo_name, "2025-01-01", commit("new", "Newcomer", "2025-01-01")
        )
        refresh(warehouse, make_bronze_dfs(spark, {"raw_commits": [commit_row]}), "one")
    bucket_counts = {
        name: len(buckets)
        for name, buckets in scanned_buckets.items()
        if buckets and name != "dim_repositories"
    }
    repo_name_count = (
        warehouse.read("dim_repositories")
        .filter(f"repo_id = {top_repo.repo_id}")
        .count()
    )
    assert (
        max(bucket_counts.pop("tallies"), bucket_counts.pop("mart_repository_overview"))
        <= repo_name_count
    )
    assert bucket_counts == dict.fromkeys(
        ("stg_repositories", "stg_commits", "fct_commits", "dim_authors"), 1
    )
    updated_repo = (
        warehouse.read("mart_repository_overview")
        .filter(f"repo_name = '{top_repo.repo_name}'")
        .first()
    )
    assert (
        updated_repo.total_commits - top_repo.total_commits
        == updated_repo.distinct_committers - top_repo.distinct_committers
        == 1
    )


def test_overwritten_model_table_matches_view(
    spark, warehouse, odd_export, golden_export
):
    for export in (odd_export, golden_export):
        dim_repositories(spark, export, warehouse.root)
    view_df = loading.materialize(
        spark, golden_export, "dim_repositories", stored=False
    )
    assert_same_rows(warehouse.read("dim_repositories"), view_df)


def test_compaction_removes_duplicates_and_preserves_staged_rows(
    spark, warehouse, odd_export
):
    original_dfs = open_lake(spark, odd_export).read_bronze()
    compact_bronze(original_dfs, warehouse)
    commits_df = warehouse.read("raw_commits")
    assert (
        deduplicate_payloads(commits_df).count()
        == commits_df.count()
        < original_dfs["raw_commits"].count()
    )
    build(warehouse, STAGING_MODELS).raise_on_failure()
    assert_models_match(warehouse.read, odd_export, STAGING_MODELS)
