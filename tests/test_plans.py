"""Tests for the physical plan properties that determine whether a job scales to 1000x the data."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgelake.lake import open_lake
from forgelake.models.catalog import MODELS
from forgelake.models.staging import (
    commit_snapshots,
    pull_request_snapshots,
    repository_snapshots,
)
from forgelake.operators.joins import BROADCAST_ROWS, lookup, salted_lookup
from forgelake.profiling.queries import payload_schema_drift
from forgelake.profiling.tables import bronze_profile
from forgelake.scratch import materialize
from forgelake.session import SETTINGS
from forgelake.steps.loading import payload_explode
from tests.support import configured, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.mark.parametrize(
    "name", ["stg_repositories", "stg_commits", "stg_pull_requests"]
)
def test_staging_parses_once_and_partially_deduplicates_before_single_shuffle(
    spark, golden_export, name
):
    plan = get_physical_plan(open_lake(spark, golden_export).read(name))
    # One of the two calls only decodes double-encoded payloads.
    assert plan.count("parseJson(") == 2
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize(
    "snapshots", [repository_snapshots, commit_snapshots, pull_request_snapshots]
)
def test_field_extraction_codegen_stays_under_jit_method_size_limit(
    spark, golden_export, snapshots, capsys
):
    snapshots(open_lake(spark, golden_export).read("raw_pull_requests")).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_unused_payload_fields_are_pruned(spark, golden_export):
    plan = get_physical_plan(
        open_lake(spark, golden_export).read("mart_repository_overview")
    )
    assert "commit.author.name" in plan
    assert not re.search(r"commit\.message|\.parents|\.title|\.body", plan)


def test_overview_from_bronze_aggregates_commits_and_pull_requests_before_joining(
    spark, golden_export
):
    plan = get_physical_plan(
        open_lake(spark, golden_export).read("mart_repository_overview")
    )
    nodes = re.findall(
        r"Join|Aggregate|Window \[row_number\(\) windowspecdefinition\((?:commit_sha|pr_id)",
        plan,
    )
    assert [
        parent for parent, node in pairwise(nodes) if node.startswith("Window")
    ] == ["Aggregate"] * 2


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    spark, golden_export, name
):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(open_lake(spark, golden_export).read(name))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)


def test_landing_files_are_exploded_without_shuffle(spark, golden_export):
    plan = get_physical_plan(payload_explode(spark, golden_export))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_bronze_profile_scans_payloads_only_with_predicate_pushdown(
    spark, golden_export
):
    plan = get_physical_plan(
        bronze_profile(open_lake(spark, golden_export).read_bronze())
    )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "raw_payload" in line
    ]
    assert scans and all(
        "PushedFilters: [IsNull(raw_payload)]" in scan for scan in scans
    )


def test_schema_drift_avoids_sorting_and_shuffles_only_counts(spark, golden_export):
    plan = get_physical_plan(payload_schema_drift(spark, golden_export))
    assert "Sort" not in plan and "raw_payload" not in plan.rpartition("Exchange")[0]


def test_salted_lookup_distributes_hot_key_without_aqe(spark):
    facts_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with configured(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            joined_df = salted_lookup(
                facts_df, spark.range(60_000).toDF("key"), "key", F.col("id"), "inner"
            )
            partition_sizes = [
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4


def test_salted_lookup_distributes_exact_duplicate_rows(spark):
    facts_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with configured(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        joined_df = salted_lookup(
            facts_df.toDF("key"),
            spark.range(60_000).toDF("key"),
            "key",
            F.col("key"),
            "inner",
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4


@pytest.mark.parametrize("name", ["fct_commits", "fct_pull_requests"])
def test_facts_from_stored_inputs_handle_repository_skew_without_aqe(
    spark, golden_export, name
):
    model = MODELS[name]
    staged_df, repos_df = map(
        materialize, open_lake(spark, golden_export).read_all(*model.inputs)
    )
    row_id = F.col("number")
    hot_repo = repos_df.first()
    replicated_df = staged_df.limit(1).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(12_000)))
    )
    repo_name = F.when(row_id % 3 == 0, hot_repo.repo_name).otherwise(
        row_id.cast("string")
    )
    facts_df = materialize(
        replicated_df.withColumns({model.key: row_id, "repo_name": repo_name}).drop(
            "number"
        )
    )
    with configured(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        assert "hashpartitioning" not in get_physical_plan(
            model.from_stored(facts_df, repos_df)
        )
        with configured(spark, {BROADCAST_ROWS: "0"}):
            joined_rows = (
                model.from_stored(facts_df, repos_df)
                .select("repo_id", F.spark_partition_id())
                .collect()
            )
    assert Counter(repo_id for repo_id, _ in joined_rows) == {
        hot_repo.repo_id: 4_000,
        None: 8_000,
    }
    assert (
        max(Counter(partition_id for _, partition_id in joined_rows).values())
        < 12_000 / 4
    )


@pytest.fixture
def plain_spark(spark):
    """Return a session with Spark's default adaptive query execution (AQE) settings instead of the library's."""
    session = spark.newSession()
    for conf_key in SETTINGS:
        if conf_key.startswith("spark.sql.adaptive."):
            session.conf.unset(conf_key)
    return session


@pytest.mark.parametrize("session", ["spark", "plain_spark"])
def test_lookup_distributes_hot_key_across_partitions(request, session):
    spark = request.getfixturevalue(session)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 512)
    )
    dimension_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    small_cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with configured(spark, NO_BROADCAST_CONF | small_cluster_conf):
        joined = (
            lookup(facts_df, dimension_df, "key")
            .withColumn("task", F.spark_partition_id())
            .toArrow()
            .to_pydict()
        )
    assert len(joined["key"]) == 60_000
    assert (
        len(
            {
                partition_id
                for key, partition_id in zip(joined["key"], joined["task"])
                if key == 0
            }
        )
        >= 4
    )
