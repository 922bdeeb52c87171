"""Ingestion audits: completeness and freshness of the landing directory and the bronze layer."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.entities import ENTITIES, bronze_table_name
from forgelake.functions.numbers import total
from forgelake.functions.paths import loaded_name, repo_key
from forgelake.models.records import BronzeTables, parse_bronze_records
from forgelake.operators.joins import lookup
from forgelake.operators.rows import (
    constant_rows,
    drop_null_keys,
    stack,
    union_all,
    zero_fill,
)
from forgelake.scratch import materialize

STALE_AFTER = timedelta(days=45)


def load_audit(file_metadata: DataFrame) -> DataFrame:
    """Count landing files and records per entity. `records` is the number of rows a load should append."""
    entities = constant_rows(
        file_metadata.sparkSession, [(entity,) for entity in ENTITIES], "entity string"
    )
    status = F.col("status")
    return (
        union_all([drop_null_keys(file_metadata, "entity"), entities])
        .groupBy("entity")
        .agg(
            F.count(status).alias("files"),
            F.count_if(status == "malformed").alias("malformed_files"),
            F.count_if(status == "empty").alias("empty_files"),
            total("records").alias("records"),
            F.count_distinct("repo_name").alias("repositories"),
            F.count_distinct("ingestion_date").alias("days"),
        )
    )


def path_key_audit(tracked_repos: DataFrame) -> DataFrame:
    """Check that repository names round-trip through their path keys. Key collisions cause overwritten files."""
    repo_keys = (
        tracked_repos.groupBy("repo_name")
        .agg(F.count("*").alias("entries"))
        .withColumn("repo_key", repo_key("repo_name"))
    )
    key_counts = repo_keys.groupBy("repo_key").agg(F.count("*").alias("names_with_key"))
    decoded_name = loaded_name("repo_key")
    return lookup(repo_keys, key_counts, "repo_key").select(
        "repo_name",
        "entries",
        "repo_key",
        decoded_name.alias("loaded_name"),
        (decoded_name == F.col("repo_name")).alias("round_trips"),
        "names_with_key",
    )


def coverage(
    tracked_repos: DataFrame, bronze: BronzeTables, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Classify bronze data as `fresh`, `stale` or `missing` for each entity of each tracked or loaded repository.

    Age is relative to the latest load across all tables, so the result does not depend on the current date.
    """
    bronze_df = stack(
        {entity: bronze[bronze_table_name(entity)] for entity in ENTITIES}, "entity"
    )
    expected_repos = tracked_repos.select(
        loaded_name(repo_key("repo_name")).alias("repo_name")
    )
    entity_stats = (
        F.struct(
            F.lit(entity).alias("entity"),
            F.bool_or(F.col("entity").isNull()).alias("is_tracked"),
            F.count_if(F.col("entity") == entity).alias("bronze_rows"),
            F.max(F.when(F.col("entity") == entity, F.col("ingested_at"))).alias(
                "last_ingested_at"
            ),
        )
        for entity in ENTITIES
    )
    age_micros = F.unix_micros(
        bronze_df.agg(F.max("ingested_at")).scalar()
    ) - F.unix_micros("last_ingested_at")
    status = (
        F.when(F.col("bronze_rows") == 0, "missing")
        .when(age_micros > stale_after // timedelta(microseconds=1), "stale")
        .otherwise("fresh")
    )
    return (
        union_all([bronze_df, expected_repos])
        .groupBy("repo_name")
        .agg(F.array(*entity_stats).alias("entities"))
        .select("repo_name", F.inline("entities"))
        .withColumn("status", status)
    )


def batch_profile(bronze: BronzeTables) -> DataFrame:
    """Count new and reloaded record keys per table and load batch."""
    batch_columns = ["table_name", "ingested_at"]
    batch_sizes = (
        stack(bronze, "table_name")
        .groupBy(*batch_columns)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_distinct("repo_name").alias("repositories"),
        )
    )
    # After `distinct`, each key's window partition has at most one row per batch, regardless of duplicates.
    first_ingested_at = F.min("ingested_at").over(
        Window.partitionBy("table_name", "record_key")
    )
    key_counts = (
        drop_null_keys(parse_bronze_records(bronze), "record_key")
        .select(*batch_columns, "record_key")
        .distinct()
        .withColumn("is_new", F.col("ingested_at") == first_ingested_at)
        .groupBy(*batch_columns)
        .agg(
            F.count("*").alias("distinct_keys"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if(~F.col("is_new")).alias("reloaded_keys"),
        )
    )
    return zero_fill(
        batch_sizes.join(key_counts, batch_columns, "left"),
        "distinct_keys",
        "new_keys",
        "reloaded_keys",
    )


def find_missing_parents(latest_commits: DataFrame) -> DataFrame:
    """Find parent commits that are referenced but were never loaded, because a fetch reads only one page."""
    commits = materialize(
        latest_commits.select("commit_sha", "parent_shas", "repo_name", "commit_date")
    )
    parent_refs = commits.withColumn(
        "parent_sha", F.explode(F.array_distinct("parent_shas"))
    )
    loaded_shas = commits.select(F.col("commit_sha").alias("parent_sha"))
    missing_parents = lookup(
        drop_null_keys(parent_refs, "parent_sha"),
        loaded_shas,
        "parent_sha",
        how="left_anti",
    )
    return missing_parents.select(
        "commit_sha", "parent_sha", "repo_name", "commit_date"
    )
