"""Staging audits: rejected rows, row count reconciliation, and ambiguous or stale deduplication results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.models import staging
from forgelake.models.marts import resolved_at, with_repo_id
from forgelake.models.records import BronzeTables, parse_bronze_records
from forgelake.operators.joins import lookup
from forgelake.operators.payloads import payload
from forgelake.operators.rows import drop_null_keys, latest_per_key, zero_fill
from forgelake.scratch import materialize


def find_rejected_rows(bronze: BronzeTables) -> DataFrame:
    """Return bronze rows without a valid key, with their raw payload and the first matching rejection reason."""
    record = payload()
    key = F.when(
        F.col("table_name") == "raw_commits", record["sha"].content()
    ).otherwise(record["id"].content())
    reason = (
        F.when(~record.is_valid(), "invalid_json")
        .when(~record.is_object(), "not_object")
        .when(key.isNull(), "missing_key")
        .otherwise("bad_key")
    )
    rejected = parse_bronze_records(bronze).filter(F.col("record_key").isNull())
    return rejected.select(
        "table_name", "repo_name", "ingested_at", reason.alias("reason"), "raw_payload"
    )


def reconcile_row_counts(
    fact_bronze: BronzeTables, repositories: DataFrame
) -> DataFrame:
    """Break down each repository's bronze row count into null-key, superseded and staged rows.

    Staged rows whose repository is missing from `repositories` are orphans, which the overview excludes.
    """
    group_keys = ["table_name", "repo_name"]
    records = materialize(
        parse_bronze_records(fact_bronze).select(
            *group_keys, "record_key", "ingested_at", "ingestion_date"
        )
    )
    bronze_counts = records.groupBy(*group_keys).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(F.col("record_key").isNull()).alias("keyless_rows"),
    )
    # The payload hash only breaks ties within a repository, so it does not affect these counts.
    recency_columns = [
        column for column in staging.RECENCY_COLUMNS if column != "payload_md5"
    ]
    deduplicated = latest_per_key(
        drop_null_keys(records, "record_key"),
        ["table_name", "record_key"],
        recency_columns,
    )
    staged_counts = deduplicated.groupBy(*group_keys).agg(
        F.count("*").alias("staged_rows")
    )
    counts = with_repo_id(
        zero_fill(bronze_counts.join(staged_counts, group_keys, "left"), "staged_rows"),
        repositories,
    )
    return counts.select(
        *group_keys,
        "bronze_rows",
        "keyless_rows",
        (F.col("bronze_rows") - F.col("keyless_rows") - F.col("staged_rows")).alias(
            "superseded_rows"
        ),
        "staged_rows",
        F.when(F.col("repo_id").isNull(), F.col("staged_rows"))
        .otherwise(0)
        .alias("orphan_rows"),
    )


def find_tie_conflicts(snapshots: DataFrame, key: str) -> DataFrame:
    """Find keys whose latest batch has conflicting snapshots that tie on the ingestion timestamp.

    `snapshots` contains every bronze row in its staging model's schema, before deduplication.
    """
    batch_counts = (
        drop_null_keys(snapshots, key)
        .groupBy(*snapshots.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            F.col(key).cast("string").alias("record_key"),
            F.col("staged_at").alias("ingested_at"),
        )
        .agg(F.sum("copies").alias("tied_rows"), F.count("*").alias("versions"))
    )
    return latest_per_key(batch_counts, ["record_key"], ["ingested_at"]).filter(
        F.col("versions") > 1
    )


def find_stale_pull_requests(snapshots: DataFrame) -> DataFrame:
    """Find pull requests staged from an outdated snapshot because of a late-arriving file."""
    history = materialize(
        drop_null_keys(snapshots, "pr_id").select(
            "pr_id", "state", "updated_at", *staging.RECENCY_COLUMNS
        )
    )
    staged = staging.newest(history, "pr_id").select(
        "pr_id", "repo_name", "state", F.col("updated_at").alias("staged_updated_at")
    )
    return (
        lookup(
            history.select("pr_id", "updated_at").distinct(),
            staged,
            "pr_id",
            how="inner",
        )
        .filter(F.col("updated_at") > F.col("staged_updated_at"))
        .groupBy(*staged.columns)
        .agg(
            F.max("updated_at").alias("latest_updated_at"),
            F.count("*").alias("fresher_versions"),
        )
    )


def find_lifecycle_violations(pull_requests: DataFrame) -> DataFrame:
    """Check state and timestamp consistency, returning one row per pull request and violated rule."""
    state = F.col("state")
    is_merged = F.col("is_merged")
    is_closed = F.col("closed_at").isNotNull()
    rules = {
        "no_created_at": F.col("created_at").isNull(),
        "resolved_before_created": resolved_at() < F.col("created_at"),
        "merged_without_time": is_merged & F.col("merged_at").isNull(),
        "closed_without_time": (state == "closed") & ~is_closed,
        "open_but_resolved": (state == "open") & (is_merged | is_closed),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return drop_null_keys(
        pull_requests.select("pr_id", violated_rule.alias("rule"), "repo_name"), "rule"
    )
