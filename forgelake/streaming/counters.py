"""Running counts over the bronze streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.entities import BRONZE_TABLES
from forgelake.functions.times import date_of
from forgelake.lake import Warehouse
from forgelake.models.records import BronzeTables, parse_bronze_records
from forgelake.models.staging import commit_snapshots
from forgelake.operators.payloads import payload
from forgelake.operators.rows import drop_null_keys
from forgelake.scratch import materialize
from forgelake.sources.tables import Table, bucket_count
from forgelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    WriteBatch,
    start_bronze_stream,
)

# A day is flagged when more than this percentage of a table's rows are invalid or missing a key.
ALERT_PERCENT = 3


def load_quality(warehouse: Warehouse) -> Table:
    return warehouse.result("load_quality", "table_name", "load_day")


def daily_commits(warehouse: Warehouse) -> Table:
    return warehouse.result("daily_commits", "repo_name", "commit_day")


def _make_totals_writer(
    table: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> WriteBatch:
    """Return a writer that adds each micro-batch to the stored totals. `aggregate` sums rows by the table's key."""

    def upsert_totals(batch_df: DataFrame, batch_id: str) -> None:
        # Evaluate a replayed batch even if it was already written, or the state store would miss its updates.
        totals_df = materialize(aggregate(batch_df))
        if table.exists():
            buckets = table.buckets_of(totals_df)
            table.rewrite(
                buckets, aggregate(totals_df.unionByName(table.read(buckets))), batch_id
            )
        else:
            table.replace(totals_df, batch_id, buckets=bucket_count(table.spark))

    return upsert_totals


def _flag_invalid_rows(bronze: BronzeTables) -> DataFrame:
    is_valid = payload().is_valid()
    return parse_bronze_records(bronze).select(
        "table_name",
        date_of("ingested_at").alias("load_day"),
        F.lit(1).alias("total_rows"),
        (~is_valid).cast("int").alias("invalid_rows"),
        (is_valid & F.col("record_key").isNull()).cast("int").alias("keyless_rows"),
    )


def _aggregate_by_load_day(rows: DataFrame) -> DataFrame:
    bad_row_count = F.col("invalid_rows") + F.col("keyless_rows")
    return (
        rows.groupBy("table_name", "load_day")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("total_rows", "invalid_rows", "keyless_rows")
            )
        )
        .withColumn("alert", 100 * bad_row_count > ALERT_PERCENT * F.col("total_rows"))
    )


def follow_load_quality(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Count invalid and null-key payloads per table and load date, flagging days above the alert threshold."""
    write_batch = _make_totals_writer(load_quality(warehouse), _aggregate_by_load_day)
    return start_bronze_stream(
        warehouse, BRONZE_TABLES, "load_quality", _flag_invalid_rows, write_batch, pace
    )


def _deduplicate_commits(bronze: BronzeTables) -> DataFrame:
    """Deduplicate by repository, day and SHA. `commits` is 1, or 0 if an earlier micro-batch had the same key."""
    commits_df = drop_null_keys(
        commit_snapshots(bronze["raw_commits"]), "commit_sha", "commit_date"
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which is checkpointed and reused on replay.
    return (
        commits_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("repo_name", date_of("commit_date").alias("commit_day"), "commit_sha")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).cast("long").alias("commits"),
            F.min("commit_date").alias("first_commit_at"),
            F.max("commit_date").alias("last_commit_at"),
        )
    )


def _aggregate_by_commit_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("repo_name", "commit_day").agg(
        F.sum("commits").alias("commits"),
        F.min("first_commit_at").alias("first_commit_at"),
        F.max("last_commit_at").alias("last_commit_at"),
    )


def follow_daily_commits(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Count distinct commits per repository and day, without double-counting re-ingested commits.

    The state store holds one small entry per repository, day and SHA, which avoids skew, and duplicates are
    pre-aggregated before the shuffle. Only new entries increment the stored counts.
    """
    write_batch = _make_totals_writer(
        daily_commits(warehouse), _aggregate_by_commit_day
    )
    return start_bronze_stream(
        warehouse,
        ["raw_commits"],
        "daily_commits",
        _deduplicate_commits,
        write_batch,
        pace,
    )
