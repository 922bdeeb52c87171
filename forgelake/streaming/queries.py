"""Queries that run each streaming job by replaying a data directory into a scratch warehouse.

All rows are split randomly into a few batches. After each batch is appended, the stream restarts from its checkpoint.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.entities import BRONZE_TABLES
from forgelake.lake import Warehouse, open_lake
from forgelake.models.marts import resolution_hours
from forgelake.operators.rows import stack
from forgelake.scratch import scratch_folder
from forgelake.streaming import counters
from forgelake.streaming.ingest import start_landing_stream
from forgelake.streaming.models import follow_models

REPLAY_BATCHES = 3


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str],
    start_query: Callable[[Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze.ensure_tables()
    bronze_df = stack(open_lake(spark, data_dir).read_bronze(tables), "table_name")
    partition_key = F.concat_ws(
        "-", "table_name", F.floor(F.rand(seed=0) * REPLAY_BATCHES)
    )
    with warehouse.bronze.prepare(
        bronze_df.withColumn("part", partition_key), "part"
    ) as partitions:
        for batch_index in range(REPLAY_BATCHES):
            for table in tables:
                if partition := partitions.get(f"{table}-{batch_index}"):
                    warehouse.bronze.commit(table, partition, f"delivery-{batch_index}")
            start_query(warehouse).awaitTermination()
    return warehouse


def stream_pull_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current state and resolution time of each pull request from the bronze stream."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["raw_pull_requests"],
        partial(follow_models, models=["stg_pull_requests"]),
    )
    return warehouse.read("stg_pull_requests").select(
        "pr_id",
        "repo_name",
        "state",
        "author_username",
        "is_merged",
        "created_at",
        "closed_at",
        "merged_at",
        resolution_hours().alias("resolution_time_hours"),
        "staged_at",
    )


def stream_repository_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repository overview from the three bronze streams."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        BRONZE_TABLES,
        partial(follow_models, models=["mart_repository_overview"]),
    )
    return warehouse.read("mart_repository_overview").drop("mart_generated_at")


def stream_commit_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct commits per repository and day from the bronze stream."""
    return counters.daily_commits(
        _replay_stream(spark, data_dir, ["raw_commits"], counters.follow_daily_commits)
    ).read()


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and null-key payloads per table and load date from the three bronze streams."""
    return counters.load_quality(
        _replay_stream(spark, data_dir, BRONZE_TABLES, counters.follow_load_quality)
    ).read()
