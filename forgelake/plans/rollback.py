"""Roll back bad loads from bronze and rebuild the models as if those loads had never run.

Each affected batch is split into a retained and a quarantined partition, and the retained partition replaces the
batch. Each step is a rename, so an interrupted job can be resumed and no data is deleted.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.entities import BRONZE_TABLES
from forgelake.functions.times import utc_midnight
from forgelake.lake import Warehouse
from forgelake.plans.build import build
from forgelake.session import run_concurrently
from forgelake.sources import folders
from forgelake.sources.bronze import BRONZE_SCHEMA

_KEPT = "withdrawn=false"
_WITHDRAWN = "withdrawn=true"
_ORIGINAL = "original"


def roll_back_loads(warehouse: Warehouse, load_dates: Collection[date]) -> None:
    """Quarantine all bronze rows ingested on `load_dates` (UTC) and rebuild the models from the remaining rows.

    A rolled-back batch still counts as loaded, so reloading it with the same timestamp is a no-op.
    """
    ingested_at = F.col("ingested_at")
    date_filters = (
        (ingested_at >= utc_midnight(day))
        & (ingested_at < utc_midnight(day + timedelta(1)))
        for day in load_dates
    )
    run_concurrently(
        warehouse.spark,
        partial(_roll_back_table, warehouse, reduce(or_, date_filters, F.lit(False))),
        BRONZE_TABLES,
    )
    build(warehouse).raise_on_failure()


def read_quarantined_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Return all rows ever quarantined from a bronze table, unmodified."""
    paths = (
        f"{rollback_dir}/{_WITHDRAWN}"
        for rollback_dir in _list_completed_rollbacks(warehouse, table)
    )
    return warehouse.spark.read.schema(BRONZE_SCHEMA).parquet(*paths)


def list_replaced_batches(warehouse: Warehouse) -> list[str]:
    """List the directories of the original, pre-rollback batches, which retention may delete."""
    original_dirs = (
        f"{path}/{_ORIGINAL}"
        for table in BRONZE_TABLES
        for path in _list_completed_rollbacks(warehouse, table)
    )
    return [path for path in original_dirs if folders.exists(warehouse.spark, path)]


def _rollback_path(warehouse: Warehouse, state: str, table: str) -> str:
    return f"{warehouse.root}/withdrawals/{state}/{table}"


def _list_completed_rollbacks(warehouse: Warehouse, table: str) -> list[str]:
    finished_dir = _rollback_path(warehouse, "finished", table)
    return [
        f"{finished_dir}/{name}"
        for name in folders.list_children(warehouse.spark, finished_dir)
    ]


def _roll_back_table(warehouse: Warehouse, is_withdrawn: Column, table: str) -> None:
    spark = warehouse.spark
    bronze = warehouse.bronze
    running_dir = _rollback_path(warehouse, "running", table)
    for batch_id in folders.list_children(spark, running_dir):
        _swap_batch(warehouse, table, batch_id)
    for batch_id in bronze.batches_with(table, is_withdrawn):
        with folders.temporary(spark, running_dir) as temp_dir:
            flagged_df = bronze.read(table, batch_id).withColumn(
                "withdrawn", is_withdrawn
            )
            flagged_df.write.partitionBy("withdrawn").mode("append").parquet(temp_dir)
            folders.create(spark, f"{temp_dir}/{_KEPT}")
            folders.move_into_place(spark, temp_dir, running_dir, batch_id)
        _swap_batch(warehouse, table, batch_id)


def _swap_batch(warehouse: Warehouse, table: str, batch_id: str) -> None:
    """Replace a split batch with its retained partition, resuming after the last completed step."""
    spark, bronze = warehouse.spark, warehouse.bronze
    split_dir = f"{_rollback_path(warehouse, 'running', table)}/{batch_id}"
    finished_dir = _rollback_path(warehouse, "finished", table)
    if not folders.exists(spark, f"{split_dir}/{_ORIGINAL}"):
        folders.move_into_place(
            spark, bronze.batch_path(table, batch_id), split_dir, _ORIGINAL
        )
    if folders.exists(spark, f"{split_dir}/{_KEPT}"):
        bronze.commit(table, f"{split_dir}/{_KEPT}", batch_id)
    folders.create(spark, finished_dir)
    folders.move_into_place(spark, split_dir, finished_dir, f"{batch_id}-{uuid4().hex}")
