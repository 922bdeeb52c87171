"""Incremental ingestion that loads each landing file version once, on arrival, instead of rereading all history.

Spark's file source would list the whole folder in one process, track every file name, and still miss files that are
empty, overwritten or prefixed with `_`. Instead, Spark tasks list the folder, and entries with a new path, size or
modification time are appended to an arrivals table. The stream consumes that table, and tasks read the listed files.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.paths import is_document
from forgelake.lake import Warehouse
from forgelake.plans.ingest import batch_id_of, load_files
from forgelake.scratch import materialize, scratch_scope
from forgelake.sources import folders
from forgelake.sources.landing import LandingFolder
from forgelake.sources.task_files import LISTING_SCHEMA
from forgelake.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def start_landing_stream(
    landing: LandingFolder, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append records from new and overwritten files to bronze, timestamped per micro-batch; quarantine malformed files.

    If a file is overwritten before it is read, only the newer version is loaded, as in a batch load.
    """

    def ingest_available_files(tick_df: DataFrame, batch_id: str) -> None:
        start_landing_stream(
            landing, warehouse, pace._replace(interval=None)
        ).awaitTermination()

    def load_batch(arrivals_df: DataFrame, batch_id: str) -> None:
        load_files(
            landing.read(arrivals_df, as_listed=True),
            warehouse,
            datetime.now(timezone.utc),
            batch_id,
        )

    reader = warehouse.spark.readStream
    arrivals_path = f"{warehouse.root}/arrivals"
    if pace.interval:
        rate_df = reader.load(format="rate-micro-batch", rowsPerBatch=1)
        return start(rate_df, warehouse, "landing_clock", ingest_available_files, pace)
    warehouse.bronze.ensure_tables()
    _append_new_documents(landing, arrivals_path, pace.max_bytes)
    options = folders.stream_options() | (
        {"maxFilesPerTrigger": 1} if pace.max_bytes else {}
    )
    return start(
        reader.load(arrivals_path, "parquet", LISTING_SCHEMA, **options),
        warehouse,
        "landing",
        load_batch,
        pace,
    )


def _append_new_documents(
    landing: LandingFolder, arrivals_path: str, max_bytes: int | None
) -> None:
    """Append new documents to the arrivals table. Each output file lists about `max_bytes` of input, if set."""
    spark = landing.spark
    folders.create(spark, arrivals_path)
    arrivals_df = spark.read.load(
        arrivals_path, "parquet", LISTING_SCHEMA, recursiveFileLookup=True
    )
    new_files_df = (
        landing.list()
        .filter(is_document(F.col("file_path")))
        .join(arrivals_df, arrivals_df.columns, "left_anti")
    )
    with scratch_scope(spark):
        if max_bytes:
            new_files_df = materialize(new_files_df)
            file_count, total_bytes = new_files_df.agg(
                F.count("*"), F.sum("size_bytes")
            ).first()
            new_files_df = new_files_df.repartition(
                min(file_count, (total_bytes or 0) // max_bytes) + 1
            )
        else:
            new_files_df = new_files_df.hint("rebalance")
        folders.publish(
            new_files_df,
            arrivals_path,
            batch_id_of(datetime.now(timezone.utc)),
            unless_empty=True,
        )
