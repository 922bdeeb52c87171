"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forgelake.lake import Warehouse
from forgelake.models.records import BronzeTables
from forgelake.scratch import scratch_scope
from forgelake.session import SHUFFLE_PARTITIONS, shuffle_partitions

WriteBatch = Callable[[DataFrame, str], object]

# Late rows are never dropped, so streaming state grows with the data and needs a disk-backed store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# By default, Spark launches one task per file, up to 10,000, just to look up a micro-batch's file sizes.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_START_LOCK = Lock()


class TriggerConfig(NamedTuple):
    """Trigger settings. With an `interval` such as `"5 minutes"` a stream keeps running; otherwise it stops once caught up.

    `max_bytes` limits how much one micro-batch reads from each source. Remaining data is deferred to the next batch.
    """

    interval: str | None = None
    max_bytes: int | None = None


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query can copy them."""
    with _START_LOCK:
        parallelism_conf = {
            _LISTING_TASKS: spark.sparkContext.defaultParallelism,
            SHUFFLE_PARTITIONS: shuffle_partitions(spark),
        }
        defaults = {
            key: value
            for key, value in (_ROCKSDB_STATE_SETTINGS | parallelism_conf).items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in defaults.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in defaults:
                spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: WriteBatch,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a batch ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # A new checkpoint resets the batch numbers but also gets a new query ID, so the pair stays unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, f"{query_id}-{batch_number}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(warehouse.spark):
        return writer.start(checkpointLocation=f"{warehouse.root}/progress/{name}")


def start_bronze_stream(
    warehouse: Warehouse,
    tables: Collection[str],
    name: str,
    transform: Callable[[BronzeTables], DataFrame],
    write_batch: WriteBatch,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Stream bronze `tables` through `transform` into `write_batch`.

    Spark does not run a micro-batch without data, so if all the tables are empty, `write_batch` is first called with
    an empty DataFrame. Readers then see an empty table instead of a missing one.
    """
    bronze = warehouse.bronze
    bronze.ensure_tables()
    if all(map(bronze.is_empty, tables)):
        write_batch(transform(warehouse.read_bronze(tables)), "empty")
    stream_df = transform(
        {table: bronze.read_stream(table, trigger.max_bytes) for table in tables}
    )
    return start(stream_df, warehouse, name, write_batch, trigger)
