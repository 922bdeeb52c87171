"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Performance tuning only; none of these settings affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and the rows of a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Payloads compress 10x and are expensive to parse, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load writes only a few output partitions, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The JVM does not JIT-compile larger methods, and Spark's codegen fallback is faster than interpreting them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run has hundreds of small plans. Cache their generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("forgelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless a limit is already configured. This does not affect results.

    Each batch has several off-heap copies, so Spark's 64 MB default uses about 200 MB more per core.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 << 20)


def use_few_listing_tasks(spark: SparkSession) -> None:
    """Limit partition discovery to about one task per core unless a limit is already configured.

    By default, opening a table launches one task per directory, which costs far more than the listing itself.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, max(spark.sparkContext.defaultParallelism, 8))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input splits to 64 MB unless a limit is already configured.

    This helps avoid spills when a task sorts parsed payloads, which are several times their size on disk.
    """
    if spark.conf.get(SPLIT_BYTES, None) is not None:
        yield
        return
    spark.conf.set(SPLIT_BYTES, "64m")
    try:
        yield
    finally:
        spark.conf.unset(SPLIT_BYTES)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently so that they share cluster resources."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
