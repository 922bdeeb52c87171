"""Scratch storage for intermediate results, kept in a shared directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgelake.session import is_local
from forgelake.sources import folders

# Thread-local Spark property, inherited by jobs submitted through `run_concurrently`.
_SCOPE = "forgelake.scratch"

# Scratch tables are only read after their job succeeds, so tasks can commit directly to the output directory.
_FAST_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forgelake-", ignore_cleanup_errors=True)


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    """Create the directory for unscoped results. It is kept until exit because returned DataFrames may need it."""
    path = f"{parent}/forgelake-{uuid4().hex}"
    folders.create(spark, path)
    folders.remove_at_exit(spark, path)
    return path


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a single-machine session may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder().name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE) or _application_folder(
        spark, shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, invalidating any DataFrames that depend on them."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE)
    with folders.temporary(spark, shared_folder(spark)) as scope_dir:
        sc.setLocalProperty(_SCOPE, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name and drop the database on exit. DataFrames read from its views remain valid."""
    name = f"scratch_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table to avoid recomputation or truncate lineage in a loop.

    Unlike a checkpoint, a table supports column pruning and gives Spark size statistics for join planning.
    """
    return _stored(rows, scratch_folder(rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `steps` as a scratch table and delete its intermediate results."""
    path = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _stored(steps(), path)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_FAST_COMMIT_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
