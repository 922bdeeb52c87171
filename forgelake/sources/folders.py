"""Directory operations on Hadoop-compatible file systems.

Output is written to a hidden staging directory and then renamed, so the file system must support atomic renames.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Compression for published tables. Records are largely hex strings, which Spark's default codec cannot compress.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

# Tasks read whole row groups, so the row group size limits scan parallelism.
_BATCH_OPTIONS = {**COMPRESSION, "parquet.block.size": 16 << 20}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checked_name(name: str) -> str:
    """Validate that `name` is safe to use in a directory name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'.")
    return name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden, or an empty list if `path` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        name for name in names if "=" in name or not name.startswith(("_", "."))
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the caller."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by the caller for deletion when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def stream_options(max_bytes_per_batch: int | None = None) -> dict[str, object]:
    """Return options to stream all files recursively. By default Spark skips files a week older than the newest."""
    rate_limit = (
        {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
    )
    return {"recursiveFileLookup": True, "maxFileAge": "36500d", **rate_limit}


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary directory under `parent` and delete it recursively on exit."""
    path = f"{parent}/_pending-{uuid4().hex}"
    create(spark, path)
    try:
        yield path
    finally:
        remove(spark, path)


def move_into_place(spark: SparkSession, written: str, parent: str, name: str) -> None:
    """Atomically rename the staged directory `written` to `parent/name`, which must not exist."""
    file_system, source = _resolve_hadoop_path(spark, written)
    _, target = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if file_system.exists(target):
        raise FileExistsError(f"Another job has published {parent}/{name}.")
    if not file_system.rename(source, target):
        raise OSError(f"Could not publish {parent}/{name}.")


def publish(
    rows: DataFrame, parent: str, name: str, unless_empty: bool = False
) -> bool:
    """Atomically write `rows` to the new Parquet directory `parent/name` and return whether it was created."""
    spark = rows.sparkSession
    with temporary(spark, parent) as staging_dir:
        path = f"{staging_dir}/rows"
        rows.write.options(**_BATCH_OPTIONS).parquet(path)
        if unless_empty and spark.read.schema(rows.schema).parquet(path).isEmpty():
            return False
        move_into_place(spark, path, parent, name)
        return True


@contextmanager
def split(rows: DataFrame, column: str, parent: str) -> Iterator[dict[str, str]]:
    """Stage `rows` in one pass, partitioned by `column`, and yield a mapping of partition value to directory.

    `column` must hold a few path-safe values. Directories not moved into place within the block are deleted on exit.
    """
    with temporary(rows.sparkSession, parent) as staging_dir:
        path = f"{staging_dir}/rows"
        rows.write.options(**_BATCH_OPTIONS).partitionBy(column).parquet(path)
        yield {
            name.removeprefix(f"{column}="): f"{path}/{name}"
            for name in list_children(rows.sparkSession, path)
        }
