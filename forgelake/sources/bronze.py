"""Bronze layer: one append-only Parquet table of raw records per entity."""

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from forgelake.entities import BRONZE_TABLES
from forgelake.sources import folders

BRONZE_SCHEMA = StructType(
    [
        StructField("repo_name", StringType(), nullable=False),
        StructField("ingested_at", TimestampType(), nullable=False),
        StructField("raw_payload", StringType(), nullable=False),
        StructField("ingestion_date", DateType(), nullable=True),
    ]
)


def with_ingestion_metadata(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add the `ingested_at` timestamp shared by all rows in a load."""
    return df.withColumn("ingested_at", F.lit(ingested_at))


def _enforce_field(field: StructField) -> Column:
    """Cast a column to the type of `field` and fail on nulls if required, since Parquet does not enforce NOT NULL."""
    value = F.col(field.name).cast(field.dataType)
    if not field.nullable:
        value = F.coalesce(value, F.raise_error(f"Bronze requires {field.name}."))
    return value.alias(field.name)


def _conform_to_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(*map(_enforce_field, BRONZE_SCHEMA), *extra_cols)


def _batch_folder(batch_id: str) -> str:
    return f"batch_id={folders.checked_name(batch_id)}"


class Bronze:
    """A namespace of bronze tables, stored as `root/TABLE/batch_id=ID` directories with `BRONZE_SCHEMA`.

    Batch directories are committed atomically, so a directory's existence also marks its batch as loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.path(table)}/{_batch_folder(batch_id)}"

    def ensure_tables(self) -> None:
        """Create the namespace and its three tables if they do not exist."""
        for table in BRONZE_TABLES:
            folders.create(self.spark, self.path(table))

    def tables(self) -> list[str]:
        return folders.list_children(self.spark, self.root)

    def is_empty(self, table: str) -> bool:
        return not folders.list_children(self.spark, self.path(table))

    def has_batch(self, table: str, batch_id: str) -> bool:
        return folders.exists(self.spark, self.batch_path(table, batch_id))

    def batches_with(self, table: str, condition: Column) -> list[str]:
        """Return the sorted IDs of batches with at least one row matching `condition`."""
        batch_id = F.regexp_extract(
            "_metadata.file_path", r"/batch_id=([^/]+)/[^/]+$", 1
        )
        return sorted(
            value
            for (value,) in self.read(table)
            .filter(condition)
            .select(batch_id)
            .distinct()
            .collect()
        )

    def append(self, table: str, df: DataFrame, batch_id: str) -> bool:
        """Append `df` without deduplicating. Skip the write if `df` is empty or the batch already exists.

        Returns whether anything was written. A null in a required column fails the whole batch.
        """
        if self.has_batch(table, batch_id):
            return False
        return folders.publish(
            _conform_to_schema(df),
            self.path(table),
            _batch_folder(batch_id),
            unless_empty=True,
        )

    def prepare(
        self, df: DataFrame, partition_col: str
    ) -> AbstractContextManager[dict[str, str]]:
        """Stage several appends in one pass, writing one directory per `partition_col` value for `commit`."""
        return folders.split(
            _conform_to_schema(df, partition_col), partition_col, self.root
        )

    def commit(self, table: str, staged_path: str, batch_id: str) -> None:
        """Commit a staged directory as a new batch."""
        folders.move_into_place(
            self.spark, staged_path, self.path(table), _batch_folder(batch_id)
        )

    def read(self, table: str, batch_id: str | None = None) -> DataFrame:
        """Read a whole table, or a single batch without scanning the others."""
        reader = self.spark.read.schema(BRONZE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if batch_id is None:
            return reader.parquet(self.path(table))
        paths = (
            [self.batch_path(table, batch_id)]
            if self.has_batch(table, batch_id)
            else []
        )
        return reader.parquet(*paths)

    def read_stream(
        self, table: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a stream that picks up each appended batch."""
        options = folders.stream_options(max_bytes_per_batch)
        return self.spark.readStream.load(
            self.path(table), "parquet", BRONZE_SCHEMA, **options
        )
