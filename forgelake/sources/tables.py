"""Versioned Parquet tables with atomic full and partition-level overwrites."""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelake.operators.rows import union_all
from forgelake.session import shuffle_partitions, use_few_listing_tasks
from forgelake.sources import folders

_BUCKET = "_bucket"
_MANIFEST = "_manifest.json"

# Upsert change-tracking columns, hidden from readers: whether a row was inserted or updated, and its pre-image.
_ADDED = "_came"
_REMOVED = "_went"

# Hashing spreads equal values across buckets, so dictionary encoding saves little and takes a third of write time.
_FILE_OPTIONS = {**folders.COMPRESSION, "parquet.enable.dictionary": False}


class Manifest(NamedTuple):
    """Version metadata. `folders` lists `VERSION/_bucket=N` paths; `basis` is the lineage recorded by the writer."""

    schema: dict
    buckets: int
    folders: list[str]
    basis: list | None


def bucket_count(spark: SparkSession, is_large: bool = False) -> int:
    """Return the shuffle partition count (min 16) for large tables, or a quarter for dimensions and aggregates."""
    return max(shuffle_partitions(spark), 16) // (1 if is_large else 4)


def _parse_bucket_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Table:
    """A versioned, copy-on-write table, hash-bucketed by key. Each version stores only the buckets it rewrote.

    Reads are plain scans. Files are immutable, so a failed write leaves the latest version intact and a running
    query keeps its snapshot. Each write has a tag, such as a batch ID, and is skipped if that tag was already
    committed, which makes job restarts idempotent. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str, *key: str):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._published: dict[str, Manifest] = {}

    def versions(self) -> list[str]:
        return folders.list_children(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions())

    def has(self, tag: str | None) -> bool:
        return any(version.partition("-")[2] == tag for version in self.versions())

    def manifest(self, versions_back: int = 0) -> Manifest:
        """Return the manifest of the current version, or of the one `versions_back` versions earlier."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        if (version := versions[-1 - versions_back]) in self._published:
            return self._published[version]
        return Manifest(
            **json.loads(
                folders.read_text(self.spark, f"{self.path}/{version}/{_MANIFEST}")
            )
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in `df` hash to."""
        return {
            bucket
            for (bucket,) in df.select(self._bucket(self.manifest().buckets))
            .distinct()
            .collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only `buckets` without listing the others."""
        use_few_listing_tasks(self.spark)
        manifest = self.manifest()
        paths = (
            f"{self.path}/{name}"
            for name in manifest.folders
            if buckets is None or _parse_bucket_id(name) in buckets
        )
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        basis: list | None = None,
        buckets: int = 1,
    ):
        """Overwrite the table with `df`. For merge targets, use `bucket_count` to choose `buckets`."""
        self._publish(
            df.repartition(buckets, *self.key) if buckets > 1 else df,
            buckets,
            [],
            tag,
            basis,
        )

    def replace_dealt(
        self, df: DataFrame, tag: str | None, basis: list | None, buckets: int
    ):
        """Overwrite the table without a shuffle. `df` must have matching bucketing to avoid many small files."""
        self._publish(df, buckets, [], tag, basis)

    def rewrite(
        self,
        buckets: Collection[int],
        df: DataFrame,
        tag: str | None = None,
        basis: list | None = None,
    ):
        """Overwrite `buckets` with `df`, whose keys must all hash to those buckets."""
        self._publish_buckets(buckets, self._dealt(df), tag, basis)

    def merge(
        self,
        df: DataFrame,
        tag: str | None = None,
        scope: DataFrame | None = None,
        basis: list | None = None,
    ):
        """Upsert `df` by key and delete the other keys in `scope`, which must include all keys in `df`."""
        if not self.exists():
            return self.replace(df, tag, basis, bucket_count(self.spark))
        self.merge_into(
            self.buckets_of(df if scope is None else scope), df, tag, scope, basis
        )

    def merge_into(
        self,
        buckets: Collection[int],
        df: DataFrame,
        tag: str | None = None,
        scope: DataFrame | None = None,
        basis: list | None = None,
    ):
        """Run a `merge` for keys known to hash to `buckets`, combining source and target rows in a single shuffle."""
        dfs = [
            df.withColumn("_is_stored", F.lit(False)),
            self.read(buckets).withColumn("_is_stored", F.lit(True)),
        ]
        combined_df = self._dealt(
            union_all(dfs if scope is None else [*dfs, scope.select(self.key)])
        )
        is_stored = F.col("_is_stored")
        is_unmatched = F.min(is_stored.eqNullSafe(True)).over(
            Window.partitionBy(*self.key)
        )
        should_retain = F.greatest(
            is_unmatched, *(F.col(name).isNull() for name in self.key)
        )
        merged_df = combined_df.withColumn(
            "_stays", ~is_stored | (is_stored & should_retain)
        ).filter("_stays")
        self._publish_buckets(
            buckets, merged_df.drop("_is_stored", "_stays"), tag, basis
        )

    def upsert(
        self,
        buckets: Collection[int],
        df: DataFrame,
        sequence_cols: Sequence[str],
        tag: str | None = None,
    ) -> DataFrame | None:
        """Insert rows with new keys and update existing keys where `df` has greater `sequence_cols` (nulls lowest).

        `df` and the table must have unique, non-null keys, and the keys in `df` must hash to `buckets`. Each side is
        shuffled once and the result is written once. Returns a change feed: inserted and updated rows with `sign` 1,
        and the rows they replaced with -1. If nothing changed, no version is published and `None` is returned.
        """
        value_cols = df.drop(*self.key).columns
        source_df = self._dealt(df).select(
            *self.key, F.struct(*value_cols).alias("_new")
        )
        target_df = self._dealt(self.read(buckets)).select(
            *self.key, F.struct(*value_cols).alias("_old")
        )
        new = F.col("_new")
        old = F.col("_old")
        is_added = F.col(_ADDED)
        compare_cols = [name for name in sequence_cols if name not in self.key]
        is_newer = F.struct(*(new[name] for name in compare_cols)) > F.struct(
            *(old[name] for name in compare_cols)
        )
        joined_df = source_df.join(target_df, self.key, "full").withColumn(
            _ADDED, old.isNull() | (new.isNotNull() & is_newer)
        )
        latest_df = joined_df.withColumns(
            {
                "_row": F.when(is_added, new).otherwise(old),
                _REMOVED: F.when(is_added, old),
            }
        )
        merged_df = latest_df.select(*self.key, "_row.*", _ADDED, _REMOVED).select(
            *df.columns, _ADDED, _REMOVED
        )
        if not (written_paths := self._publish_buckets(buckets, merged_df, tag, None)):
            return None

        changed_df = (
            self.spark.read.schema(merged_df.schema)
            .parquet(*written_paths)
            .filter(is_added)
        )
        replaced_df = changed_df.filter(F.col(_REMOVED).isNotNull()).select(
            *self.key, f"{_REMOVED}.*", F.lit(-1).alias("sign")
        )
        return changed_df.select(*df.columns, F.lit(1).alias("sign")).unionByName(
            replaced_df
        )

    def obsolete_folders(self) -> list[str]:
        """List directories not needed by the current version or the previous one, which running queries may use."""
        versions, obsolete = self.versions(), []
        referenced = {
            folder
            for offset in range(len(versions[-2:]))
            for folder in self.manifest(offset).folders
        }
        for version in versions[:-2]:
            bucket_dirs = {
                f"{version}/{name}"
                for name in folders.list_children(self.spark, f"{self.path}/{version}")
            }
            obsolete += (
                sorted(bucket_dirs - referenced)
                if bucket_dirs & referenced
                else [version]
            )
        return [f"{self.path}/{folder}" for folder in obsolete]

    def remove_own_obsolete(self) -> None:
        """Delete the obsolete directories written by this instance."""
        for folder in self.obsolete_folders():
            if (
                folder.removeprefix(f"{self.path}/").partition("/")[0]
                in self._published
            ):
                folders.remove(self.spark, folder)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(num_buckets))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by key into one partition per bucket."""
        return df.repartition(self.manifest().buckets, *self.key)

    def _publish_buckets(
        self,
        buckets: Collection[int],
        bucketed_df: DataFrame,
        tag: str | None,
        basis: list | None,
    ) -> list[str]:
        manifest = self.manifest()
        retained_dirs = [
            folder
            for folder in manifest.folders
            if _parse_bucket_id(folder) not in buckets
        ]
        return self._publish(bucketed_df, manifest.buckets, retained_dirs, tag, basis)

    def _publish(
        self,
        df: DataFrame,
        num_buckets: int,
        retained_dirs: list[str],
        tag: str | None,
        basis: list | None,
    ) -> list[str]:
        """Commit a new version and return the bucket paths written, or an empty list if the write is skipped."""
        if self.has(tag):
            return []
        version_number = (
            max(
                (int(version.partition("-")[0]) for version in self.versions()),
                default=0,
            )
            + 1
        )
        version = f"{version_number:08d}-{folders.checked_name(tag or uuid4().hex)}"
        with folders.temporary(self.spark, self.path) as staging_dir:
            if num_buckets == 1:
                df.write.options(**folders.COMPRESSION).parquet(
                    f"{staging_dir}/{_BUCKET}=0"
                )
            else:
                sorted_df = df.withColumn(
                    _BUCKET, self._bucket(num_buckets)
                ).sortWithinPartitions(_BUCKET, *self.key)
                sorted_df.write.options(**_FILE_OPTIONS).partitionBy(_BUCKET).mode(
                    "append"
                ).parquet(staging_dir)
            if _ADDED in df.columns and self._nothing_came(staging_dir):
                return []
            new_dirs = [
                f"{version}/{name}"
                for name in folders.list_children(self.spark, staging_dir)
            ]
            manifest = Manifest(
                df.drop(_ADDED, _REMOVED).schema.jsonValue(),
                num_buckets,
                retained_dirs + new_dirs,
                basis,
            )
            folders.write_text(
                self.spark, f"{staging_dir}/{_MANIFEST}", json.dumps(manifest._asdict())
            )
            folders.move_into_place(self.spark, staging_dir, self.path, version)
        self._published[version] = manifest
        return [f"{self.path}/{folder}" for folder in new_dirs]

    def _nothing_came(self, version_path: str) -> bool:
        paths = (
            f"{version_path}/{name}"
            for name in folders.list_children(self.spark, version_path)
        )
        return (
            self.spark.read.schema(f"{_ADDED} boolean")
            .parquet(*paths)
            .filter(_ADDED)
            .isEmpty()
        )
