"""Write pages to byte-for-byte reproducible WARC archives and read them back.

Records are range-partitioned and sorted by URL, and a task writes each range to files rolled by compressed size.
Each file is renamed into place once complete, and the archive is committed by publishing its manifest. Tasks are
idempotent: a retried or duplicate attempt writes the same bytes under the same file names.
"""

import gzip
import hashlib
import io
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.llm.kernels.warc_records import (
    build_warcinfo_member,
    build_page_member,
    read_pages,
)
from forgelake.llm.rows import join_results, text_bytes
from forgelake.scratch import materialize, scratch_scope
from forgelake.session import shuffle_partitions
from forgelake.sources import folders
from forgelake.sources.task_files import open_root

_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_url string, last_url string"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, payload_digest string, "
    "original_id string, payload binary"
)

# Range boundaries are chosen from this many sampled keys per range, with URLs truncated to this length. Together
# with the maximum range count, this bounds the data collected to the driver. Larger inputs get larger ranges.
_KEYS_PER_RANGE = 16
_KEY_URL_BYTES = 160
_MAX_RANGES = 16384

_HEADER_BYTES = 500
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Partitioning, deduplication and record settings for an archive.

    `range_bytes` is the target uncompressed size of a range. `file_bytes` is the maximum compressed file size,
    exceeded only if a single record is larger. Identical payloads of at least `revisit_bytes` are deduplicated.
    `date` is the timestamp written to every record.
    """

    range_bytes: int = 16 << 20
    file_bytes: int = 10**9
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    gzip_level: int = 4


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to the directory `path` and return the file manifest.

    All headers and digests are regenerated from the row. Large payloads are deduplicated: the row with the highest
    id becomes the response record and the others become revisit records. Rows tied for that id are all responses,
    and null ids sort lowest. Null HTML is treated as empty, a null or empty URL becomes `about:blank`, and payloads
    may be any length. Duplicate rows each get a record. Other columns are ignored. Empty input produces an empty
    manifest.

    An interrupted job can be rerun safely. Raises `FileExistsError` if `path` already has a manifest.
    """
    spark = pages.sparkSession
    if folders.exists(spark, f"{path}/{_MANIFEST_DIR}"):
        raise FileExistsError(f"{path} holds a finished archive.")
    folders.create(spark, path)
    payload = text_bytes("html")
    digest = F.unhex(F.sha1(text_bytes("html")))
    page_id = F.col("page_id").cast("long")
    url = F.make_valid_utf8("url")
    records_df = pages.select(page_id, url, payload, F.octet_length(payload), digest)
    records_df = records_df.toDF("page_id", "url", "payload", "size", "digest")
    # Salt the sort key to spread a hot URL across ranges.
    salt = F.unhex(F.lpad(F.hex(F.xxhash64("page_id", "url", "digest")), 16, "0"))
    records_df = records_df.withColumn(
        "key",
        F.concat(F.substring(text_bytes("url"), 1, _KEY_URL_BYTES), F.lit(b"\0"), salt),
    )

    with scratch_scope(spark):
        headers_df = materialize(records_df.drop("payload"))
        partitioned_df = _range_partition_and_sort(
            _deduplicate_payloads(records_df, headers_df, layout),
            _compute_range_boundaries(headers_df, layout),
        )
        writer = partial(
            _write_ranges,
            folders.qualify_path(spark, path),
            layout,
            _ddl_to_arrow_schema(_MANIFEST_SCHEMA),
        )
        manifest_df = partitioned_df.mapInArrow(writer, _MANIFEST_SCHEMA)
        folders.publish(manifest_df, path, _MANIFEST_DIR)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: each file's name, page count, byte size, SHA-256, and first and last URL."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{_MANIFEST_DIR}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from the files listed in the manifest, validating sizes and digests.

    Revisit records have no `payload`; their `original_id` references the `record_id` of the original response.
    """
    files_df = (
        read_manifest(spark, path)
        .select("file", "n_bytes")
        .repartition(shuffle_partitions(spark))
    )
    return files_df.mapInArrow(
        partial(
            _read_files,
            folders.qualify_path(spark, path),
            _ddl_to_arrow_schema(_RECORD_SCHEMA),
        ),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` (e.g. `payload`) from its response, and add that page id as `refers_to`."""
    records_df = materialize(records_df)
    referenced_ids_df = records_df.select("original_id").distinct()
    original = F.struct("page_id", *columns).alias("original")
    originals_df = records_df.select(
        F.col("record_id").alias("original_id"), original
    ).join(referenced_ids_df, "original_id")
    joined_df = join_results(records_df, materialize(originals_df), "original_id")
    resolved_df = joined_df.withColumns(
        {name: F.coalesce(name, F.col("original")[name]) for name in columns}
    )
    return resolved_df.select(
        *records_df.columns, F.col("original.page_id").alias("refers_to")
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _deduplicate_payloads(
    records_df: DataFrame, headers_df: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Link revisit records to their `original` and null out their payloads before the shuffle."""
    candidates_df = headers_df.where(F.col("size") >= layout.revisit_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    digests_df = candidates_df.groupBy("digest").agg(
        original, F.count("*").alias("rows")
    )
    duplicates_df = materialize(digests_df.where(F.col("rows") > 1).drop("rows"))
    joined_df = join_results(
        records_df,
        duplicates_df,
        "digest",
        weight=F.lit(4),
        loads=headers_df.groupBy("digest").count(),
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return joined_df.withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _compute_range_boundaries(
    headers_df: DataFrame, layout: ArchiveLayout
) -> list[bytes]:
    """Return boundary keys that split the records into ranges of roughly equal byte size.

    Spark's built-in range partitioning samples different boundaries on each run. This samples keys
    deterministically by hash, with probability proportional to record size.
    """
    record_bytes = F.col("size") + _HEADER_BYTES
    total_bytes = headers_df.agg(F.sum(record_bytes)).first()[0] or 1
    bytes_per_sample = math.ceil(
        max(layout.range_bytes, total_bytes / _MAX_RANGES) / _KEYS_PER_RANGE
    )
    sampled_keys_df = (
        headers_df.where(
            F.pmod(F.xxhash64("key"), F.lit(bytes_per_sample)) < record_bytes
        )
        .select("key")
        .distinct()
    )
    return sorted(row.key for row in sampled_keys_df.collect())[
        _KEYS_PER_RANGE::_KEYS_PER_RANGE
    ]


def _range_partition_and_sort(
    records_df: DataFrame, boundaries: list[bytes]
) -> DataFrame:
    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    partitioned_df = records_df.withColumn(
        "range", get_range_id("key")
    ).repartitionById(len(boundaries) + 1, "range")
    return partitioned_df.sortWithinPartitions(
        "range", "key", "url", "page_id", "digest"
    ).drop("key")


def _iter_members(
    pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    for _, duplicates in groupby(pages, itemgetter("url", "page_id", "digest")):
        for duplicate_index, page in enumerate(duplicates):
            yield page["url"], build_page_member(
                page, duplicate_index, layout.date, layout.gzip_level
            )


def _write_files(
    root: str,
    layout: ArchiveLayout,
    range_id: int,
    members: Iterator[tuple[str, bytes]],
) -> Iterator[dict]:
    """Write one range's gzip members, yielding a manifest entry after each file is renamed into place."""
    file_system, base_path = open_root(root)
    url, member = next(members)
    for file_index in count():
        file_name = f"part-{range_id:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{base_path}/.pending-{uuid4().hex}"
        warcinfo = build_warcinfo_member(file_name, layout.date, layout.gzip_level)
        digest = hashlib.sha256(warcinfo)
        num_records = 0
        file_size = len(warcinfo)
        first_url = url
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not num_records or file_size + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                num_records, file_size, last_url = (
                    num_records + 1,
                    file_size + len(member),
                    url,
                )
                url, member = next(members, (None, None))
        file_system.move(temp_path, f"{base_path}/{file_name}")
        url_bounds = dict(first_url=first_url, last_url=last_url)
        yield dict(
            file=file_name,
            n_records=num_records,
            n_bytes=file_size,
            sha256=digest.hexdigest(),
            **url_bounds,
        )
        if not member:
            return


def _write_ranges(
    root: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for range_id, pages in groupby(rows, itemgetter("range")):
        yield pa.RecordBatch.from_pylist(
            list(_write_files(root, layout, range_id, _iter_members(pages, layout))),
            schema,
        )


def _read_files(
    root: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_root(root)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(
            f"{base_path}/{manifest_entry['file']}"
        ) as stream:
            if stream.size() != manifest_entry["n_bytes"]:
                raise ValueError(
                    f"{manifest_entry['file']} does not have the size that the manifest gives."
                )
            records, buffered_bytes = [], 0
            for record in read_pages(
                io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 16)
            ):
                records.append(record | {"file": manifest_entry["file"]})
                buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)
