"""Exact substring deduplication across the corpus, using suffix arrays of bounded size.

The corpus is too large to index in one task, so it is partitioned by anchor. Each minimum-length window has a
content-defined anchor, so it can only equal windows with the same anchor. Spark counts the anchors and shuffles the
text around repeated ones into buckets. Each task then builds the Burrows-Wheeler transform of a few buckets and
expands intervals breadth-first up to the minimum length. Hashes are only used for routing; matching is byte-exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.kernels.anchors import find_anchor_runs
from forgelake.llm.kernels.arrays import flatten_texts, lengths_to_offsets
from forgelake.llm.kernels.burrows_wheeler import find_repeated_windows
from forgelake.llm.rows import (
    join_results,
    document_key,
    text_bytes,
    unnest_row,
    nest_row,
)
from forgelake.operators.joins import salted_lookup
from forgelake.operators.rows import union_all
from forgelake.scratch import materialize, materialize_result
from forgelake.session import shuffle_partitions

_ANCHOR_RUN_SCHEMA = (
    "piece struct<key: struct<id: long, digest: long>, offset: long>, "
    "start long, stop long, anchor long, recurs boolean, checksum byte"
)
_REPEAT_RUN_SCHEMA = "region struct<bucket: long, digest: long>, start long, stop long"

# An anchor with more occurrences than this gets a dedicated bucket, where identical regions are deduplicated.
_FREQUENT_ANCHOR_THRESHOLD = 32


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Return `key` and `spans`, the maximal `(start, stop)` ranges of repeated bytes, for documents with repeats.

    A byte is repeated if it lies in a window of `min_bytes` bytes that also occurs at another position, in the same
    document or another. Buckets larger than about `bucket_bytes` are split, which does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = documents.select(document_key().alias("key"), text_bytes().alias("data"))
    texts = texts.filter(F.octet_length("data") >= min_bytes)

    def build_spans() -> DataFrame:
        runs = _merge_runs(
            _find_repeated_runs(texts, min_bytes, bucket_bytes), ["key"], min_bytes - 1
        )
        return runs.select("key", F.arrays_zip("start", "stop").alias("spans"))

    return materialize_result(documents.sparkSession, build_spans)


def annotate_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Add `spans` (each text's repeated UTF-8 byte ranges) and `kept` (the bytes left after removing them).

    Repeats are detected on the original input and every occurrence is removed. Matches never cross document
    boundaries. A text that is null, empty or shorter than `min_bytes` has no spans. Duplicate rows count as repeats
    of each other regardless of id, and texts are never truncated. Empty input gives empty output.
    """
    annotated = _remove_spans(
        documents,
        find_repeated_spans(documents, min_bytes, bucket_bytes),
        whole_characters=False,
    )
    return unnest_row(
        annotated,
        spans=F.coalesce("spans", F.array()),
        kept=F.coalesce("kept", text_bytes("row.text")),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans reported by `annotate_repeats` from `text`, and update `n_chars` if present.

    A character partially covered by a span is removed entirely. Documents with no remaining text are dropped.
    Documents without spans are unchanged, even if their text is null or empty.
    """
    annotated = _remove_spans(
        documents, find_repeated_spans(documents, min_bytes), whole_characters=True
    )
    # Filtering on `kept` would make Spark evaluate the UDF twice, so drop rows by exploding an empty array instead.
    remaining_text = F.filter(
        F.array(F.col("kept").cast("string")), lambda text: ~text.eqNullSafe("")
    )
    updates = {"text": F.coalesce("rest", "row.text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length("rest").cast(documents.schema["n_chars"].dataType), "row.n_chars"
        )
    return unnest_row(
        annotated.select("row", F.explode(remaining_text).alias("rest")), **updates
    )


def _remove_spans(
    documents: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Return the nested documents with `spans` and `kept`.

    Both columns are null for documents without spans, whose texts are not sent to the Python worker.
    """

    def strip_spans(text: bytes, ranges: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in ranges)]
        stops = [*(span["start"] for span in ranges), len(text)]
        parts = (text[start:stop] for start, stop in zip(starts, stops))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), ranges.to_pylist())
        return pa.array(
            [strip_spans(*pair) if pair[1] else None for pair in pairs], pa.binary()
        )

    joined = join_results(
        nest_row(documents, key=document_key()), spans, "key", weight=F.size("spans")
    )
    return joined.withColumn(
        "kept",
        strip_spans_udf(
            F.when(F.col("spans").isNotNull(), text_bytes("row.text")), "spans"
        ),
    )


def _merge_runs(runs: DataFrame, keys: list[str], padding: int = 0) -> DataFrame:
    """Extend disjoint runs by `padding` and merge any that touch, returning `start` and `stop` arrays per `keys`."""
    endpoints = runs.groupBy(*keys).agg(
        F.sort_array(F.collect_set("start")).alias("starts"),
        F.sort_array(F.collect_set(F.col("stop") + padding)).alias("stops"),
    )
    starts, stops = F.col("starts"), F.col("stops")

    def is_gap(stop: Column, start: Column) -> Column:
        return F.coalesce(stop < start, F.lit(True))

    return endpoints.select(
        *keys,
        F.filter(
            starts, lambda start, index: is_gap(F.get(stops, index - 1), start)
        ).alias("start"),
        F.filter(
            stops, lambda stop, index: is_gap(stop, F.get(starts, index + 1))
        ).alias("stop"),
    )


def _find_repeated_runs(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return `(key, start, stop)` runs of repeated windows in `(key, data)`. Identical regions are indexed once."""
    regions = _bucketed_regions(texts, window, bucket_bytes)
    matches = materialize(
        regions.groupBy("region", "data")
        .count()
        .repartition(shuffle_partitions(texts.sparkSession), "region.bucket")
        .sortWithinPartitions("region.bucket")
        .mapInArrow(partial(_search_buckets, window, bucket_bytes), _REPEAT_RUN_SCHEMA)
    )
    joined = join_results(regions.select("piece", "region"), matches, "region", "inner")
    return joined.select(
        "piece.key",
        *(
            (F.col("piece.offset") + F.col(bound)).alias(bound)
            for bound in ("start", "stop")
        ),
    )


def _bucketed_regions(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Assign each candidate window to one region, bucketed so that all occurrences of a window are co-located.

    Buckets become skewed at the boundary of a passage that many documents quote with different surrounding text.
    Their regions are re-anchored on their differences from one reference region (`model`): windows inside the
    passage are then deduplicated, and the rest spread across buckets. If the skew persists, the anchor length is
    increased up to the full window.
    """
    pieces = anchor_input = texts.select(_piece_struct(F.col("key"), F.lit(0)), "data")
    final_regions = []
    for percent in (32, 32, 92, 100):
        max_regions = bucket_bytes // window if percent < 100 else None
        regions = materialize(
            _find_candidate_regions(
                pieces,
                anchor_input,
                window,
                max(1, window * percent // 100),
                max_regions,
            )
        )
        final_regions.append(regions.filter(~F.col("is_crowded")))
        skewed = regions.filter("is_crowded").select("piece", "data", "region.*")
        if skewed.isEmpty():
            break
        references = materialize(
            skewed.groupBy("bucket").agg(F.min_by("data", "digest").alias("model"))
        )
        pieces = skewed.select("piece", "data")
        anchor_input = join_results(skewed, references, "bucket", weight=F.lit(32))
    return union_all(final_regions)


def _piece_struct(key: Column, offset: Column) -> Column:
    return F.struct(key.alias("key"), offset.cast("long").alias("offset")).alias(
        "piece"
    )


def _find_candidate_regions(
    pieces: DataFrame,
    anchor_input: DataFrame,
    window: int,
    length: int,
    max_regions: int | None,
) -> DataFrame:
    """Return the regions of `pieces` with repeated anchors. `anchor_input` is `pieces` with an optional `model` column.

    A rare anchor is bucketed by the location of its first occurrence. The anchors of a copied passage mostly share
    that location, so their overlapping windows are shuffled as one region. A frequent anchor is flagged `is_crowded`
    if it has over `max_regions` occurrences, unless a bitmap of their checksums shows they are mostly duplicates.
    """
    runs = materialize(
        anchor_input.mapInArrow(
            partial(_find_anchors, window, length), _ANCHOR_RUN_SCHEMA
        )
    )
    location = F.shiftleft(F.xxhash64("piece"), 20).bitwiseXOR(
        F.floor(F.col("start") / (16 * (window - length + 1)))
    )
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("load"),
        F.max("recurs").alias("recurs"),
        F.min(location).alias("home"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, checksum & 63)"))).alias("variety"),
    )
    frequency = F.col("load")
    anchors = materialize(anchors.filter((frequency > 1) | F.col("recurs")))
    is_skewed = F.lit(False)
    if max_regions is not None:
        is_skewed = (frequency > max(max_regions, _FREQUENT_ANCHOR_THRESHOLD)) & (
            F.col("variety") > min(max_regions, 60)
        )
    bucket = F.when(frequency > _FREQUENT_ANCHOR_THRESHOLD, F.col("anchor")).otherwise(
        F.col("home")
    )
    anchor_buckets = anchors.select(
        "anchor", bucket.alias("bucket"), is_skewed.alias("is_crowded")
    )
    anchor_counts = anchors.select("anchor", frequency)
    bucketed_runs = salted_lookup(
        runs,
        anchor_buckets,
        "anchor",
        F.xxhash64("piece", "start"),
        "inner",
        anchor_counts,
    )

    keys = ["piece", "bucket", "is_crowded"]
    region_bounds = materialize(
        _merge_runs(bucketed_runs, keys).select(
            *keys, F.inline(F.arrays_zip("start", "stop"))
        )
    )
    start = F.col("start")
    size = F.col("stop") - F.col("start") + window - 1
    data = F.substring("data", (start + 1).cast("int"), size.cast("int"))
    # Every piece has at least one window, so each copy has exactly one run starting at offset 0.
    piece_counts = runs.filter(start == 0).groupBy("piece").count()
    return join_results(
        pieces, region_bounds, "piece", "inner", loads=piece_counts
    ).select(
        _piece_struct(F.col("piece.key"), F.col("piece.offset") + start),
        F.struct("bucket", F.xxhash64(data).alias("digest")).alias("region"),
        "is_crowded",
        data.alias("data"),
    )


def _split_batch_by_model(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, bytes | None]]:
    if "model" not in batch.schema.names:
        yield batch, None
        return
    batch = batch.sort_by("bucket")
    for start, count in zip(
        *np.unique(batch["bucket"], return_index=True, return_counts=True)[1:]
    ):
        yield batch.slice(start, count), batch["model"][start].as_py()


def _find_anchors(
    window: int, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pieces, reference in (
        part for batch in batches for part in _split_batch_by_model(batch)
    ):
        runs = find_anchor_runs(
            flatten_texts(pieces["data"]), window, length, reference
        )._asdict()
        yield pa.record_batch({"piece": pieces["piece"].take(runs.pop("text")), **runs})


def _rebatch_by_bucket(
    target_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch regions sorted by bucket, ending each batch at the first bucket boundary at or past `target_bytes`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts = (
            np.flatnonzero(np.diff(buffer["region"].field("bucket").to_numpy())) + 1
        )
        offsets = lengths_to_offsets(pc.binary_length(buffer["data"]).to_numpy())
        bucket_offsets = offsets[bucket_starts]
        start_row = 0
        while (
            bucket_idx := np.searchsorted(
                bucket_offsets, offsets[start_row] + target_bytes
            )
        ) < len(bucket_starts):
            yield buffer[start_row : bucket_starts[bucket_idx]]
            start_row = bucket_starts[bucket_idx]
        buffer = buffer[start_row:]
    if buffer:
        yield buffer


def _search_buckets(
    window: int, bucket_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_bucket(bucket_bytes, batches):
        region_idx, start, stop = find_repeated_windows(
            flatten_texts(block["data"]), block["count"].to_numpy(), window
        )
        yield pa.record_batch(
            dict(region=block["region"].take(region_idx), start=start, stop=stop)
        )
