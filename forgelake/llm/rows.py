"""Helpers for preserving input columns through an operator and assigning rows using a count-based plan."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.operators.joins import fits_broadcast, bloom_filtered_lookup
from forgelake.operators.rows import constant_rows
from forgelake.scratch import materialize
from forgelake.session import shuffle_partitions

# Slices with at most this many rows are not worth splitting.
_SMALL_SLICE = 1024

# Broadcast results use about 200 bytes per row, and all of an operator's broadcasts stay in memory until they are
# garbage collected. Weighting each row as this many narrow rows caps each broadcast at about 12 MB.
_RESULT_WEIGHT = 8


def text_bytes(column: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null join key for results that distinguishes different texts with the same `doc_id`."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_bytes()).alias("digest"),
    )


def hash_row(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(
        *(F.col(f"`{name.replace('`', '``')}`") for name in hashable_columns)
    )


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add the working `columns`, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_row(nested_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `result_columns`, replacing any columns with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in nested_df.schema["row"].dataType.names
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return nested_df.select(*columns.values())


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    join_key: str,
    how: str = "left",
    weight: Column | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join the materialized `results_df` to `df` by broadcast if it fits, otherwise by `bloom_filtered_lookup`.

    `weight` is the size of a `results_df` row, measured in narrow rows. `loads` holds the row count per key of `df`
    and avoids an extra scan to detect hot keys.
    """
    min_weight = F.lit(_RESULT_WEIGHT)
    if fits_broadcast(
        results_df, min_weight if weight is None else F.greatest(weight, min_weight)
    ):
        return df.join(F.broadcast(results_df), join_key, how)
    return bloom_filtered_lookup(df, results_df, join_key, hash_row(df), how, loads)


def rank_in_ranges(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Add a zero-based `rank` within each non-null `key`, ordered by `order_by`.

    Rows are first range-partitioned and materialized, with the source partition id as a tiebreaker, so hot keys
    and even tied rows are spread across tasks.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn("slice", F.spark_partition_id()).repartitionByRange(
        num_partitions, key, *order_by, "slice"
    )
    sliced_df = materialize(partitioned_df.withColumn("slice", F.spark_partition_id()))
    return _add_global_rank(
        sliced_df, sliced_df.groupBy(key, "slice").count(), key, *order_by
    )


def _add_global_rank(
    sliced_df: DataFrame, counts_df: DataFrame, key: str, *order_by: str
) -> DataFrame:
    slice_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy("slice")
    ) - F.col("count")
    ranked_df = sliced_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key, "slice").orderBy(*order_by))
    )
    joined_df = ranked_df.join(
        counts_df.select(key, "slice", slice_offset.alias("before")), [key, "slice"]
    )
    return joined_df.withColumn("rank", F.col("before") + F.col("rank") - 1).drop(
        "before"
    )


def assign_by_plan(
    df: DataFrame, plan_fn: Callable[[dict[int, int]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Parallelize a sequential assignment, assuming rows with the same `kind` are interchangeable.

    `df` must have a `kind` column, drawn from a fixed set of integers, and a `lot` hash that orders rows within a
    kind. `plan_fn` receives only the row count per kind and returns runs `(kind, first, count, ...)`, with the extra
    fields described by `schema`. The number of runs must depend only on the kinds. Each row gets the fields of the
    run containing its rank, plus its offset in that run as `place`.

    Ranks are computed in slices of `lot`, so a hot kind is spread across all tasks and the result is independent
    of input partitioning. Duplicate rows share a `lot`; if they skew a slice beyond one task's share of the rows,
    the same ranks are computed with range partitioning instead.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    sliced_df = df.withColumn(
        "slice", F.shiftright("lot", 62 - num_partitions.bit_length())
    )
    counts_df = materialize(sliced_df.groupBy("kind", "slice").count())
    kind_stats = (
        counts_df.groupBy("kind")
        .agg(F.sum("count").alias("total"), F.max("count").alias("largest"))
        .collect()
    )
    counts_by_kind = {row.kind: row.total for row in kind_stats}
    runs_df = constant_rows(
        spark,
        plan_fn(counts_by_kind),
        f"run_kind long, first long, count long, {schema}",
    )

    skew_threshold = max(_SMALL_SLICE, sum(counts_by_kind.values()) / num_partitions)
    is_balanced = all(row.largest <= skew_threshold for row in kind_stats)
    ranked_df = (
        _add_global_rank(sliced_df, counts_df, "kind", "lot")
        if is_balanced
        else rank_in_ranges(df, "kind", "lot")
    )
    run_offset = F.col("rank") - F.col("first")
    join_condition = (
        (F.col("kind") == F.col("run_kind"))
        & (run_offset >= 0)
        & (run_offset < F.col("count"))
    )
    return ranked_df.join(F.broadcast(runs_df), join_condition).withColumn(
        "place", run_offset
    )
