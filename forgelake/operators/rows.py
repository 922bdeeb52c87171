"""Operators for selecting, filtering and combining rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.session import shuffle_partitions


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1.

    Spark applies the limit in every input partition before the shuffle (`WindowGroupLimit`), so a hot key
    shuffles at most `limit` rows per partition regardless of its size.
    """
    ranked = df.withColumn(
        position_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(position_col) <= limit).withColumn(
        position_col, F.col(position_col).cast("long")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row by `recency_cols`. Nulls count as oldest."""
    order = [F.desc_nulls_last(column) for column in recency_cols]
    return top_per_key(df, keys, order, 1, "_recency").drop("_recency")


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.where(
        reduce(
            lambda acc, condition: acc & condition,
            (F.col(key).isNotNull() for key in keys),
        )
    )


def exclude_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows where `column` is null or equals `sentinel`."""
    return df.where(F.col(column) != sentinel)


def zero_fill(df: DataFrame, *measures: str) -> DataFrame:
    """Fill null `measures` with zero, preserving their types, typically after an outer join."""
    return df.withColumns(
        {measure: F.coalesce(measure, F.lit(0)) for measure in measures}
    )


def sample_rows(df: DataFrame, limit: int, order: Sequence[str] = ()) -> DataFrame:
    """Return up to `limit` rows. With `order` the result is reproducible; without it the scan stops early."""
    return (df.orderBy(*order) if order else df).limit(limit)


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str, block: int = 1024
) -> DataFrame:
    """Repeat each row `num_copies` (at least 1) times, numbered from 1. Large expansions are spread across tasks."""
    block_start = F.col("_first")
    blocks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(block)))
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(df.sparkSession), *blocks.columns
    )
    return repartitioned.withColumn(
        index_col,
        F.explode(
            F.sequence(block_start, F.least(block_start + block - 1, num_copies))
        ),
    ).drop("_first")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union `parts` by column name, filling missing columns with null."""
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )


def stack(parts: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union `parts`, adding a leading `label` column with the name of each row's source."""
    return union_all(
        part.select(F.lit(name).alias(label), "*") for name, part in parts.items()
    )


def constant_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as table names. Passing them as Arrow embeds them in the plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
