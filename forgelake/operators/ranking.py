"""Exact ranks and percentiles, computed from value counts instead of sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.operators.joins import salted_lookup

# Bands are log-scale buckets that grow by about 3% each. Fewer than 2,800 cover all 64-bit integers.
_BANDS_PER_E = 32
_LAST_BAND = 1 << 30

# Number of hash buckets used to distribute tied rows across tasks.
_TIE_SLICES = 256


def with_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    descending: bool = True,
    rank_nulls: bool = False,
) -> DataFrame:
    """Add `rank_col`, each row's 1-based global rank by the numeric column `value_col`.

    Ties share a rank and leave a gap. Nulls rank last with `rank_nulls`, and otherwise get a null rank.
    Rows are counted per value and the values ranked within bands; only the bounded set of band totals is
    collected in one place. `df` is read more than once, so pass a stored or materialized table.
    """
    band = F.floor(
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BANDS_PER_E
    )
    band = F.coalesce(-band if descending else band, F.lit(_LAST_BAND))
    value_counts = df.groupBy(value_col).count().withColumn("_band", band)
    band_totals = (
        value_counts.groupBy("_band")
        .agg(F.sum("count").alias("rows"))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )

    preceding_bands = F.filter("_bands", lambda x: x["_band"] < F.col("_band"))
    band_offset = F.aggregate(
        preceding_bands, F.lit(0).cast("long"), lambda acc, x: acc + x["rows"]
    )
    value_counts = value_counts.withColumn("_bands", band_totals).select(
        *value_counts.columns, band_offset.alias("_ahead")
    )

    band_window = Window.partitionBy("_band").orderBy(
        F.desc(value_col) if descending else F.asc(value_col)
    )
    rank = F.col("_ahead") + F.sum("count").over(band_window) - F.col("count") + 1
    is_ranked = F.col(value_col).isNotNull() | F.lit(rank_nulls)
    # Wrap the value in a struct to make the join null-safe.
    ranks = value_counts.select(
        F.struct(value_col).alias("_value"), F.when(is_ranked, rank).alias(rank_col)
    )
    keyed_df = df.withColumn("_value", F.struct(value_col))
    return salted_lookup(keyed_df, ranks, "_value", F.struct(*df.columns)).drop(
        "_value"
    )


def with_position(df: DataFrame, key: str, value_col: str, id_col: str) -> DataFrame:
    """Add `position`, a 1-based row number per key ordered by descending `value_col`, keeping all rows.

    Ties are broken in an arbitrary order that depends only on `id_col`. Tied rows are hashed into buckets that are
    numbered separately and then offset, so no task processes all rows of a key. `df` is read twice.
    """
    bucketed = df.withColumn("_slice", F.pmod(F.xxhash64(id_col), F.lit(_TIE_SLICES)))
    bucket_keys = (key, value_col, "_slice")
    offset = F.sum("count").over(
        Window.partitionBy(key).orderBy(F.desc(value_col), "_slice")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("_ahead"))
    )
    row_number = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(id_col))
    return bucketed.join(offsets, list(bucket_keys)).select(
        *df.columns, (F.col("_ahead") + row_number).alias("position")
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *measures: Column
) -> DataFrame:
    """Return one row per key and distinct value of `value_col`, with counts and any additional `measures`.

    `occurrences` is the value's row count, `reached` the inclusive cumulative count, and `population` the total
    for the key; the last two exclude null values. Only distinct values are sorted, which limits the cost of a hot key.
    """
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("occurrences"))
    key_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"), *measures)
        .withColumn(
            "reached", F.sum(non_null_count).over(key_window.orderBy(value_col))
        )
        .withColumn("population", F.sum(non_null_count).over(key_window))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile, the value at `ceil(percent * n / 100)`."""
    return F.min(
        F.when(
            F.col("reached") * 100 >= F.col("population") * percent, F.col(value_col)
        )
    )
