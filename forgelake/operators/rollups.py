"""Incrementally maintain per-key sum, min and max aggregates from inserted and deleted rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.operators.rows import union_all


class MeasureSpec(NamedTuple):
    """Columns to aggregate with sum (`sums`), min (`least`) and max (`greatest`)."""

    sums: tuple[str, ...]
    least: tuple[str, ...]
    greatest: tuple[str, ...]

    def names(self) -> list[str]:
        return [*self.sums, *self.least, *self.greatest]

    def extremes(self) -> list[tuple]:
        return [
            *((name, F.min) for name in self.least),
            *((name, F.max) for name in self.greatest),
        ]


def roll_up(df: DataFrame, keys: Sequence[str], measures: MeasureSpec) -> DataFrame:
    """Aggregate `measures` by `keys`. The input may itself be a finer-grained rollup."""
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in measures.sums)
    return df.groupBy(*keys).agg(
        *sums, *(agg_func(name).alias(name) for name, agg_func in measures.extremes())
    )


def apply_changes(
    rollup: DataFrame, changes: DataFrame, keys: Sequence[str], measures: MeasureSpec
) -> DataFrame:
    """Update a stored `rollup` with `changes`, whose `sign` is 1 for inserted rows and -1 for deleted rows.

    A key is flagged `is_stale` if a row holding a min or max was deleted and no inserted row matches or supersedes
    that value. Only stale keys need recomputing from source rows; the result is exact for all others.
    """
    sign = F.col("sign")
    factor = F.when(sign < 0, -1).otherwise(1)

    def is_extremum_stale(name: str, agg_func) -> Column:
        overall = agg_func(name)
        deleted, inserted = (
            agg_func(F.when(condition, F.col(name)))
            for condition in (sign < 0, sign > 0)
        )
        return (deleted == overall) & ~inserted.eqNullSafe(overall)

    return (
        union_all([rollup.withColumn("sign", F.lit(0)), changes])
        .groupBy(*keys)
        .agg(
            *(
                F.zeroifnull(F.sum(factor * F.col(name))).alias(name)
                for name in measures.sums
            ),
            *(
                agg_func(F.when(sign >= 0, F.col(name))).alias(name)
                for name, agg_func in measures.extremes()
            ),
            F.greatest(
                F.lit(False),
                *(is_extremum_stale(*pair) for pair in measures.extremes()),
            ).alias("is_stale"),
        )
    )
