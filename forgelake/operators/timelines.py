"""Change detection and sessionization over each key's time-ordered rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import period_index
from forgelake.operators.joins import lookup
from forgelake.scratch import materialize


def detect_changes(
    snapshots: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first snapshot and every snapshot whose `tracked_cols` differ from the previous one.

    Adds a 1-based `change_no`, the `previous` struct, and `until`, the time of the next change. `snapshots` has
    one row per key and load, so each window partition is bounded by the number of loads.
    """
    window = Window.partitionBy(key).orderBy(time_col)
    state = F.struct(*tracked_cols)
    return (
        snapshots.withColumn("previous", F.lag(state).over(window))
        .filter(~F.col("previous").eqNullSafe(state))
        .withColumns(
            {
                "change_no": F.row_number().over(window).cast("long"),
                "until": F.lead(time_col).over(window),
            }
        )
    )


def sessionize(
    events: DataFrame, key: str, time_col: str, location_col: str, gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions, starting a new one after more than `gap` of inactivity.

    Returns `session_start`, `session_end`, `events` and `places`, the distinct count of `location_col`. Events are
    pre-aggregated into time buckets of length `gap`, whose events always belong to a single session. The window
    therefore holds one row per bucket, even for a hot key.
    """
    session_bounds = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    bucket_stats = materialize(
        events.groupBy(
            key, period_index(time_col, gap).alias("_slot"), location_col
        ).agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("events"),
        )
    )
    window = Window.partitionBy(key).orderBy("_slot")
    idle_micros = F.unix_micros("session_start") - F.unix_micros(
        F.lag("session_end").over(window)
    )
    bucket_sessions = (
        bucket_stats.groupBy(key, "_slot")
        .agg(*session_bounds)
        .withColumn("_is_break", idle_micros > gap // timedelta(microseconds=1))
        .select(key, "_slot", F.count_if("_is_break").over(window).alias("_session"))
    )
    return (
        lookup(bucket_stats, bucket_sessions, key, "_slot", how="inner")
        .groupBy(key, "_session")
        .agg(
            *session_bounds,
            F.sum("events").alias("events"),
            F.count_distinct(location_col).alias("places")
        )
        .drop("_session")
    )
