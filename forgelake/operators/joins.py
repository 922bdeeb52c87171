"""Skew-tolerant joins. A side is broadcast only when its size is bounded or has been measured."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import period_index
from forgelake.operators.rows import constant_rows
from forgelake.session import shuffle_partitions

# Session config key for the maximum number of narrow rows that `broadcast_or_salted_lookup` broadcasts.
BROADCAST_ROWS = "spark.forgelake.broadcastRows"
_DEFAULT_BROADCAST_ROWS = "500000"

# Keys with at most this many fact rows are not worth salting.
_HOT_KEY_ROWS = 256

# Bloom filter size in 64-bit words. With a million keys, the false positive rate is about 3%.
_BLOOM_FILTER_WORDS = 1 << 17


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
    A dimension that was just grouped by `keys` would need no shuffle, leaving all facts for a hot key in one
    task. Adding the hash of the keys to the join condition forces Spark to shuffle both sides.
    """
    key_hash = F.xxhash64(*keys)
    joined = facts.withColumn("_route", key_hash).join(
        dimension.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


class Salting:
    """Salting plan for hot keys, built from `loads`, a DataFrame of `(key, fact row count)`.

    Only the N largest keys are salted, where N is the shuffle partition count. No other key can exceed 1/N of the rows.
    """

    def __init__(self, loads: DataFrame):
        num_partitions = shuffle_partitions(loads.sparkSession)
        hot_keys = (
            loads.toDF("key", "load")
            .filter(F.col("load") > _HOT_KEY_ROWS)
            .select(F.xxhash64("key"), "load")
        )
        top_keys = hot_keys.orderBy(F.desc("load")).take(num_partitions)
        self._slices = {
            key_hash: min(num_partitions, count // _HOT_KEY_ROWS + 1)
            for key_hash, count in top_keys
        }

    def lookup(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        key: str,
        spread: Column,
        how: str = "left",
    ) -> DataFrame:
        """Join `facts` to `dimension`, salting hot keys and replicating only their dimension rows.

        The salt is derived from `spread` and the source partition id, so even identical rows can be distributed.
        Unlike a random salt, both values stay the same when a task is retried.
        """
        if not self._slices:
            return lookup(facts, dimension, key, how=how)
        hot_keys = F.broadcast(
            constant_rows(
                facts.sparkSession, self._slices.items(), "_route long, _slices int"
            )
        )

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = rows.withColumn("_route", F.xxhash64(key)).join(
                hot_keys, "_route", "left"
            )
            with_salt_counts = with_salt_counts.withColumn(
                "_slices", F.coalesce("_slices", F.lit(1))
            )
            return with_salt_counts.withColumn("_salt", salt).drop("_route", "_slices")

        salt_hash = F.hash(spread).cast("long") + F.spark_partition_id()
        fact_salt = F.when(
            F.col("_slices") > 1, F.pmod(salt_hash, F.col("_slices")).cast("int")
        ).otherwise(0)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        return (
            add_salt(facts, fact_salt)
            .join(add_salt(dimension, all_salts), [key, "_salt"], how)
            .drop("_salt")
        )


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread: Column,
    how: str = "left",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with few rows per key, salting hot keys regardless of session settings.

    `facts` is read twice unless the caller passes its per-key row counts as `loads`.
    """
    return Salting(facts.groupBy(key).count() if loads is None else loads).lookup(
        facts, dimension, key, spread, how
    )


def bloom_filtered_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread: Column,
    how: str = "left",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run a `salted_lookup` that shuffles only the facts that may have a match.

    Facts are prefiltered with a fixed-size Bloom filter of the dimension's keys. As the filter saturates, it
    only lets more false positives through to the exact join. Both sides are read more than once.
    """
    key_hash = F.xxhash64(key)
    word_idx = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    bloom_filter = F.broadcast(
        dimension.groupBy(word_idx.alias("_word")).agg(
            F.bitwise_not(F.bit_or(mask)).alias("_unset")
        )
    )
    might_match = (word_idx == F.col("_word")) & (F.col("_unset").bitwiseAND(mask) == 0)

    joined = salted_lookup(
        facts.join(bloom_filter, might_match, "left_semi"),
        dimension,
        key,
        spread,
        how,
        loads,
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        facts.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def fits_broadcast(rows: DataFrame, weight: Column | None = None) -> bool:
    """Check whether a stored table is small enough to broadcast. Each row counts as `weight` narrow rows (default 1)."""
    size = rows.count() if weight is None else rows.agg(F.sum(weight)).first()[0] or 0
    return size <= int(
        rows.sparkSession.conf.get(BROADCAST_ROWS, _DEFAULT_BROADCAST_ROWS)
    )


def broadcast_or_salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread: Column,
    how: str = "left",
    loads: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if the stored `dimension` is small enough; otherwise fall back to `salted_lookup`."""
    if fits_broadcast(dimension, weight):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_lookup(facts, dimension, key, spread, how, loads)


def rollup_join(
    dimension: DataFrame, rollups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join `rollups` already aggregated by `keys`, keeping unmatched dimension rows and avoiding fan-out."""
    for rollup in rollups:
        dimension = lookup(dimension, rollup, *keys)
    return dimension


def full_outer_merge(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Full outer join two DataFrames that each have one row per key."""
    return left.join(right, list(keys), "full")


def diff_by_key(
    before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Compare two versions of a table, returning `before` and `after` structs and an `action` per key.

    The action is `inserted`, `deleted`, `updated` or `unchanged`. Value comparison is null-safe.
    """
    value_cols = [
        column for column in after.columns if column != key and column not in ignore
    ]
    old, new = F.col("before"), F.col("after")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return full_outer_merge(
        before.select(key, F.struct(*value_cols).alias("before")),
        after.select(key, F.struct(*value_cols).alias("after")),
        key,
    ).withColumn("action", action)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
    period: timedelta = timedelta(days=30),
) -> DataFrame:
    """Left join each event to the latest state for its key at or before the event time.

    `states` must have one row per key and time. Events are never sorted or grouped, so a hot key's events can be
    split across tasks. Each event is compared only with its key's final state and the earlier states that were
    valid during its time bucket of length `period`.
    """
    value_cols = [column for column in states.columns if column != key]
    intervals = states.select(
        key,
        F.struct(*value_cols).alias("_state"),
        F.lead(state_time)
        .over(Window.partitionBy(key).orderBy(state_time))
        .alias("_until"),
    )
    valid_from = F.col("_state")[state_time]
    valid_to = F.col("_until")
    event_ts = F.col(event_time)
    final_states = intervals.filter(valid_to.isNull()).select(
        key, F.col("_state").alias("_final")
    )
    history = intervals.filter(valid_to.isNotNull()).select(
        F.col(key).alias("_key"),
        "_state",
        "_until",
        F.explode(
            F.sequence(period_index(valid_from, period), period_index(valid_to, period))
        ).alias("_period"),
    )
    in_period = (F.col(key) == F.col("_key")) & (
        period_index(event_ts, period) == F.col("_period")
    )
    joined = lookup(events, final_states, key).join(
        history, in_period & (valid_from <= event_ts) & (event_ts < valid_to), "left"
    )
    state = F.when(F.col("_final")[state_time] <= event_ts, F.col("_final")).otherwise(
        F.col("_state")
    )
    return joined.select(
        *events.columns, *(state[column].alias(column) for column in value_cols)
    )
