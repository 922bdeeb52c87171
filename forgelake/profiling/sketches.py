"""Approximate aggregations using fixed-size, mergeable sketches, for tables too large to profile exactly."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forgelake.functions.numbers import total
from forgelake.functions.times import month_of
from forgelake.models.marts import resolution_hours
from forgelake.models.records import BronzeTables, parse_bronze_records
from forgelake.operators.joins import lookup
from forgelake.operators.rows import constant_rows, drop_null_keys, stack, union_all

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches are nearly exact and take only a few bytes.
_HLL_LOG_REGISTERS = 14

# Limits the quantile rank error to a few tenths of a percent.
_QUANTILE_ACCURACY = 1000

# Counters per potential heavy hitter. Keeps the count error below 10% of the frequency threshold.
_COUNTERS_PER_HEAVY_HITTER = 40

# Table-wide aggregations first merge per-task sketches into this many groups, so no single task merges them all.
_MERGE_GROUPS = 1024

_COMMITTER_LEVELS = {
    "repo_month": ("repo_name", "month_start"),
    "repo": ("repo_name",),
    "month": ("month_start",),
    "total": (),
}


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LOG_REGISTERS
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def bronze_estimates(bronze: BronzeTables) -> DataFrame:
    """Return each table's exact row count and estimated distinct repositories, keys and median payload size."""
    payload_size = F.octet_length("raw_payload").cast("long")
    partial_aggs = (
        F.count("*").alias("rows"),
        _distinct_sketch("repo_name").alias("repositories"),
        _distinct_sketch("record_key").alias("keys"),
        F.kll_sketch_agg_bigint(payload_size, _QUANTILE_ACCURACY).alias("sizes"),
    )
    median = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("sizes", _QUANTILE_ACCURACY), F.lit(0.5)
    )
    final_aggs = (
        total("rows").alias("total_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("repositories")).alias("unique_repos"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("unique_keys"),
        F.when(total("rows") > 0, median).alias("median_payload_bytes"),
    )
    sketches = {
        name: _group_for_merge(parse_bronze_records({name: df})).agg(*partial_aggs)
        for name, df in bronze.items()
    }
    return stack(
        {name: df.agg(*final_aggs) for name, df in sketches.items()}, "table_name"
    )


def committer_sketches(commits: DataFrame) -> DataFrame:
    """Return the commit count and an HLL sketch of authors per repository and month."""
    return (
        drop_null_keys(commits, "commit_date")
        .groupBy("repo_name", month_of("commit_date").alias("month_start"))
        .agg(
            F.count("*").alias("commits"),
            _distinct_sketch("author_name").alias("authors"),
        )
    )


def committer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct committers per repository-month, repository, month and overall."""
    measures = (
        total("commits").alias("commits"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("committers"),
    )
    return stack(
        {
            level: sketches.groupBy(*keys).agg(*measures)
            for level, keys in _COMMITTER_LEVELS.items()
        },
        "level",
    )


def lead_time_quantiles(pull_requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 pull request resolution hours per language and overall."""
    percentiles = (50, 90, 99)
    resolved = drop_null_keys(
        pull_requests.select("repo_name", resolution_hours().alias("hours")), "hours"
    )
    enriched = lookup(
        resolved, repositories.select("repo_name", "primary_language"), "repo_name"
    )
    # Add a placeholder row with null hours so the total appears even if no pull requests were resolved.
    levels = union_all(
        [
            enriched.withColumn("level", F.explode(F.lit(["language", "total"]))),
            constant_rows(enriched.sparkSession, [("total",)], "level string"),
        ]
    )
    language = F.when(F.col("level") == "language", F.col("primary_language")).alias(
        "primary_language"
    )
    quantiles = F.percentile_approx(
        "hours", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return levels.groupBy("level", language).agg(
        F.count("hours").alias("resolved_prs"),
        *(
            quantiles[index].cast("double").alias(f"p{pct}_hours")
            for index, pct in enumerate(percentiles)
        ),
    )


def heavy_hitters(
    df: DataFrame, dimensions: dict[str, str], min_support: float = 0.01
) -> DataFrame:
    """Return each dimension's values with a relative frequency of at least `min_support`, with estimated counts.

    The threshold is lowered to 75% of `min_support` to avoid false negatives caused by sketch error.
    """
    threshold = 0.75 * min_support
    k = int(1 / threshold) + 1
    num_counters = int(_COUNTERS_PER_HEAVY_HITTER / min_support)

    def call_top_k(step: str, *args: Column | int) -> Column:
        return F.call_function(f"approx_top_k_{step}", *map(F.lit, args))

    partial_aggs = (
        call_top_k("accumulate", F.col(col), num_counters).alias(name)
        for name, col in dimensions.items()
    )
    estimates = {
        name: call_top_k(
            "estimate", call_top_k("combine", F.col(name), num_counters), k
        )
        for name in dimensions
    }
    top_k_structs = (
        F.struct(F.lit(name).alias("dimension"), top_k.alias("top"))
        for name, top_k in estimates.items()
    )
    # Group by a constant so an empty table yields no rows rather than an untyped sketch.
    return (
        _group_for_merge(df)
        .agg(F.count("*").alias("rows"), *partial_aggs)
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("all_rows"), F.array(*top_k_structs).alias("dimensions")
        )
        .select("all_rows", F.inline("dimensions"))
        .select("all_rows", "dimension", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("all_rows"))
        .select(
            "dimension",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )
