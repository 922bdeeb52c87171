"""Queries that run each job on a data directory, write to a scratch warehouse and read back the results."""

from datetime import date, datetime
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.numbers import total
from forgelake.functions.times import utc_midnight
from forgelake.lake import Warehouse, open_lake
from forgelake.models.catalog import GOLD, MODELS, with_upstream
from forgelake.operators.joins import diff_by_key, full_outer_merge
from forgelake.operators.rows import stack, union_all, zero_fill
from forgelake.plans.build import build
from forgelake.plans.elt import run_elt
from forgelake.plans.maintenance import compact_bronze, replay_overview
from forgelake.plans.refresh import refresh
from forgelake.plans.rollback import roll_back_loads
from forgelake.plans.serve import serve_models
from forgelake.scratch import materialize, scratch_database, scratch_folder
from forgelake.session import run_concurrently

# Defaults for a 2024 export: the next load timestamp, the starts of the last two months, the dates of the
# bad loads and the quarter boundaries.
LOAD_STAMP = utc_midnight(date(2025, 1, 3))
BATCH_START = utc_midnight(date(2024, 12, 1))
FIRST_BUILD_END = utc_midnight(date(2024, 11, 1))
BAD_LOAD_DAYS = (date(2024, 3, 25), date(2024, 11, 11), date(2024, 12, 30))
QUARTER_ENDS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1), date(2025, 1, 1))

_LANDING_KEY_COLUMNS = ["entity", "ingestion_date", "repo_key"]
_BATCH_ID = "latest-loads"


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models and count the published rows and distinct keys of each."""
    warehouse = Warehouse.scratch(spark)
    build(warehouse, bronze=open_lake(spark, data_dir).read_bronze()).raise_on_failure()
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.count("*").alias("total_rows"),
            F.count_distinct(model.identifier).alias("distinct_keys"),
        )
        for name, model in MODELS.items()
    )


def _read_served_models(spark: SparkSession, database: str) -> DataFrame:
    """Return a materialized summary of the current contents of each model's view."""

    def summarize_model(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        null_col = F.lit(None)
        contributions = (
            total(F.col("total_commits") + F.col("total_prs"))
            if "total_prs" in df.columns
            else null_col
        )
        return df.agg(
            F.count("*").alias("total_rows"),
            F.count_distinct(MODELS[name].identifier).alias("distinct_keys"),
            contributions.cast("long").alias("contributions"),
            (F.max("staged_at") if "staged_at" in df.columns else null_col)
            .cast("timestamp")
            .alias("last_staged_at"),
        )

    return materialize(stack({name: summarize_model(name) for name in MODELS}, "model"))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze and return the row counts per load before and after."""
    original = open_lake(spark, data_dir).read_bronze()
    compacted = Warehouse.scratch(spark)
    compact_bronze(original, compacted)
    load_keys = ("table_name", "ingested_at")
    before = (
        stack(original, "table_name")
        .groupBy(*load_keys)
        .agg(F.count("*").alias("rows_before"))
    )
    after = (
        stack(compacted.read_bronze(), "table_name")
        .groupBy(*load_keys)
        .agg(F.count("*").alias("rows_after"))
    )
    return zero_fill(full_outer_merge(before, after, *load_keys), "rows_after")


def warehouse_replay_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: tuple[date, ...] = QUARTER_ENDS
) -> DataFrame:
    """Return the repository overview measures at the start of each of `as_of_dates`."""
    return replay_overview(
        open_lake(spark, data_dir).read_bronze(), as_of_dates
    ).select(
        "as_of",
        "repo_name",
        "repo_id",
        "stars_count",
        "total_commits",
        "distinct_committers",
        "total_prs",
        "merged_prs_count",
        "open_prs_count",
        "avg_pr_resolution_hours",
    )


def _build_and_refresh(
    spark: SparkSession, data_dir: str, model: str, batch_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build a model from the loads before `batch_start`, merge in the remaining loads and return both versions."""
    bronze = open_lake(spark, data_dir).read_bronze()
    warehouse = Warehouse.scratch(spark)
    is_historical = F.col("ingested_at") < batch_start
    history = {name: df.filter(is_historical) for name, df in bronze.items()}
    build(warehouse, with_upstream([model]), bronze=history).raise_on_failure()
    before = warehouse.read(model)
    refresh(
        warehouse,
        {name: df.filter(~is_historical) for name, df in bronze.items()},
        _BATCH_ID,
        [model],
    )
    return before, warehouse.read(model)


def _measure_or_zero(side: str, column: str) -> Column:
    return F.coalesce(F.col(side)[column], F.lit(0))


def stg_pull_requests_upsert(
    spark: SparkSession, data_dir: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Upsert the latest loads into the staged pull requests and label each row as inserted, updated or kept."""
    before, after = _build_and_refresh(
        spark, data_dir, "stg_pull_requests", batch_start
    )
    previous_ts = F.col("old_stamp")
    action = (
        F.when(previous_ts.isNull(), "inserted")
        .when(previous_ts < F.col("staged_at"), "updated")
        .otherwise("kept")
    )
    timestamps_df = before.select("pr_id", F.col("staged_at").alias("old_stamp"))
    return after.join(timestamps_df, "pr_id", "left").select(
        *after.columns, action.alias("action")
    )


def dim_repositories_merge(
    spark: SparkSession, data_dir: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Merge the latest loads into the repository dimension and report the merge action per repository name."""
    before, after = _build_and_refresh(spark, data_dir, "dim_repositories", batch_start)
    return diff_by_key(before, after, "repo_name", ignore=["staged_at"]).select(
        "repo_name",
        "action",
        F.coalesce("after.repo_id", "before.repo_id").alias("repo_id"),
        F.col("before.stars_count").alias("stars_before"),
        F.col("after.stars_count").alias("stars_after"),
    )


def fct_commits_incremental(
    spark: SparkSession, data_dir: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Merge the latest loads into the commit fact table and summarize the changes by commit date."""
    before, after = _build_and_refresh(spark, data_dir, "fct_commits", batch_start)
    existing_commits = before.select("commit_sha", F.lit(True).alias("was_known"))
    combined_df = stack(
        {"before": before, "after": after.join(existing_commits, "commit_sha", "left")},
        "side",
    )
    is_after = F.col("side") == "after"
    return combined_df.groupBy("commit_date_day").agg(
        F.count_if(~is_after).alias("commits_before"),
        F.count_if(is_after).alias("commits_after"),
        F.count_if(is_after & F.col("was_known").isNull()).alias("new_commits"),
        F.count_if(is_after & F.col("repo_id").isNull()).alias("orphans_after"),
    )


def dim_authors_refresh(
    spark: SparkSession, data_dir: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Merge the latest loads into the author dimension and return the authors that changed."""
    before, after = _build_and_refresh(spark, data_dir, "dim_authors", batch_start)
    changes = diff_by_key(before, after, "author_name", ignore=["mart_created_at"])
    return changes.filter(F.col("action") != "unchanged").select(
        F.coalesce("after.author_id", "before.author_id").alias("author_id"),
        "author_name",
        "action",
        _measure_or_zero("before", "total_commits").alias("commits_before"),
        _measure_or_zero("after", "total_commits").alias("commits_after"),
        _measure_or_zero("before", "total_prs").alias("prs_before"),
        _measure_or_zero("after", "total_prs").alias("prs_after"),
    )


def mart_overview_refresh(
    spark: SparkSession, data_dir: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Merge the latest loads into the overview and return the measure deltas for each changed repository."""
    before, after = _build_and_refresh(
        spark, data_dir, "mart_repository_overview", batch_start
    )
    measures = {
        "stars_change": "stars_count",
        "commits_change": "total_commits",
        "committers_change": "distinct_committers",
        "prs_change": "total_prs",
        "merged_change": "merged_prs_count",
        "open_change": "open_prs_count",
    }
    delta_columns = (
        F.try_subtract(
            _measure_or_zero("after", column), _measure_or_zero("before", column)
        ).alias(name)
        for name, column in measures.items()
    )
    changes = diff_by_key(before, after, "repo_name", ignore=["mart_generated_at"])
    return changes.filter(F.col("action") != "unchanged").select(
        "repo_name", "action", *delta_columns
    )
