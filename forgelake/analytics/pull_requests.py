"""Pull request lifecycle metrics. Rows are aggregated before windowing to avoid skew from large repositories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.numbers import safe_divide, total
from forgelake.functions.times import DAY, elapsed_units, week_of
from forgelake.models import staging
from forgelake.models.marts import (
    filter_known_author_pull_requests,
    resolution_hours,
    resolved_at,
)
from forgelake.operators.joins import lookup
from forgelake.operators.ranking import cumulative_histogram, percentile
from forgelake.operators.rows import drop_null_keys
from forgelake.operators.timelines import detect_changes


def lead_time_percentiles(pull_requests: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum resolution hours per repository and merge status."""
    group_cols = ["repo_name", "is_merged"]
    resolved_prs = drop_null_keys(
        pull_requests.withColumn("hours", resolution_hours()), "hours"
    )
    return (
        cumulative_histogram(resolved_prs, group_cols, "hours")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("resolved_prs"),
            *(
                percentile("hours", percent).alias(f"p{percent}_hours")
                for percent in (50, 90, 99)
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def weekly_throughput(pull_requests: DataFrame) -> DataFrame:
    """Count pull requests opened, merged and closed per repository and week, with the end-of-week backlog.

    Resolution timestamps earlier than `created_at` are clamped to it, so the backlog is never negative.
    """
    ended_at = F.when(
        resolved_at().isNotNull(), F.greatest(resolved_at(), "created_at")
    )
    outcome = F.when(F.col("is_merged"), "merged").otherwise("closed_unmerged")
    events = F.array(
        F.struct(
            week_of("created_at").alias("week_start"), F.lit("opened").alias("event")
        ),
        F.struct(week_of(ended_at).alias("week_start"), outcome.alias("event")),
    )
    counts = (
        drop_null_keys(
            drop_null_keys(pull_requests, "created_at").select(
                "repo_name", F.inline(events)
            ),
            "week_start",
        )
        .groupBy("repo_name", "week_start")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "merged", "closed_unmerged")
            )
        )
    )
    delta = F.col("opened") - F.col("merged") - F.col("closed_unmerged")
    return counts.withColumn(
        "backlog",
        F.sum(delta).over(Window.partitionBy("repo_name").orderBy("week_start")),
    )


def aging(pull_requests: DataFrame, as_of: Column) -> DataFrame:
    """Count each repository's open pull requests by age bucket at `as_of`, and identify the oldest."""
    open_prs = pull_requests.filter(F.col("state") == "open").withColumn(
        "age", elapsed_units("created_at", as_of, DAY)
    )
    age = F.col("age")
    oldest = F.min(F.when(age.isNotNull(), F.struct("created_at", "pr_id", "age")))
    return open_prs.groupBy("repo_name").agg(
        F.count("*").alias("open_prs"),
        F.count_if(age < 7).alias("under_7_days"),
        F.count_if(age.between(7, 29)).alias("days_7_to_29"),
        F.count_if(age.between(30, 89)).alias("days_30_to_89"),
        F.count_if(age >= 90).alias("days_90_plus"),
        F.count_if(age.isNull()).alias("unknown_age"),
        oldest["pr_id"].alias("oldest_pr_id"),
        oldest["age"].alias("oldest_age_days"),
    )


def state_transitions(snapshots: DataFrame) -> DataFrame:
    """Return pull request status changes between consecutive loads, including reopenings."""
    state = F.col("state")
    status = (
        F.when(F.col("is_merged"), "merged")
        .when(state.isin("open", "closed"), state)
        .otherwise("other")
    )
    latest_per_load = staging.newest(snapshots, "pr_id", "ingested_at").withColumn(
        "status", status
    )
    return detect_changes(latest_per_load, "pr_id", "ingested_at", ["status"]).select(
        "pr_id",
        "change_no",
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("ingested_at").alias("observed_at"),
    )


def first_time_outcomes(pull_requests: DataFrame) -> DataFrame:
    """Compare merge rate and resolution time for authors' first and subsequent pull requests per repository.

    One aggregation yields each author's first pull request and totals; subtracting gives the subsequent metrics.
    """
    hours = resolution_hours()
    metrics = {
        "prs": F.lit(1),
        "merged_prs": F.col("is_merged").cast("int"),
        "resolved": hours.isNotNull().cast("int"),
        "hours": F.zeroifnull(hours),
    }
    author_stats = (
        drop_null_keys(filter_known_author_pull_requests(pull_requests), "created_at")
        .withColumns(metrics)
        .groupBy("repo_name", "author_name")
        .agg(
            F.min(F.struct("created_at", "pr_id", *metrics)).alias("first"),
            *(total(name).alias(name) for name in metrics),
        )
    )
    is_first = F.col("is_first")
    first = F.col("first")
    sums = (
        F.sum(F.when(is_first, first[name]).otherwise(F.col(name) - first[name])).alias(
            name
        )
        for name in metrics
    )
    return (
        author_stats.withColumn("is_first", F.explode(F.lit([True, False])))
        .groupBy("repo_name", "is_first")
        .agg(*sums)
        .filter(F.col("prs") > 0)
        .select(
            "repo_name",
            "is_first",
            "prs",
            "merged_prs",
            safe_divide("merged_prs", "prs").alias("merge_rate"),
            safe_divide("hours", "resolved").alias("avg_resolution_hours"),
        )
    )


def link_merge_commits(
    latest_pull_requests: DataFrame, commits: DataFrame
) -> DataFrame:
    """Join each merged pull request to its merge commit, regardless of the repository it was staged under."""
    commit_lookup = commits.select(
        F.col("commit_sha").alias("merge_commit_sha"),
        F.col("repo_name").alias("commit_repo"),
        F.col("author_name").alias("commit_author"),
        "commit_date",
    )
    status = (
        F.when(F.col("merge_commit_sha").isNull(), "no_sha")
        .when(F.col("commit_repo").isNull(), "not_loaded")
        .when(F.col("commit_repo") == F.col("repo_name"), "same_repository")
        .otherwise("other_repository")
    )
    return lookup(
        latest_pull_requests.filter("is_merged"), commit_lookup, "merge_commit_sha"
    ).select(
        "pr_id",
        "repo_name",
        "merge_commit_sha",
        status.alias("link_status"),
        "commit_author",
        "commit_date",
    )
