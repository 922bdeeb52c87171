"""Rankings and aggregates over the gold models. All rankings are global."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.numbers import safe_divide, total
from forgelake.functions.times import day_of_week, hour_of
from forgelake.models.marts import repo_pr_rollup
from forgelake.operators.joins import lookup
from forgelake.operators.ranking import with_rank
from forgelake.operators.rows import drop_null_keys, latest_per_key, stack, zero_fill
from forgelake.scratch import materialize


def gold_audit(overview: DataFrame) -> DataFrame:
    """Return activity and lead time per repository, ordered by star count descending."""
    columns = (
        "repo_name",
        "primary_language",
        "stars_count",
        "total_commits",
        "total_prs",
        "merged_prs_count",
        "avg_pr_resolution_hours",
    )
    ranked = with_rank(
        materialize(overview.select(*columns)),
        "stars_count",
        "position",
        rank_nulls=True,
    )
    return ranked.select("position", *columns).orderBy("position", "repo_name")


def popularity(repositories: DataFrame) -> DataFrame:
    """Rank repositories by star count and by fork count."""
    columns = ("repo_name", "primary_language", "stars_count", "forks_count")
    repo_stats = materialize(repositories.select(*columns))
    ranked = with_rank(
        with_rank(repo_stats, "stars_count", "star_rank"), "forks_count", "fork_rank"
    )
    return ranked.withColumn(
        "forks_per_star", safe_divide("forks_count", "stars_count")
    )


def lead_time(repositories: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Rank repositories by mean PR resolution time, fastest first. Those with no resolved PRs are left unranked."""
    measures = (
        "total_prs",
        "merged_prs_count",
        "resolved_prs",
        "avg_pr_resolution_hours",
    )
    pr_stats = lookup(
        repositories, repo_pr_rollup(pull_requests, repositories), "repo_id"
    ).select("repo_name", *measures)
    ranked = with_rank(
        materialize(pr_stats), "avg_pr_resolution_hours", "speed_rank", descending=False
    )
    return zero_fill(ranked, *measures)


def contributor_activity(authors: DataFrame) -> DataFrame:
    """Rank contributors by combined commits and pull requests, and compute their share of the total."""
    author_stats = materialize(
        authors.select(
            "author_name", "total_commits", "total_prs", "total_contributions"
        )
    )
    grand_total = author_stats.agg(F.sum("total_contributions")).scalar()
    ranked = with_rank(author_stats, "total_contributions", "activity_rank")
    return ranked.withColumn(
        "contribution_share", safe_divide("total_contributions", grand_total)
    )


def commit_distribution(commits: DataFrame) -> DataFrame:
    """Count dated commits by repository, weekday and hour. Each window partition has at most 168 rows."""
    hourly_counts = (
        drop_null_keys(commits, "commit_date")
        .groupBy(
            "repo_name",
            day_of_week("commit_date").alias("commit_day_of_week"),
            hour_of("commit_date").alias("commit_hour"),
        )
        .agg(F.count("*").alias("commits"))
    )
    return hourly_counts.withColumn(
        "repo_share",
        safe_divide("commits", F.sum("commits").over(Window.partitionBy("repo_name"))),
    )


def language_owner_rollup(overview: DataFrame) -> DataFrame:
    """Aggregate by language, by owner and overall. Renamed repositories are deduplicated by maximum `repo_name`."""
    sum_columns = {
        "stars": "stars_count",
        "commits": "total_commits",
        "prs": "total_prs",
        "merged_prs": "merged_prs_count",
    }
    deduplicated = latest_per_key(overview, ["repo_id"], ["repo_name"])
    repo_stats = materialize(
        deduplicated.select("primary_language", "owner_name", *sum_columns.values())
    )
    groups = {
        "language": repo_stats.groupBy(F.col("primary_language").alias("group_name")),
        "owner": repo_stats.groupBy(F.col("owner_name").alias("group_name")),
        "total": repo_stats.groupBy(),
    }
    measures = [
        F.count("*").alias("repositories"),
        *(total(column).alias(name) for name, column in sum_columns.items()),
    ]
    rollup = stack(
        {level: grouped.agg(*measures) for level, grouped in groups.items()}, "level"
    )
    return rollup.withColumn("merge_rate", safe_divide("merged_prs", "prs"))
