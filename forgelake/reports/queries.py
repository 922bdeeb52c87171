"""Queries that build the dashboard datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.lake import open_lake
from forgelake.reports import dashboard


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and lead time metrics per repository, ordered by stars descending."""
    return dashboard.gold_audit(
        open_lake(spark, data_dir).read("mart_repository_overview")
    )


def repo_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all repositories by stars and forks."""
    return dashboard.popularity(open_lake(spark, data_dir).read("dim_repositories"))


def pr_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all repositories by pull request resolution time."""
    return dashboard.lead_time(
        *open_lake(spark, data_dir).read_all("dim_repositories", "stg_pull_requests")
    )


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contributors by their combined commit and pull request count."""
    return dashboard.contributor_activity(
        open_lake(spark, data_dir).read("dim_authors")
    )


def commit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits by repository, weekday and hour."""
    return dashboard.commit_distribution(open_lake(spark, data_dir).read("stg_commits"))


def language_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the repository overview by language, by owner and overall."""
    return dashboard.language_owner_rollup(
        open_lake(spark, data_dir).read("mart_repository_overview")
    )
