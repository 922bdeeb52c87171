"""Aggregates per repository and author, used to refresh authors and the overview without reaggregating history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.models import marts
from forgelake.models.staging import UNKNOWN_ACCOUNT, UNKNOWN_AUTHOR
from forgelake.operators.rollups import MeasureSpec, roll_up
from forgelake.operators.rows import union_all

KEY = ("repo_name", "author_name")

AUTHOR_MEASURES = MeasureSpec(
    sums=("total_commits", "total_prs"),
    least=("first_commit_at", "first_pr_at"),
    greatest=("author_email", "last_commit_at", "last_pr_at"),
)
MEASURES = AUTHOR_MEASURES._replace(
    sums=(
        "total_commits",
        "total_prs",
        "merged_prs_count",
        "open_prs_count",
        "resolved_prs",
        "hours",
    )
)

# Measures that must not be attributed to each placeholder author name.
_UNKNOWN_AUTHOR_MEASURES = {
    UNKNOWN_AUTHOR: (
        "total_commits",
        "author_email",
        "first_commit_at",
        "last_commit_at",
    ),
    UNKNOWN_ACCOUNT: ("total_prs", "first_pr_at", "last_pr_at"),
}


def build_row_measures(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Union staged commits and pull requests, adding each row's contribution to `MEASURES`."""
    commit_date = F.col("commit_date")
    opened_at = F.col("created_at")
    commit_cols = {
        "total_commits": F.lit(1),
        "first_commit_at": commit_date,
        "last_commit_at": commit_date,
    }
    pr_cols = {
        "author_name": F.col("author_username"),
        "first_pr_at": opened_at,
        "last_pr_at": opened_at,
    }
    pr_cols |= marts.pull_request_measures()
    return union_all(
        [commits.withColumns(commit_cols), pull_requests.withColumns(pr_cols)]
    )


def tally(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    return roll_up(build_row_measures(commits, pull_requests), KEY, MEASURES)


def credited(df: DataFrame) -> DataFrame:
    """Null out the row-level or aggregated measures that the contributor dimension ignores for placeholder authors."""
    author = F.col("author_name")
    return df.withColumns(
        {
            name: F.when(author != placeholder, F.col(name))
            for placeholder, names in _UNKNOWN_AUTHOR_MEASURES.items()
            for name in names
        }
    )


def filter_nonzero_rows(df: DataFrame) -> DataFrame:
    """Keep the aggregated rows that have at least one commit or pull request."""
    return df.filter(F.col("total_commits") + F.col("total_prs") > 0)


def build_overview(repositories: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Build the repository overview. `repositories` must include every name for each id it contains."""
    rollup = (
        marts.with_repo_id(aggregates, repositories)
        .groupBy("repo_id")
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES.sums),
            F.count_distinct(
                F.when(F.col("total_commits") > 0, F.col("author_name"))
            ).alias("distinct_committers"),
            F.min("first_commit_at").alias("earliest_commit"),
            F.max("last_commit_at").alias("latest_commit"),
        )
    )
    return marts.build_overview_rows(
        repositories, [marts.with_avg_resolution_hours(rollup)]
    )
