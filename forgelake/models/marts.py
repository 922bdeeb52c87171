"""Gold layer: a star schema with two dimensions and two fact tables, plus an overview mart for dashboards.

`within` lists extra grouping and join keys, present in all inputs, that let one DataFrame hold multiple versions
of a model.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forgelake.functions.numbers import rounded_ratio
from forgelake.functions.text import surrogate_key, text_length
from forgelake.functions.times import (
    audit_timestamp,
    date_of,
    day_of_week,
    hour_of,
    hours_between,
)
from forgelake.models.staging import UNKNOWN_ACCOUNT, UNKNOWN_AUTHOR
from forgelake.operators.joins import (
    full_outer_merge,
    lookup,
    rollup_join,
    broadcast_or_salted_lookup,
)
from forgelake.operators.rows import exclude_sentinel, zero_fill


def resolved_at() -> Column:
    """Return a pull request's merge timestamp, falling back to its close timestamp."""
    return F.coalesce("merged_at", "closed_at")


def resolution_hours() -> Column:
    """Return the whole hours from a pull request's creation to its resolution. Bad data can make this negative."""
    return hours_between("created_at", resolved_at())


def filter_known_author_commits(commits: DataFrame) -> DataFrame:
    """Return the commits with a known author."""
    return exclude_sentinel(commits, "author_name", UNKNOWN_AUTHOR)


def filter_known_author_pull_requests(pull_requests: DataFrame) -> DataFrame:
    """Return the pull requests with a known author, renaming `author_username` to `author_name`."""
    filtered_df = exclude_sentinel(pull_requests, "author_username", UNKNOWN_ACCOUNT)
    return filtered_df.withColumnRenamed("author_username", "author_name")


def with_repo_id(
    facts: DataFrame, repositories: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Look up `repo_id` by repository name. Orphaned facts with no matching repository are kept with a null id."""
    return lookup(
        facts,
        repositories.select(*within, "repo_name", "repo_id"),
        *within,
        "repo_name",
    )


def _facts_with_repo_id(
    facts: DataFrame, fact_key: str, repositories: DataFrame, is_stored: bool
) -> DataFrame:
    """Look up `repo_id`, choosing the join strategy based on whether the inputs are materialized.

    Materialized inputs are cheap to count, so the lookup is broadcast if small and hot repositories are salted
    otherwise. Counting a view would parse its payloads twice, so views rely on AQE skew join handling instead.
    """
    if is_stored:
        return broadcast_or_salted_lookup(
            facts,
            repositories.select("repo_name", "repo_id"),
            "repo_name",
            F.col(fact_key),
        )
    return with_repo_id(facts, repositories)


def commit_author_rollup(commits: DataFrame) -> DataFrame:
    return (
        filter_known_author_commits(commits)
        .groupBy("author_name")
        .agg(
            F.max("author_email").alias("author_email"),
            F.count("*").alias("total_commits"),
            F.min("commit_date").alias("first_commit_at"),
            F.max("commit_date").alias("last_commit_at"),
        )
    )


def pr_author_rollup(pull_requests: DataFrame) -> DataFrame:
    return (
        filter_known_author_pull_requests(pull_requests)
        .groupBy("author_name")
        .agg(
            F.count("*").alias("total_prs"),
            F.min("created_at").alias("first_pr_at"),
            F.max("created_at").alias("last_pr_at"),
        )
    )


def _group_by_repo_id(
    df: DataFrame,
    repositories: DataFrame,
    within: Sequence[str],
    measures: Sequence[Column],
    *extra_keys: str
) -> GroupedData:
    """Group fact or staging rows by repository id. `measures` must support re-aggregating their own output.

    Staging rows have no id yet, so they are pre-aggregated by repository name and `extra_keys` before the lookup.
    Otherwise, a hot repository's narrow rows would compress so well that Spark would not detect the join skew.
    """
    if "repo_id" not in df.columns:
        df = with_repo_id(
            df.groupBy(*within, "repo_name", *extra_keys).agg(*measures),
            repositories,
            within,
        )
    return df.groupBy(*within, "repo_id")


def repo_commit_rollup(
    commits: DataFrame, repositories: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate commit metrics per repository.

    Spark first groups by repository and author, which spreads a hot repository across tasks.
    """
    commit_date = F.col("commit_date")
    measures_df = commits.withColumns(
        {
            "total_commits": F.lit(1),
            "earliest_commit": commit_date,
            "latest_commit": commit_date,
        }
    )
    measures = (
        F.sum("total_commits").alias("total_commits"),
        F.min("earliest_commit").alias("earliest_commit"),
        F.max("latest_commit").alias("latest_commit"),
    )
    grouped = _group_by_repo_id(
        measures_df, repositories, within, measures, "author_name"
    )
    return grouped.agg(
        measures[0],
        F.count_distinct("author_name").alias("distinct_committers"),
        *measures[1:],
    )


def pull_request_measures() -> dict[str, Column]:
    """Return the additive measures that each pull request contributes to its repository's totals."""
    hours = resolution_hours()
    return {
        "total_prs": F.lit(1),
        "merged_prs_count": F.col("is_merged").cast("int"),
        "open_prs_count": F.col("state").eqNullSafe("open").cast("int"),
        "resolved_prs": hours.isNotNull().cast("int"),
        "hours": hours,
    }


def with_avg_resolution_hours(totals_df: DataFrame) -> DataFrame:
    """Add the average resolution time, computed from whole hours and including pull requests closed unmerged."""
    avg_hours = rounded_ratio(F.col("hours"), F.col("resolved_prs"), 2)
    return totals_df.withColumn("avg_pr_resolution_hours", avg_hours).drop("hours")


def repo_pr_rollup(
    pull_requests: DataFrame, repositories: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    measures = pull_request_measures()
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    return with_avg_resolution_hours(
        _group_by_repo_id(
            pull_requests.withColumns(measures), repositories, within, sum_exprs
        ).agg(*sum_exprs)
    )


def dim_repositories(repositories: DataFrame) -> DataFrame:
    """Return the current state of each repository. A renamed repository appears once per name, with the same id."""
    return repositories.drop("repository_name")


def dim_authors(
    commits: DataFrame, pull_requests: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per contributor. Commit author names and pull request logins are merged only on exact match."""
    authors = full_outer_merge(
        commit_author_rollup(commits), pr_author_rollup(pull_requests), "author_name"
    )
    return build_author_dimension(authors, as_of)


def build_author_dimension(
    authors: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the contributor dimension from per-author measures."""
    return zero_fill(authors, "total_commits", "total_prs").select(
        surrogate_key("author_name").alias("author_id"),
        "author_name",
        "author_email",
        "total_commits",
        "total_prs",
        (F.col("total_commits") + F.col("total_prs")).alias("total_contributions"),
        "first_commit_at",
        "last_commit_at",
        "first_pr_at",
        "last_pr_at",
        audit_timestamp(as_of).alias("mart_created_at"),
    )


def fct_commits(
    commits: DataFrame, repositories: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Enrich commits with the repository id, the UTC date, hour and weekday, and the message length."""
    return _facts_with_repo_id(commits, "commit_sha", repositories, is_stored).select(
        "commit_sha",
        "repo_id",
        "repo_name",
        "author_name",
        "author_email",
        "commit_date",
        date_of("commit_date").alias("commit_date_day"),
        hour_of("commit_date").alias("commit_hour"),
        day_of_week("commit_date").alias("commit_day_of_week"),
        text_length("commit_message").alias("commit_message_length"),
        "commit_message",
        "staged_at",
    )


def fct_pull_requests(
    pull_requests: DataFrame, repositories: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Enrich pull requests with the repository id and the resolution time in hours."""
    attribute_columns = pull_requests.drop("pr_id", "staged_at").columns
    return _facts_with_repo_id(pull_requests, "pr_id", repositories, is_stored).select(
        "pr_id",
        "repo_id",
        *attribute_columns,
        resolution_hours().alias("resolution_time_hours"),
        "staged_at",
    )


def mart_repository_overview(
    repositories: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    as_of: datetime | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute popularity and activity metrics for each repository.

    Repository names that share an id report the same facts, and orphaned facts are excluded.
    `commits` and `pull_requests` are the fact tables, or the staging rows if the facts are not materialized.
    """
    rollups = [
        repo_commit_rollup(commits, repositories, within),
        repo_pr_rollup(pull_requests, repositories, within),
    ]
    return build_overview_rows(repositories, rollups, as_of, within)


def build_overview_rows(
    repositories: DataFrame,
    rollups: Sequence[DataFrame],
    as_of: datetime | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the overview from measures aggregated by repository id."""
    measures = (
        "total_commits",
        "distinct_committers",
        "total_prs",
        "merged_prs_count",
        "open_prs_count",
        "avg_pr_resolution_hours",
    )
    return zero_fill(
        rollup_join(repositories, rollups, [*within, "repo_id"]), *measures
    ).select(
        *within,
        "repo_id",
        "repo_name",
        "full_name",
        "owner_name",
        "primary_language",
        "stars_count",
        "forks_count",
        "open_issues_count",
        *measures,
        "earliest_commit",
        "latest_commit",
        audit_timestamp(as_of).alias("mart_generated_at"),
    )
