"""Entry points that run each analytics query against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.analytics import (
    aliases,
    commits,
    contributors,
    identities,
    networks,
    pull_requests,
    repositories,
)
from forgelake.lake import Lake, Warehouse, open_lake
from forgelake.models.staging import commit_snapshots, pull_request_snapshots


def _repository_states(lake: Lake) -> DataFrame:
    return repositories.build_snapshots_per_load(lake.read("raw_repositories"))


def _contributions(lake: Lake) -> DataFrame:
    return contributors.contributions(
        *lake.read_all("stg_commits", "stg_pull_requests")
    )


def dim_repositories_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 repository dimension, write it to `target` and return it."""
    table = Warehouse.at(spark, target).result(
        "dim_repositories_history", "repo_name", "version"
    )
    table.replace(repositories.history(_repository_states(open_lake(spark, data_dir))))
    return table.read()


def star_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly star and fork counts and growth per repository."""
    return repositories.star_growth(_repository_states(open_lake(spark, data_dir)))


def pr_repository_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pull request to its repository's snapshot as of the time it was opened."""
    lake = open_lake(spark, data_dir)
    return repositories.join_state_as_of_creation(
        lake.read("stg_pull_requests"), _repository_states(lake)
    )


def pr_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles per repository."""
    return pull_requests.lead_time_percentiles(
        open_lake(spark, data_dir).read("stg_pull_requests")
    )


def pr_throughput_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests opened and resolved per repository and week, with the running backlog."""
    return pull_requests.weekly_throughput(
        open_lake(spark, data_dir).read("stg_pull_requests")
    )


def open_pr_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's open pull requests by age bucket as of the latest load."""
    lake = open_lake(spark, data_dir)
    last_ingested_at = lake.read("raw_pull_requests").agg(F.max("ingested_at")).scalar()
    return pull_requests.aging(lake.read("stg_pull_requests"), last_ingested_at)


def pr_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's status changes across successive loads."""
    bronze = open_lake(spark, data_dir).read("raw_pull_requests")
    return pull_requests.state_transitions(pull_request_snapshots(bronze))


def first_time_author_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes of authors' first and subsequent pull requests per repository."""
    return pull_requests.first_time_outcomes(
        open_lake(spark, data_dir).read("stg_pull_requests")
    )


def pr_merge_commit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each merged pull request to its merge commit."""
    lake = open_lake(spark, data_dir)
    return pull_requests.link_merge_commits(
        lake.detail("stg_pull_requests"), lake.read("stg_commits")
    )


def commit_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit message statistics per repository."""
    return commits.message_profile(open_lake(spark, data_dir).read("stg_commits"))


def commit_activity_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily commits per repository, with rolling totals and active author counts."""
    return commits.rolling_activity(open_lake(spark, data_dir).read("stg_commits"))


def commit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's commits, splitting on more than two hours of inactivity."""
    return commits.working_sessions(open_lake(spark, data_dir).read("stg_commits"))


def commit_first_parent_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's root and depth in its first-parent chain."""
    return commits.first_parent_depth(open_lake(spark, data_dir).detail("stg_commits"))


def top_contributors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active contributors per repository."""
    return contributors.top_contributors_per_repository(
        _contributions(open_lake(spark, data_dir))
    )


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bus factor and other contributor concentration metrics per repository."""
    return contributors.concentration(open_lake(spark, data_dir).read("stg_commits"))


def contributor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new contributors."""
    return contributors.retention_cohorts(_contributions(open_lake(spark, data_dir)))


def shared_commit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs that share commits, with the number that staging credits to each."""
    return networks.shared_commits(
        commit_snapshots(open_lake(spark, data_dir).read("raw_commits"))
    )


def repository_fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories connected by shared commits into fork families."""
    return networks.fork_families(
        commit_snapshots(open_lake(spark, data_dir).read("raw_commits"))
    )


def repo_contributor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs with overlapping contributor accounts."""
    lake = open_lake(spark, data_dir)
    activity = contributors.account_activity(
        lake.detail("stg_commits"), lake.detail("stg_pull_requests")
    )
    return networks.contributor_overlap(activity)


def contribution_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors and repositories by PageRank on the author-repository graph."""
    return networks.compute_pagerank(open_lake(spark, data_dir).read("stg_commits"))


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contributor names into identities by shared email addresses and logins."""
    lake = open_lake(spark, data_dir)
    return identities.identity_clusters(
        lake.detail("stg_commits"), lake.read("stg_pull_requests")
    )


def author_alias_matching(
    spark: SparkSession, data_dir: str, min_score: float = aliases.MIN_SCORE
) -> DataFrame:
    """Suggest logins for commit author names not already linked to one by email address or account."""
    lake = open_lake(spark, data_dir)
    return aliases.suggest_aliases(
        lake.detail("stg_commits"), lake.read("stg_pull_requests"), min_score
    )
