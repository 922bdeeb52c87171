"""Pipeline steps that filter, deduplicate, aggregate, join and sort rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.lake import Lake, open_lake
from forgelake.models import marts, staging
from forgelake.operators import joins, rows
from forgelake.profiling.tables import PREVIEW_ROWS


def _pull_request_snapshots(lake: Lake) -> DataFrame:
    return staging.stg_pull_requests(
        staging.pull_request_snapshots(lake.read("raw_pull_requests"))
    )


def _commit_rollup(lake: Lake) -> DataFrame:
    return marts.repo_commit_rollup(*lake.read_all("stg_commits", "dim_repositories"))


def _pull_request_rollup(lake: Lake) -> DataFrame:
    return marts.repo_pr_rollup(*lake.read_all("stg_pull_requests", "dim_repositories"))


def _activity_by_repository(lake: Lake) -> DataFrame:
    rollups = [_commit_rollup(lake), _pull_request_rollup(lake)]
    joined_df = joins.rollup_join(lake.read("dim_repositories"), rollups, ["repo_id"])
    return joined_df.select(
        "repo_name", "total_commits", "total_prs", "avg_pr_resolution_hours"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every bronze pull request row onto the staging schema, before any filtering."""
    return _pull_request_snapshots(open_lake(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed pull request rows with a non-null ID, including duplicates."""
    return rows.drop_null_keys(
        _pull_request_snapshots(open_lake(spark, data_dir)), "pr_id"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze row for each repository name, even if it has no valid ID."""
    latest_df = open_lake(spark, data_dir).detail("stg_repositories")
    return latest_df.select(
        "repo_name", "ingested_at", "ingestion_date", "payload_md5", "repo_id"
    )


def exclude_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits with a known author, which feed the contributor dimension."""
    return marts.filter_known_author_commits(
        open_lake(spark, data_dir).read("stg_commits")
    ).select("commit_sha", "author_name")


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the repository ID for each commit. Orphan commits get a null ID."""
    commits_df = marts.with_repo_id(
        *open_lake(spark, data_dir).read_all("stg_commits", "stg_repositories")
    )
    return commits_df.select("commit_sha", "repo_name", "repo_id")


def commit_author_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commits by author for the contributor dimension."""
    return marts.commit_author_rollup(open_lake(spark, data_dir).read("stg_commits"))


def pr_author_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pull requests by author for the contributor dimension."""
    return marts.pr_author_rollup(open_lake(spark, data_dir).read("stg_pull_requests"))


def full_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the commit and pull request rollups on author name, leaving nulls where there is no match."""
    rollups = commit_author_rollup(spark, data_dir), pr_author_rollup(spark, data_dir)
    return joins.full_outer_merge(*rollups, "author_name")


def repo_commit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the overview's commit metrics by repository ID. Orphan commits are grouped under a null ID."""
    return _commit_rollup(open_lake(spark, data_dir))


def repo_pr_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, merged and open pull request counts per repository ID."""
    rollup_df = _pull_request_rollup(open_lake(spark, data_dir))
    return rollup_df.select(
        "repo_id", "total_prs", "merged_prs_count", "open_prs_count"
    )


def repo_avg_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average resolution time and resolved pull request count per repository ID."""
    rollup_df = _pull_request_rollup(open_lake(spark, data_dir))
    return rollup_df.select("repo_id", "resolved_prs", "avg_pr_resolution_hours")


def rollup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each repository to its metrics, leaving nulls where it has no fact rows."""
    return _activity_by_repository(open_lake(spark, data_dir))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each repository to its metrics, filling nulls with zero where it has no fact rows."""
    joined_df = _activity_by_repository(open_lake(spark, data_dir))
    return rows.zero_fill(joined_df, *joined_df.drop("repo_name").columns)


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all repositories ordered by stars descending."""
    return (
        open_lake(spark, data_dir)
        .read("dim_repositories")
        .orderBy(F.desc_nulls_last("stars_count"), "repo_name")
    )


def sample_rows(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic sample of staged commits."""
    return rows.sample_rows(
        open_lake(spark, data_dir).read("stg_commits"), count, order=["commit_sha"]
    )
