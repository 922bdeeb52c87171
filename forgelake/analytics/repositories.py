"""Repository history, reconstructed from bronze snapshots that the dimension table does not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import month_of
from forgelake.models import staging
from forgelake.operators.joins import as_of_join
from forgelake.operators.rows import drop_null_keys, latest_per_key
from forgelake.operators.timelines import detect_changes
from forgelake.scratch import materialize

VERSIONED_COLUMNS = ("repo_id", "owner_name", "description", "primary_language")


def build_snapshots_per_load(bronze: DataFrame) -> DataFrame:
    """Build a separate `stg_repositories` snapshot for each load, identified by `staged_at`."""
    return staging.stg_repositories(staging.latest_repositories(bronze, "ingested_at"))


def history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension keyed by `repo_name`, adding a version when a versioned column changes."""
    return detect_changes(
        snapshots, "repo_name", "staged_at", VERSIONED_COLUMNS
    ).select(
        "repo_name",
        F.col("change_no").alias("version"),
        *VERSIONED_COLUMNS,
        F.col("staged_at").alias("valid_from"),
        F.col("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"),
    )


def star_growth(snapshots: DataFrame) -> DataFrame:
    """Return stars and forks from each month's last snapshot, with the change since the previous observed month."""
    valid_snapshots = drop_null_keys(snapshots, "stars_count").withColumn(
        "month_start", month_of("staged_at")
    )
    window = Window.partitionBy("repo_name").orderBy("month_start")
    deltas = (
        F.try_subtract(f"{metric}_count", F.lag(f"{metric}_count").over(window)).alias(
            f"{metric}_gained"
        )
        for metric in ("stars", "forks")
    )
    return latest_per_key(
        valid_snapshots, ["repo_name", "month_start"], ["staged_at"]
    ).select(
        "repo_name",
        "month_start",
        "stars_count",
        "forks_count",
        F.lag("month_start").over(window).alias("previous_month"),
        *deltas,
    )


def join_state_as_of_creation(
    pull_requests: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each pull request to its repository's star and open issue counts as of the time it was opened."""
    metrics = snapshots.select(
        "repo_name",
        F.col("staged_at").alias("snapshot_at"),
        "stars_count",
        "open_issues_count",
    )
    prs = pull_requests.select("pr_id", "repo_name", "created_at")
    return as_of_join(
        prs, materialize(metrics), "repo_name", "created_at", "snapshot_at"
    )
