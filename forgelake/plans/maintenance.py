"""Maintenance jobs for the bronze history: compaction and point-in-time replay."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import date_of, utc_midnight
from forgelake.lake import Warehouse
from forgelake.models import marts, staging
from forgelake.models.records import BronzeTables
from forgelake.operators.rows import latest_per_key
from forgelake.plans.ingest import import_bronze
from forgelake.scratch import materialize


def deduplicate_payloads(bronze_df: DataFrame) -> DataFrame:
    """Keep the latest row per repository and raw payload, which is the only one staging could select."""
    # The hash is the first key so that the sort rarely has to compare full payloads.
    hashed_df = bronze_df.withColumn("_hash", F.xxhash64("repo_name", "raw_payload"))
    latest_df = latest_per_key(
        hashed_df,
        ["_hash", "repo_name", "raw_payload"],
        ["ingested_at", "ingestion_date"],
    )
    return latest_df.drop("_hash")


def compact_bronze(bronze: BronzeTables, target: Warehouse) -> None:
    """Remove duplicates left by repeated loads and write the tables to the bronze layer of `target`.

    The source tables are not modified. Staging returns the same rows from either copy, but point-in-time replays
    need the originals.
    """
    import_bronze(
        target,
        {name: deduplicate_payloads(df) for name, df in bronze.items()},
        "compacted",
    )


def _get_latest_as_of(
    snapshots: DataFrame, key: str, as_of_dates: list[date]
) -> DataFrame:
    """Return each key's latest snapshot before each of the sorted `as_of_dates`, with the date in `as_of`.

    A snapshot is valid from the first as-of date after its load until the key's next snapshot becomes valid.
    """
    valid_from = F.coalesce(
        *(F.when(date_of("ingested_at") < day, F.lit(day)) for day in as_of_dates)
    )
    eligible_df = snapshots.filter(
        F.col("ingested_at") < utc_midnight(as_of_dates[-1])
    ).withColumn("_since", valid_from)
    versions_df = staging.newest(eligible_df, key, "_since").withColumn(
        "_until", F.lead("_since").over(Window.partitionBy(key).orderBy("_since"))
    )
    as_of, valid_to = F.col("as_of"), F.col("_until")
    return (
        versions_df.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .filter((as_of >= F.col("_since")) & (valid_to.isNull() | (as_of < valid_to)))
        .drop("_since", "_until")
    )


def replay_overview(bronze: BronzeTables, as_of_dates: Collection[date]) -> DataFrame:
    """Reconstruct the repository overview that a build at the start of each of `as_of_dates` would have produced.

    Bronze is parsed once regardless of the number of dates, and nothing is published.
    """
    if not as_of_dates:
        raise ValueError("Name at least one day to replay.")
    as_of_dates = sorted(set(as_of_dates))
    repositories = _get_latest_as_of(
        staging.repository_snapshots(bronze["raw_repositories"]),
        "repo_name",
        as_of_dates,
    )
    commits = _get_latest_as_of(
        staging.commit_snapshots(bronze["raw_commits"]), "commit_sha", as_of_dates
    )
    pull_requests = _get_latest_as_of(
        staging.pull_request_snapshots(bronze["raw_pull_requests"]),
        "pr_id",
        as_of_dates,
    )
    return marts.mart_repository_overview(
        materialize(staging.stg_repositories(repositories)),
        staging.stg_commits(commits),
        staging.stg_pull_requests(pull_requests),
        within=["as_of"],
    ).drop("mart_generated_at")
