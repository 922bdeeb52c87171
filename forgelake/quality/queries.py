"""Queries that run data quality checks and audits against a data directory."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.times import utc_midnight
from forgelake.lake import ViewLake, Lake, Warehouse, open_lake
from forgelake.models import staging as models
from forgelake.models.catalog import MODELS
from forgelake.operators.rows import stack, union_all
from forgelake.quality import fetching, ingestion, staging
from forgelake.quality.checks import NotNull, Relationships, Unique, evaluate
from forgelake.quality.declarations import EXTRA_CHECKS, read_declarations
from forgelake.quality.suite import CHECKS, PULL_REQUEST_STATES

# The default assumes a 2024 export whose fact tables lag by one month.
FACTS_BUILT_AT = utc_midnight(date(2024, 12, 1))

_STAGING_MODELS = ("stg_repositories", "stg_commits", "stg_pull_requests")
_JOIN_KEYS = ("repo_id", "repo_name", "author_name", "author_username")


def _open_lake_for_checks(spark: SparkSession, data_dir: str) -> Lake:
    """Open the lake and reuse staging, which all models depend on, pruned to checked columns and gold join keys."""
    return open_lake(spark, data_dir).reuse(
        _STAGING_MODELS, {*_JOIN_KEYS, *(check.column for check in CHECKS)}
    )


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each of the 23 built-in checks."""
    return evaluate(CHECKS, _open_lake_for_checks(spark, data_dir).read).drop(
        "failing_rows"
    )


def declared_checks(
    spark: SparkSession, data_dir: str, paths: Sequence[str | Path] = (EXTRA_CHECKS,)
) -> DataFrame:
    """Evaluate the checks declared in the given YAML files against models or bronze tables."""
    return evaluate(
        read_declarations(paths), open_lake(spark, data_dir).reuse(_STAGING_MODELS).read
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in raw commits, raw pull requests and staged repositories."""
    lake = open_lake(spark, data_dir)
    relations = {
        "raw_commits": models.commit_snapshots(lake.read("raw_commits")),
        "raw_pull_requests": models.pull_request_snapshots(
            lake.read("raw_pull_requests")
        ),
        "stg_repositories": lake.read("stg_repositories"),
    }
    checks = (
        Unique("raw_commits", "commit_sha"),
        Unique("raw_pull_requests", "pr_id"),
        Unique("stg_repositories", "repo_id"),
    )
    return union_all(
        check.violations(relations.get).select(
            F.lit(check.model).alias("relation"),
            F.col("value").cast("string"),
            "occurrences",
        )
        for check in checks
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a built-in not-null check, such as facts with an unknown repository."""
    lake = _open_lake_for_checks(spark, data_dir)
    return union_all(
        check.violations(lake.read).withColumns(
            {
                "model": F.lit(check.model),
                "column_name": F.lit(check.column),
                "row_key": F.col(MODELS[check.model].identifier).cast("string"),
            }
        )
        for check in CHECKS
        if isinstance(check, NotNull)
    ).select("model", "column_name", "row_key", "repo_name")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests and repositories for each state other than `open` and `closed`."""
    return (
        PULL_REQUEST_STATES.violations(open_lake(spark, data_dir).read)
        .groupBy("state")
        .agg(
            F.count("*").alias("pull_requests"),
            F.count_distinct("repo_name").alias("repositories"),
        )
    )


def check_relationships(
    spark: SparkSession, data_dir: str, facts_built_at: datetime = FACTS_BUILT_AT
) -> DataFrame:
    """Find fact rows as of `facts_built_at` whose `repo_id` is missing from the current repository dimension."""
    current_lake = open_lake(spark, data_dir).reuse(["stg_repositories"], _JOIN_KEYS)
    historical_lake = ViewLake(
        spark,
        lambda name: current_lake.read(name).filter(
            F.col("ingested_at") < facts_built_at
        ),
    )
    historical_lake.reuse(["stg_repositories"], _JOIN_KEYS)

    def read_table(name: str) -> DataFrame:
        return (
            current_lake.read(name)
            if name == "dim_repositories"
            else historical_lake.read(name)
        )

    return union_all(
        check.violations(read_table).select(
            F.lit(check.model).alias("model"),
            F.col(MODELS[check.model].identifier).cast("string").alias("row_key"),
            "repo_id",
            "repo_name",
        )
        for check in CHECKS
        if isinstance(check, Relationships)
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily API outcomes, including rate limits, errors and repositories with no usable response."""
    return fetching.fetch_outcomes(open_lake(spark, data_dir).read("api_responses"))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the API requests for all tracked repositories and flag those still due."""
    return fetching.fetch_plan(
        *open_lake(spark, data_dir).read_all("tracked_repositories", "api_responses")
    )


def repo_path_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tracked repository names for path key collisions and round-trip mismatches."""
    return ingestion.path_key_audit(
        open_lake(spark, data_dir).read("tracked_repositories")
    )


def ingestion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bronze data as fresh, stale or missing for each repository and entity."""
    lake = open_lake(spark, data_dir)
    return ingestion.coverage(lake.read("tracked_repositories"), lake.read_bronze())


def load_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and reloaded records in each load batch."""
    return ingestion.batch_profile(open_lake(spark, data_dir).read_bronze())


def commit_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent commits that were never loaded."""
    return ingestion.find_missing_parents(
        open_lake(spark, data_dir).detail("stg_commits")
    )


def staging_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine bronze rows rejected by staging, overwriting the quarantine table in `target`."""
    quarantine = Warehouse.at(spark, target).result("staging_rejects")
    quarantine.replace(
        staging.find_rejected_rows(open_lake(spark, data_dir).read_bronze())
    )
    return quarantine.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile commit and pull request row counts between bronze and the overview."""
    lake = open_lake(spark, data_dir)
    fact_bronze = lake.read_bronze(["raw_commits", "raw_pull_requests"])
    return staging.reconcile_row_counts(fact_bronze, lake.read("stg_repositories"))


def dedup_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits and pull requests with conflicting snapshots in their latest load batch."""
    lake = open_lake(spark, data_dir)
    commits = models.stg_commits(models.commit_snapshots(lake.read("raw_commits")))
    pull_requests = models.stg_pull_requests(
        models.pull_request_snapshots(lake.read("raw_pull_requests"))
    )
    conflicts = {
        "raw_commits": staging.find_tie_conflicts(commits, "commit_sha"),
        "raw_pull_requests": staging.find_tie_conflicts(pull_requests, "pr_id"),
    }
    return stack(conflicts, "table_name")


def pr_stale_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull requests with a more recently updated snapshot in bronze than in staging."""
    bronze = open_lake(spark, data_dir).read("raw_pull_requests")
    return staging.find_stale_pull_requests(models.pull_request_snapshots(bronze))


def pr_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pull requests with inconsistent state and timestamps."""
    return staging.find_lifecycle_violations(
        open_lake(spark, data_dir).read("stg_pull_requests")
    )
