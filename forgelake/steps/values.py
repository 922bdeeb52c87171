"""Pipeline steps that compute derived columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions import text, times
from forgelake.lake import open_lake
from forgelake.models import marts
from forgelake.models.staging import UNKNOWN_AUTHOR
from forgelake.operators.payloads import (
    is_wrapped,
    payload,
    unwrapped_text,
    with_payload,
)
from forgelake.profiling.tables import MESSAGE_PREVIEW_LENGTH


def _project_bronze_rows(
    spark: SparkSession, data_dir: str, table: str, **columns: Column
) -> DataFrame:
    parsed_df = with_payload(open_lake(spark, data_dir).read(table))
    return parsed_df.withColumns(columns).select("repo_name", "ingested_at", *columns)


def _project_commits(
    spark: SparkSession, data_dir: str, source_column: str, **columns: Column
) -> DataFrame:
    return (
        open_lake(spark, data_dir)
        .read("stg_commits")
        .select("commit_sha", source_column)
        .withColumns(columns)
    )


def json_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository payload as plain JSON text, unwrapping double-encoded payloads."""
    return _project_bronze_rows(
        spark,
        data_dir,
        "raw_repositories",
        is_wrapped=is_wrapped(),
        json_text=unwrapped_text(),
    )


def json_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the language and owner from each repository payload. Non-scalar values become null."""
    language = payload()["language"].text()
    owner = payload()["owner.login"].text()
    return _project_bronze_rows(
        spark, data_dir, "raw_repositories", language=language, owner_login=owner
    )


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the topics of each repository payload as compact JSON."""
    return _project_bronze_rows(
        spark, data_dir, "raw_repositories", topics=payload()["topics"].serialized()
    )


def safe_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository payload's star count as raw text and as an integer."""
    stars = payload()["stargazers_count"]
    return _project_bronze_rows(
        spark,
        data_dir,
        "raw_repositories",
        written=stars.text(),
        stars_count=stars.integer(),
    )


def safe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit payload's date as raw text and as a timestamp."""
    date = payload()["commit.author.date"]
    return _project_bronze_rows(
        spark, data_dir, "raw_commits", written=date.text(), commit_date=date.time()
    )


def fallback_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit payload's name and login, and the author name coalesced from them."""
    name = payload()["commit.author.name"].text()
    login = payload()["author.login"].text()
    author_name = text.coalesce_with_default(name, login, default=UNKNOWN_AUTHOR)
    return _project_bronze_rows(
        spark,
        data_dir,
        "raw_commits",
        signed_name=name,
        login=login,
        author_name=author_name,
    )


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request payload's raw merge time, flagging it as merged if the value is not null."""
    raw_merged_at = payload()["merged_at"].text()
    return _project_bronze_rows(
        spark,
        data_dir,
        "raw_pull_requests",
        written=raw_merged_at,
        is_merged=raw_merged_at.isNotNull(),
    )


def date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each commit."""
    return _project_commits(
        spark, data_dir, "commit_date", commit_date_day=times.date_of("commit_date")
    )


def hour_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of each commit."""
    return _project_commits(
        spark, data_dir, "commit_date", commit_hour=times.hour_of("commit_date")
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC day of the week of each commit (1 = Sunday)."""
    return _project_commits(
        spark,
        data_dir,
        "commit_date",
        commit_day_of_week=times.day_of_week("commit_date"),
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit message with its length in code points."""
    return _project_commits(
        spark,
        data_dir,
        "commit_message",
        commit_message_length=text.text_length("commit_message"),
    )


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit message with its truncated preview."""
    preview = text.text_preview(F.col("commit_message"), MESSAGE_PREVIEW_LENGTH)
    return _project_commits(spark, data_dir, "commit_message", message_preview=preview)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the contributor dimension's surrogate key from each commit's author name."""
    return _project_commits(
        spark, data_dir, "author_name", author_id=text.surrogate_key("author_name")
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each repository's staging time and the audit timestamp a model built now would have."""
    repositories_df = open_lake(spark, data_dir).read("dim_repositories")
    return repositories_df.select(
        "repo_name", "staged_at", times.audit_timestamp(as_of).alias("generated_at")
    )


def hours_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole hours between each pull request's creation and its last update."""
    timestamps_df = (
        open_lake(spark, data_dir)
        .read("stg_pull_requests")
        .select("pr_id", "created_at", "updated_at")
    )
    return timestamps_df.withColumn(
        "hours", times.hours_between("created_at", "updated_at")
    )


def resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's resolution time and the three timestamps it is derived from."""
    pull_requests_df = open_lake(spark, data_dir).read("stg_pull_requests")
    hours = marts.resolution_hours().alias("resolution_time_hours")
    return pull_requests_df.select(
        "pr_id", "created_at", "merged_at", "closed_at", hours
    )
