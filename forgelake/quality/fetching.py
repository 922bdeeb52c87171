"""API fetch audits: response outcomes and pending requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.times import date_of
from forgelake.operators.rows import zero_fill
from forgelake.sources.api import build_requests, with_rejection_reason

_OUTCOMES = ("usable", "rate_limited", "not_found", "other_errors", "unusable_bodies")


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests by outcome, and repositories where every attempt failed, per entity and UTC day."""
    status = F.col("status_code")
    outcome = (
        F.when(F.col("refusal").isNull(), "usable")
        .when(
            (status == 429)
            | ((status == 403) & F.lower("body").contains("rate limit")),
            "rate_limited",
        )
        .when(status == 404, "not_found")
        .when(status >= 400, "other_errors")
        .otherwise("unusable_bodies")
    )
    return (
        with_rejection_reason(responses)
        .withColumn("outcome", outcome)
        .groupBy("entity", date_of("fetched_at").alias("fetch_day"), "repo_name")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
        .groupBy("entity", "fetch_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("requests", *_OUTCOMES)),
            F.count("*").alias("repositories"),
            F.count_if(F.col("usable") == 0).alias("unanswered_repositories"),
        )
    )


def fetch_plan(tracked_repos: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every request for the tracked repositories, with its attempt count and last success time.

    A request is due unless it got a usable response on the UTC day of the latest fetch. Sending only the due
    requests resumes an interrupted run without spending API quota on completed ones.
    """
    history = (
        with_rejection_reason(responses)
        .groupBy("entity", "repo_name")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(F.col("refusal").isNull(), F.col("fetched_at"))).alias(
                "last_success_at"
            ),
        )
    )
    latest_day = responses.agg(F.max(date_of("fetched_at"))).scalar()
    is_due = F.col("last_success_at").isNull() | (
        date_of("last_success_at") < latest_day
    )
    planned_requests = build_requests(tracked_repos).join(
        history, ["entity", "repo_name"], "left"
    )
    return zero_fill(planned_requests, "attempts").withColumn("is_due", is_due)
