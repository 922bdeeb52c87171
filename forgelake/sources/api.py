"""Request building and response validation for the code-hosting API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.entities import ENTITIES
from forgelake.session import use_small_batches
from forgelake.sources.task_records import is_json

RESPONSE_SCHEMA = "response_id long, entity string, repo_name string, fetched_at timestamp, status_code int, body string"

# Path suffix after `/repos/OWNER/NAME` for each entity. List endpoints fetch a single page of recent records.
ENDPOINTS = {
    "repositories": "",
    "commits": "/commits?per_page=200",
    "pull_requests": "/pulls?state=all&per_page=200",
}


def build_requests(tracked_repos_df: DataFrame) -> DataFrame:
    """Build one `(entity, repo_name, request_path)` row per entity and distinct tracked repository name."""
    endpoints = F.create_map(
        *(F.lit(text) for pair in ENDPOINTS.items() for text in pair)
    )
    encoded_name = F.replace(
        F.replace(F.url_encode("repo_name"), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )
    return (
        tracked_repos_df.select("repo_name")
        .distinct()
        .select("repo_name", F.explode(endpoints).alias("entity", "endpoint"))
        .select(
            "entity",
            "repo_name",
            F.concat(F.lit("/repos/"), encoded_name, "endpoint").alias("request_path"),
        )
    )


def with_rejection_reason(responses_df: DataFrame) -> DataFrame:
    """Add a `refusal` column with the rejection reason, or null if the response is valid for landing."""
    use_small_batches(responses_df.sparkSession)
    rejection_reason = (
        F.when(~F.col("entity").isin(*ENTITIES), "unknown_entity")
        .when(F.col("status_code") >= 400, "http_error")
        .when(~is_json(F.col("body")), "invalid_json")
    )
    return responses_df.withColumn("refusal", rejection_reason)
