"""Entry points that run the models on a data directory. Models and metrics are stored in the `target` warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgelake.analytics.contributors import account_activity
from forgelake.functions.times import utc_midnight
from forgelake.lake import Warehouse, open_lake
from forgelake.learning import activity, pull_requests, recommendations, work_patterns
from forgelake.learning.regression import ModelStore
from forgelake.learning.topics import NUM_TOPICS, monthly_topic_distribution

# Default train/test cutoff. Holds out the last four months of a 2024 export.
CUTOFF = utc_midnight(date(2024, 9, 1))


def pr_merge_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Predict the merge probability of each pull request opened since the cutoff."""
    store = ModelStore(Warehouse.at(spark, target), "pr_merge")
    return pull_requests.predict_merges(
        open_lake(spark, data_dir).detail("stg_pull_requests"), cutoff, store
    )


def pr_resolution_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Predict the resolution time, in hours, of each pull request opened since the cutoff."""
    store = ModelStore(Warehouse.at(spark, target), "pr_resolution_time")
    latest_prs = open_lake(spark, data_dir).detail("stg_pull_requests")
    return pull_requests.predict_resolution_times(latest_prs, cutoff, store)


def open_pr_outlook(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each open pull request's merge probability and remaining time using the models saved in `target`."""
    warehouse = Warehouse.at(spark, target)
    stores = (ModelStore(warehouse, name) for name in ("pr_merge", "pr_waiting_time"))
    return pull_requests.score_open_pull_requests(
        open_lake(spark, data_dir).detail("stg_pull_requests"), *stores
    )


def contributor_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Predict the churn probability of each recently active author as of the cutoff."""
    store = ModelStore(Warehouse.at(spark, target), "contributor_churn")
    return activity.predict_churn(
        open_lake(spark, data_dir).read("stg_commits"), cutoff, store
    )


def commit_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Forecast each repository's commit count for the four weeks starting at the cutoff."""
    store = ModelStore(Warehouse.at(spark, target), "commit_volume")
    return activity.forecast_volume(
        open_lake(spark, data_dir).read("stg_commits"), cutoff, store
    )


def repository_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Recommend five repositories per account, excluding those it contributed to before the cutoff."""
    lake = open_lake(spark, data_dir)
    store = ModelStore(Warehouse.at(spark, target), "recommendations")
    contributions = account_activity(
        lake.detail("stg_commits"), lake.detail("stg_pull_requests")
    )
    return recommendations.recommend(contributions, cutoff, store)


def contributor_work_pattern_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster regular commit authors into five segments by time of day and weekend activity."""
    clustered = work_patterns.cluster_profiles(
        work_patterns.build_author_profiles(
            open_lake(spark, data_dir).read("stg_commits")
        )
    )
    Warehouse.at(spark, target).result("work_patterns", "cluster").replace(
        work_patterns.summarize_clusters(clustered)
    )
    return clustered.select("author_name", "commits", "weekend_share", "cluster")


def commit_message_topics(
    spark: SparkSession, data_dir: str, topics: int = NUM_TOPICS
) -> DataFrame:
    """Extract topics from commit messages and return each repository's monthly topic distribution."""
    return monthly_topic_distribution(
        open_lake(spark, data_dir).read("stg_commits"), topics
    )
