"""Clustering of commit authors by time-of-day and weekend activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.times import hour_of, is_weekend
from forgelake.models.marts import filter_known_author_commits
from forgelake.operators.rows import drop_null_keys
from forgelake.scratch import materialize

MIN_COMMITS = 10
NUM_SEGMENTS = 5

_BUCKET_HOURS = 4
_HOUR_BUCKETS = {
    f"from_{hour:02d}h_share": hour for hour in range(0, 24, _BUCKET_HOURS)
}
PROFILE_COLUMNS = (*_HOUR_BUCKETS, "weekend_share")


def build_author_profiles(
    commits: DataFrame, min_commits: int = MIN_COMMITS
) -> DataFrame:
    """Compute commit shares per four-hour UTC bucket and on weekends for each author with at least `min_commits`."""
    hour = hour_of("commit_date")
    period_filters = {
        name: hour.between(start, start + _BUCKET_HOURS - 1)
        for name, start in _HOUR_BUCKETS.items()
    }
    period_filters["weekend_share"] = is_weekend("commit_date")
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in period_filters.items()
    )
    return (
        drop_null_keys(filter_known_author_commits(commits), "commit_date")
        .groupBy("author_name")
        .agg(F.count("*").alias("commits"), *shares)
        .filter(F.col("commits") >= min_commits)
    )


def cluster_profiles(
    author_profiles: DataFrame, num_clusters: int = NUM_SEGMENTS
) -> DataFrame:
    """Run k-means on the profiles and add a zero-based `cluster` column."""
    vectors = VectorAssembler(
        inputCols=list(PROFILE_COLUMNS), outputCol="features"
    ).transform(materialize(author_profiles))
    if vectors.isEmpty():
        return author_profiles.withColumn("cluster", F.lit(0))
    model = KMeans(k=num_clusters, predictionCol="cluster", seed=0).fit(vectors)
    return model.transform(vectors).drop("features")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    means = (F.avg(name).alias(name) for name in PROFILE_COLUMNS)
    return clustered.groupBy("cluster").agg(F.count("*").alias("authors"), *means)
