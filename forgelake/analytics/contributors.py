"""Contributor activity, concentration and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.numbers import integer_divide, safe_divide
from forgelake.functions.text import is_bot
from forgelake.functions.times import month_of
from forgelake.models.marts import (
    filter_known_author_commits,
    filter_known_author_pull_requests,
)
from forgelake.operators.rows import drop_null_keys, stack, top_per_key, union_all
from forgelake.scratch import materialize


def contributions(commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Union known authors' commits and pull requests as `kind`, `repo_name`, `author_name` and `made_at`."""
    dfs_by_kind = {
        "commit": filter_known_author_commits(commits).withColumnRenamed(
            "commit_date", "made_at"
        ),
        "pull_request": filter_known_author_pull_requests(
            pull_requests
        ).withColumnRenamed("created_at", "made_at"),
    }
    return stack(dfs_by_kind, "kind").select(
        "kind", "repo_name", "author_name", "made_at"
    )


def account_activity(
    latest_commits: DataFrame, latest_pull_requests: DataFrame
) -> DataFrame:
    """Union commits and pull requests linked to non-bot accounts as `account`, `repo_name` and `made_at`."""
    sources = ((latest_commits, "commit_date"), (latest_pull_requests, "created_at"))
    activity = union_all(
        df.select("account", "repo_name", F.col(ts_col).alias("made_at"))
        for df, ts_col in sources
    )
    return activity.filter(~is_bot(F.col("account")))


def human_commit_counts(commits: DataFrame) -> DataFrame:
    """Count commits per repository and known author, excluding bots."""
    human_commits = filter_known_author_commits(commits).filter(
        ~is_bot(F.col("author_name"))
    )
    return human_commits.groupBy("repo_name", "author_name").agg(
        F.count("*").alias("commits")
    )


def top_contributors_per_repository(activity: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each repository's `top_n` authors and their share of its activity, given `contributions` rows."""
    author_counts = materialize(
        activity.groupBy("repo_name", "author_name").agg(
            F.count_if(F.col("kind") == "commit").alias("commits"),
            F.count_if(F.col("kind") == "pull_request").alias("prs"),
            F.count("*").alias("contributions"),
        )
    )
    repo_totals = author_counts.groupBy("repo_name").agg(
        F.sum("contributions").alias("total")
    )
    top_authors = top_per_key(
        author_counts,
        ["repo_name"],
        [F.desc("contributions"), F.asc("author_name")],
        top_n,
    )
    return top_authors.join(repo_totals, "repo_name").select(
        "repo_name",
        "position",
        "author_name",
        "commits",
        "prs",
        "contributions",
        safe_divide("contributions", "total").alias("repo_share"),
    )


def concentration(commits: DataFrame) -> DataFrame:
    """Compute the top author's commit share, bus factor and author Herfindahl index per repository.

    The bus factor is the minimum number of authors who account for half of the commits. Authors are bucketed
    by commit count, so a repository with n commits has at most `sqrt(2n)` rows in its window partition.
    """
    per_author = F.col("each")
    num_authors = F.col("authors")
    bucket_commits = F.col("each") * F.col("authors")
    window = Window.partitionBy("repo_name")
    buckets = (
        human_commit_counts(commits)
        .groupBy("repo_name", F.col("commits").alias("each"))
        .agg(F.count("*").alias("authors"))
        .withColumn("total", F.sum(bucket_commits).over(window))
        .withColumn(
            "by_busier",
            F.sum(bucket_commits).over(window.orderBy(per_author.desc()))
            - bucket_commits,
        )
    )
    # Double the shortfall from 50% so the ceiling division uses exact integer arithmetic.
    doubled_shortfall = F.greatest(F.col("total") - 2 * F.col("by_busier"), F.lit(0))
    authors_needed = F.least(
        num_authors,
        integer_divide(doubled_shortfall + 2 * per_author - 1, 2 * per_author),
    )
    share = per_author / F.col("total")
    return buckets.groupBy("repo_name").agg(
        F.sum(bucket_commits).alias("commits"),
        F.sum(num_authors).alias("authors"),
        F.max(share).alias("top_author_share"),
        F.sum(authors_needed).alias("bus_factor"),
        F.sum(num_authors * share * share).alias("concentration"),
    )


def retention_cohorts(activity: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of first contribution."""
    months = (
        drop_null_keys(activity, "made_at")
        .select("author_name", month_of("made_at").alias("month"))
        .distinct()
    )
    counts = (
        months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("author_name"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month")
            .cast("long")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_authors"))
    )
    # Every author is active in their first month, so the maximum active count is the cohort size.
    cohorts = counts.withColumn(
        "cohort_size", F.max("active_authors").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn("retention", safe_divide("active_authors", "cohort_size"))
