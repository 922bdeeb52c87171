"""Commit message, activity, session and ancestry analytics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.numbers import safe_divide
from forgelake.functions.text import text_length
from forgelake.functions.times import date_of
from forgelake.models.marts import filter_known_author_commits
from forgelake.operators.ancestry import trace_roots
from forgelake.operators.ranking import cumulative_histogram, percentile
from forgelake.operators.rows import drop_null_keys
from forgelake.operators.timelines import sessionize

SESSION_GAP = timedelta(hours=2)


def message_profile(commits: DataFrame) -> DataFrame:
    """Compute message length statistics and counts of blank and multi-line messages per repository."""
    message = F.col("commit_message")
    length_histogram = cumulative_histogram(
        commits.withColumn("length", text_length(message)),
        ["repo_name"],
        "length",
        F.count_if(message.isNull() | ~message.rlike(r"[^ \t\r\n]")).alias("blank"),
        F.count_if(message.contains("\n")).alias("multi_line"),
    )
    return length_histogram.groupBy("repo_name").agg(
        F.sum("occurrences").alias("commits"),
        F.sum("blank").alias("blank_messages"),
        F.sum("multi_line").alias("multi_line_messages"),
        safe_divide(
            F.sum(F.col("length") * F.col("occurrences")), F.max("population")
        ).alias("avg_length"),
        percentile("length", 50).alias("median_length"),
        F.max("length").alias("max_length"),
    )


def rolling_activity(commits: DataFrame) -> DataFrame:
    """Compute daily, 7-day and 28-day commit counts and 28-day distinct authors per repository and active day.

    Distinct authors are counted without collecting sets. Each author-day emits +1 on that day and -1 on the
    author's next active day or after 28 days, whichever is first. The running sum of these deltas is exact.
    """
    day = F.col("commit_day")
    next_active_day = F.lead(day).over(
        Window.partitionBy("repo_name", "author_name").orderBy(day)
    )
    author_days = (
        drop_null_keys(commits, "commit_date")
        .groupBy("repo_name", "author_name", date_of("commit_date").alias("commit_day"))
        .agg(F.count("*").alias("commits"))
        .withColumn("leaves", F.least(next_active_day, F.date_add(day, 28)))
    )
    deltas = F.array(
        F.struct(day, "commits", F.lit(1).alias("authors")),
        F.struct(
            F.col("leaves").alias("commit_day"),
            F.lit(0).alias("commits"),
            F.lit(-1).alias("authors"),
        ),
    )
    daily_totals = (
        author_days.select("repo_name", F.inline(deltas))
        .groupBy("repo_name", day)
        .agg(F.sum("commits").alias("commits"), F.sum("authors").alias("authors"))
    )
    window = Window.partitionBy("repo_name").orderBy(F.unix_date(day))
    return daily_totals.select(
        "repo_name",
        day,
        "commits",
        *(
            F.sum("commits")
            .over(window.rangeBetween(1 - days, 0))
            .alias(f"commits_{days}d")
            for days in (7, 28)
        ),
        F.sum("authors").over(window).alias("authors_28d"),
    ).filter(F.col("commits") > 0)


def working_sessions(commits: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each author's commits across repositories, splitting on inactivity longer than `gap`."""
    dated_commits = drop_null_keys(filter_known_author_commits(commits), "commit_date")
    sessions = sessionize(dated_commits, "author_name", "commit_date", "repo_name", gap)
    return sessions.withColumnsRenamed({"events": "commits", "places": "repositories"})


def first_parent_depth(latest_commits: DataFrame) -> DataFrame:
    """Return each commit's oldest loaded first-parent ancestor and its distance, or nulls for a cycle."""
    edges = latest_commits.select(
        "commit_sha",
        "repo_name",
        "commit_date",
        F.get("parent_shas", 0).alias("parent"),
    )
    with_roots = trace_roots(
        edges, "commit_sha", "parent", near=["repo_name", "commit_date"]
    )
    return with_roots.drop("parent", "commit_date").withColumnRenamed(
        "root", "root_sha"
    )
