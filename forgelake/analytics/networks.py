"""Graph analytics on repositories connected by shared commits and contributors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.analytics.contributors import human_commit_counts
from forgelake.functions.numbers import safe_divide
from forgelake.operators.graphs import connected_components, pagerank
from forgelake.operators.joins import lookup
from forgelake.operators.pairs import find_multi_item_overlaps, count_shared_items
from forgelake.operators.rows import drop_null_keys, latest_per_key
from forgelake.scratch import materialize

INFLUENCE_ITERATIONS = 15


def _distinct_repo_commits(commit_snapshots: DataFrame) -> DataFrame:
    """Deduplicate by SHA and repository. `is_credited` flags the repository staging attributes the commit to."""
    order_cols = ["ingested_at", "ingestion_date"]
    valid_snapshots = drop_null_keys(commit_snapshots, "commit_sha").select(
        "commit_sha", "repo_name", *order_cols
    )
    repo_commits = materialize(
        latest_per_key(valid_snapshots, ["commit_sha", "repo_name"], order_cols)
    )
    credited = latest_per_key(repo_commits, ["commit_sha"], [*order_cols, "repo_name"])
    joined = lookup(
        repo_commits,
        credited.select("commit_sha", F.col("repo_name").alias("credited")),
        "commit_sha",
    )
    is_credited = F.col("repo_name") == F.col("credited")
    return materialize(
        joined.select("commit_sha", "repo_name", is_credited.alias("is_credited"))
    )


def shared_commits(commit_snapshots: DataFrame) -> DataFrame:
    """Count shared commits per repository pair, and how many of them are credited to each repository."""
    pairs = count_shared_items(
        _distinct_repo_commits(commit_snapshots),
        "repo_name",
        "commit_sha",
        "is_credited",
    )
    return pairs.toDF("repo_a", "repo_b", "shared_commits", "credited_a", "credited_b")


def fork_families(commit_snapshots: DataFrame) -> DataFrame:
    """Group forks, mirrors and renamed repositories into connected components by shared commits."""
    edges = _distinct_repo_commits(commit_snapshots)
    repo_counts = edges.groupBy("repo_name").agg(
        F.count("*").alias("own_commits"), F.count_if("is_credited").alias("credited")
    )
    labelled = repo_counts.join(
        connected_components(edges, "repo_name", "commit_sha"), "repo_name", "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "repo_name"))
    )
    # Each SHA is credited to exactly one repository, so summing `credited` gives the family's distinct SHA count.
    families = members.groupBy("component").agg(
        F.min("repo_name").alias("family_name"),
        F.count("*").alias("family_size"),
        F.sum("credited").alias("family_commits"),
    )
    return lookup(members, families, "component").select(
        "repo_name", "family_name", "family_size", "family_commits", "own_commits"
    )


def contributor_overlap(activity: DataFrame) -> DataFrame:
    """Return repository pairs that share at least two accounts, with their Jaccard similarity."""
    repo_accounts = materialize(activity.select("repo_name", "account").distinct())
    jaccard = safe_divide("shared", F.col("size_a") + F.col("size_b") - F.col("shared"))
    pairs = find_multi_item_overlaps(repo_accounts, "repo_name", "account").withColumn(
        "jaccard", jaccard
    )
    return pairs.toDF(
        "repo_a", "repo_b", "shared_accounts", "accounts_a", "accounts_b", "jaccard"
    )


def compute_pagerank(
    commits: DataFrame, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Compute PageRank on the bipartite author-repository graph, with edges weighted by commit count."""
    edges = human_commit_counts(commits).select(
        F.concat(F.lit("author:"), "author_name").alias("a"),
        F.concat(F.lit("repository:"), "repo_name").alias("b"),
        F.col("commits").alias("weight"),
    )
    parts = F.split("node", ":", 2)
    return pagerank(edges, iterations).select(
        parts[0].alias("node_type"), parts[1].alias("node_name"), "score"
    )
