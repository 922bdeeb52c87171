"""Popularity-based repository recommendations, boosted for owners an account already contributes to.

An account belongs to one group (the `circle` column) per owner of its repositories, plus a global group. A
repository's score is a weighted sum, over its owner group and the global group, of the share of the group's
accounts that contribute to it times the share of this account's repositories that are in the group.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.numbers import safe_divide
from forgelake.learning.regression import ModelStore
from forgelake.operators.joins import lookup, salted_lookup
from forgelake.operators.ranking import with_position
from forgelake.operators.rows import repeat_rows, stack, top_per_key
from forgelake.scratch import materialize

NUM_RECOMMENDATIONS = 5

# Owner names never contain a slash, so this cannot collide with an owner group.
_GLOBAL_GROUP = "/"

# Weight of an owner group relative to the global group.
_OWNER_WEIGHT = 1 / 3


def _repo_owner() -> Column:
    return F.substring_index("repo_name", "/", 1)


def _generate_candidates(memberships: DataFrame, top_k: int) -> DataFrame:
    """Return scored `(account, repo_name)` pairs guaranteed to include each account's `top_k` new repositories.

    Within a group, score order follows popularity. An account with n repositories in a group therefore only needs
    the group's top n + `top_k`, so candidates scale with memberships rather than accounts times repositories.
    """
    group_memberships = memberships.withColumn(
        "circle", F.explode(F.array(_repo_owner(), F.lit(_GLOBAL_GROUP)))
    )
    repo_counts = materialize(
        group_memberships.groupBy("account", "circle").agg(F.count("*").alias("stake"))
    )
    popularity = group_memberships.groupBy("circle", "repo_name").agg(
        F.count("*").alias("accounts")
    )
    rankings = with_position(popularity, "circle", "accounts", "repo_name")
    rank_slots = repeat_rows(repo_counts, F.col("stake") + top_k, "position")
    rank_slots, rankings = (
        df.withColumn("place", F.struct("circle", "position"))
        for df in (rank_slots, rankings)
    )
    candidates = salted_lookup(
        rank_slots.select("account", "place"),
        rankings,
        "place",
        F.col("account"),
        "inner",
    )
    candidates = candidates.select("account", "repo_name", "accounts")
    unseen_candidates = candidates.distinct().join(
        memberships, ["account", "repo_name"], "left_anti"
    )

    accounts = repo_counts.filter(F.col("circle") == _GLOBAL_GROUP).select(
        "account", F.col("stake").alias("repositories")
    )
    group_sizes = repo_counts.groupBy("circle").agg(F.count("*").alias("circle_size"))
    affinity = (
        _OWNER_WEIGHT * F.col("stake") / F.col("repositories") / F.col("circle_size")
    )
    affinities = lookup(
        lookup(repo_counts, accounts, "account"), group_sizes, "circle"
    ).select("account", "circle", affinity.alias("pull"))
    score = F.col("accounts") * (
        safe_divide(F.lit(1), accounts.agg(F.count("*")).scalar())
        + F.zeroifnull("pull")
    )
    scored = lookup(
        unseen_candidates.withColumn("circle", _repo_owner()),
        affinities,
        "account",
        "circle",
    )
    return scored.select("account", "repo_name", "accounts", score.alias("score"))


def _hit_rates(
    recommendations: dict[str, DataFrame], holdout: DataFrame
) -> dict[str, float | None]:
    """Return each list's hit rate: the share of `holdout` accounts that joined a repository it recommended."""
    outcomes = holdout.join(
        stack(recommendations, "list"), ["account", "repo_name"], "left"
    ).groupBy("account")
    hits = outcomes.agg(
        *(
            F.bool_or(F.col("list").eqNullSafe(name)).cast("int").alias(name)
            for name in recommendations
        )
    )
    return (
        hits.agg(
            F.count("*").alias("accounts"),
            *(F.avg(name).alias(name) for name in recommendations)
        )
        .first()
        .asDict()
    )


def recommend(
    activity: DataFrame,
    cutoff: datetime,
    store: ModelStore,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the `top_k` repositories per account, excluding those it contributed to before `cutoff`.

    Also reports the hit rate on later activity, alongside that of a most-popular baseline.
    """
    first_activity = materialize(
        activity.groupBy("account", "repo_name").agg(F.min("made_at").alias("since"))
    )
    memberships = first_activity.filter(F.col("since") < cutoff).drop("since")
    candidates = materialize(_generate_candidates(memberships, top_k))
    recommended, baseline = (
        top_per_key(
            candidates, ["account"], [F.desc(sort_col), F.asc("repo_name")], top_k
        )
        for sort_col in ("score", "accounts")
    )
    known_accounts = memberships.select("account").distinct()
    holdout = lookup(
        first_activity.filter(F.col("since") >= cutoff),
        known_accounts,
        "account",
        how="left_semi",
    )
    store.report(
        _hit_rates(
            {"hit_rate": recommended, "hit_rate_of_most_popular": baseline}, holdout
        )
    )
    return recommended.select(
        F.col("account").alias("login"), "position", "repo_name", "score"
    )
