"""Match commit author names to logins when no email address or account links them.

Logins are often derived from names: `Ada Quill` signs up as `ada-quill`, `aquill` or `quill42`. Each author
name and email address is expanded into spelling variants, which are joined to the variants of each login.
Matches within a shared repository are weighted higher than global matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.analytics.identities import identity_clusters, normalize_personal_email
from forgelake.functions.text import is_bot, plain_lower
from forgelake.models.marts import (
    filter_known_author_commits,
    filter_known_author_pull_requests,
)
from forgelake.operators.joins import lookup
from forgelake.operators.rows import top_per_key
from forgelake.scratch import materialize

# Match weight for each variant type, and the multiplier for matches without a shared repository.
NAME_VARIANT_WEIGHTS = {
    "whole_name": 1.0,
    "initial_and_surname": 0.85,
    "surname": 0.75,
    "first_word": 0.55,
}
CROSS_REPO_WEIGHT = 0.7

MIN_SCORE = 0.5

_GLOBAL_SCOPE = "anywhere"


def _name_variants(text: Column) -> Column:
    """Return an array of `(kind, spelling)` variants of a name, login or email local part."""
    tokens = F.regexp_extract_all(
        F.translate(plain_lower(text), "'’", ""), F.lit(r"\p{L}+"), 0
    )
    first = F.get(tokens, 0)
    last = F.when(F.size(tokens) > 1, F.try_element_at(tokens, F.lit(-1)))
    variants = {
        "whole_name": F.array_join(tokens, ""),
        "initial_and_surname": F.concat(F.substring(first, 1, 1), last),
        "surname": last,
        "first_word": F.when(last.isNotNull(), first),
    }
    return F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), expr.alias("spelling"))
            for kind, expr in variants.items()
        )
    )


def _build_blocking_keys(
    authors: DataFrame, text: Column, *extra_cols: str
) -> DataFrame:
    """Build weighted `(scope, spelling)` blocking keys for each author, per repository and globally."""
    weight = F.coalesce(
        *(
            F.when(F.col("kind") == kind, weight)
            for kind, weight in NAME_VARIANT_WEIGHTS.items()
        )
    )
    scopes = F.array(F.concat(F.lit("in:"), "repo_name"), F.lit(_GLOBAL_SCOPE))
    return (
        authors.select(
            "author_name", "repo_name", *extra_cols, F.inline(_name_variants(text))
        )
        .filter(F.col("spelling") != "")
        .select(
            "author_name",
            *extra_cols,
            F.explode(scopes).alias("scope"),
            "spelling",
            "kind",
            weight.alias("weight")
        )
        .distinct()
    )


def _extract_match_inputs(signatures: DataFrame) -> DataFrame:
    """Unpivot author names and email local parts into `source` and `text` rows with a `trust` weight.

    A name used with many distinct local parts is more likely to belong to several people. As that count grows,
    `trust` decays quickly for each local part and slowly for the name itself.
    """
    local_part = F.substring_index(
        normalize_personal_email(F.col("author_email")), "@", 1
    )
    signatures = signatures.filter(F.trim("author_name") != "").withColumn(
        "mailbox", local_part
    )
    mailbox_counts = signatures.groupBy("author_name").agg(
        F.count_distinct("mailbox").alias("mailboxes")
    )
    with_counts = lookup(signatures, mailbox_counts, "author_name").withColumn(
        "name", F.col("author_name")
    )
    inputs = with_counts.unpivot(
        ["author_name", "repo_name", "mailboxes"], ["name", "mailbox"], "source", "text"
    )
    decay = 1 / F.sqrt(F.greatest("mailboxes", F.lit(1)))
    return inputs.withColumn(
        "trust", F.when(F.col("source") == "name", (1 + decay) / 2).otherwise(decay)
    )


def find_best_login_matches(
    signatures: DataFrame, logins: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the best login for each commit author name, with a `score` from 0 to 1 and the match evidence.

    `signatures` has `author_name`, `author_email` and `repo_name`; `logins` has `author_name` and `repo_name`.
    Logins are reduced to the best candidate per blocking key to avoid a many-to-many join. The score is scaled
    by that candidate's share of the key's total weight, so ambiguous variants fall below `min_score`.
    """
    name_keys = _build_blocking_keys(
        _extract_match_inputs(signatures), F.col("text"), "source", "trust"
    )
    best_logins = (
        _build_blocking_keys(logins, F.col("author_name"))
        .filter(F.col("kind") != "first_word")
        .groupBy("scope", "spelling")
        .agg(
            F.max(F.struct("weight", F.col("author_name").alias("login"))).alias(
                "best"
            ),
            F.sum("weight").alias("all_weights"),
        )
    )
    is_same_repo = F.col("scope") != _GLOBAL_SCOPE
    base_score = (
        F.col("trust")
        * F.least("weight", "best.weight")
        * F.col("best.weight")
        / F.col("all_weights")
    )
    matches = lookup(name_keys, best_logins, "scope", "spelling", how="inner").select(
        "author_name",
        "best.login",
        (base_score * F.when(is_same_repo, 1.0).otherwise(CROSS_REPO_WEIGHT)).alias(
            "score"
        ),
        "source",
        F.col("kind").alias("form"),
        "spelling",
        is_same_repo.alias("shares_repository"),
    )
    order_by = [
        F.desc("score"),
        F.asc("login"),
        F.desc("source"),
        F.asc("form"),
        F.asc("spelling"),
    ]
    return top_per_key(
        matches.filter(F.col("score") >= min_score), ["author_name"], order_by, 1
    ).drop("position")


def suggest_aliases(
    latest_commits: DataFrame, pull_requests: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Suggest a pull request login for each commit author name whose identity cluster has none."""
    commits = materialize(
        latest_commits.select(
            "author_name", "author_email", "account", "repo_name"
        ).distinct()
    )
    pr_authors = materialize(
        pull_requests.select("author_username", "repo_name").distinct()
    )
    is_human = ~is_bot(F.col("author_name"))
    logins = filter_known_author_pull_requests(pr_authors).filter(is_human)

    identities = materialize(
        identity_clusters(commits, pr_authors).select("author_name", "identity_name")
    )
    with_login = identities.join(
        logins.select("author_name").distinct(), "author_name", "left_semi"
    )
    unlinked = lookup(
        identities,
        with_login.select("identity_name").distinct(),
        "identity_name",
        how="left_anti",
    )
    signatures = lookup(
        filter_known_author_commits(commits).filter(is_human),
        unlinked,
        "author_name",
        how="left_semi",
    )
    return find_best_login_matches(materialize(signatures), logins, min_score)
