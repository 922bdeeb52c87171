"""Identity resolution for author names in the contributor dimension."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.models.marts import (
    filter_known_author_commits,
    filter_known_author_pull_requests,
)
from forgelake.operators.graphs import connected_components
from forgelake.operators.joins import lookup
from forgelake.operators.rows import drop_null_keys, union_all
from forgelake.scratch import materialize

# Prefixes of system default email addresses, which do not identify an individual.
SHARED_MAILBOXES = ("root@", "nobody@")


def normalize_personal_email(email: Column) -> Column:
    """Trim and ASCII-lowercase an email address, returning null if it is empty or a shared mailbox."""
    address = F.translate(F.trim(email), ascii_uppercase, ascii_lowercase)
    return F.when(
        (address != "") & ~address.rlike(f"^(?:{'|'.join(SHARED_MAILBOXES)})"), address
    )


def _build_identity_edges(signatures: DataFrame) -> DataFrame:
    """Build `(author_name, link)` edges connecting each name to its login and to names with the same email."""
    name = F.col("author_name")
    account = F.nullif(F.col("account"), F.lit(""))
    email_key = F.concat(
        F.lit("email:"), normalize_personal_email(F.col("author_email"))
    )
    account_key = F.concat(F.lit("account:"), account)
    edges = (
        F.struct(node.alias("author_name"), link_key.alias("link"))
        for node, link_key in (
            (name, email_key),
            (name, account_key),
            (account, account_key),
        )
    )
    return drop_null_keys(
        signatures.filter(name != "").select(F.inline(F.array(*edges))), "link"
    )


def identity_clusters(latest_commits: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Cluster author names that are transitively connected by shared email addresses or logins.

    Each cluster is labelled with its lexicographically smallest name and has a name count and contribution total.
    """
    signatures = materialize(
        filter_known_author_commits(latest_commits)
        .groupBy("author_name", "author_email", "account")
        .count()
    )
    pr_authors = filter_known_author_pull_requests(pull_requests).select(
        "author_name", F.lit(1).alias("count")
    )
    authors = (
        union_all([signatures, pr_authors])
        .groupBy("author_name")
        .agg(F.sum("count").alias("contributions"))
    )
    labelled = authors.join(
        connected_components(_build_identity_edges(signatures), "author_name", "link"),
        "author_name",
        "left",
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "author_name"))
    )
    identities = members.groupBy("component").agg(
        F.min("author_name").alias("identity_name"),
        F.count("*").alias("identity_names"),
        F.sum("contributions").alias("identity_contributions"),
    )
    return lookup(members, identities, "component").drop("component", "contributions")
