"""Tests for matching author names to logins. All identities are fictional."""

from collections import defaultdict

from pyspark.sql import functions as F

from forgelake.analytics.aliases import find_best_login_matches, suggest_aliases
from forgelake.lake import open_lake
from forgelake.models.marts import filter_known_author_pull_requests
from forgelake.operators.rows import constant_rows
from forgelake.scratch import materialize
from tests.support import collect_rows


def test_suggests_aliases_only_for_unlinked_names_with_unambiguous_match(spark):
    signatures = [
        ("Zoë O'Quill", None, None, "a/one"),
        ("Bram Stovel", "root@host", None, "a/one"),
        ("laptop", "cleo.marsh@home.example", None, "a/one"),
        ("Dana Linked", "dana@work.example", "dl", "a/one"),
        ("D. Linked", "Dana@work.example", None, "a/one"),
        ("Eve Smith", None, None, "a/one"),
        ("tidy[bot]", None, None, "a/one"),
        ("", "cmarsh@other.example", None, "a/one"),
        *(
            ("shared", f"{local_part}@ci.example", None, "a/one")
            for local_part in ("cmarsh", *"abcde")
        ),
    ]
    same_repo_logins = (
        "zoe-oquill",
        "cmarsh",
        "dl",
        "dlinked",
        "tidy-bot",
        "smith1",
        "smith2",
        "smith3",
        "Unknown",
    )
    logins = [
        *((login, "a/one") for login in same_repo_logins),
        ("bstovel42", "a/other"),
    ]
    suggestions_df = suggest_aliases(
        constant_rows(
            spark,
            signatures,
            "author_name string, author_email string, account string, repo_name string",
        ),
        constant_rows(spark, logins, "author_username string, repo_name string"),
    )
    assert sorted(
        collect_rows(
            suggestions_df, "author_name", "login", "source", "shares_repository"
        )
    ) == [
        ("Bram Stovel", "bstovel42", "name", False),
        ("Zoë O'Quill", "zoe-oquill", "name", True),
        ("laptop", "cmarsh", "mailbox", True),
    ]


def test_matches_short_names_and_names_with_many_emails(spark):
    email_counts = {"Kim": 1, "Ada Quill": 6, "Bram Stovel": 200}
    signatures = [
        (name, f"{i}@home.example", "a/one")
        for name, count in email_counts.items()
        for i in range(count)
    ]
    logins = [(login, "a/one") for login in ("kim", "ada-quill", "bram-stovel")]
    matches_df = find_best_login_matches(
        constant_rows(
            spark,
            signatures,
            "author_name string, author_email string, repo_name string",
        ),
        constant_rows(spark, logins, "author_name string, repo_name string"),
    )
    ranked = collect_rows(matches_df.orderBy(F.desc("score")), "author_name", "login")
    assert ranked == [
        ("Kim", "kim"),
        ("Ada Quill", "ada-quill"),
        ("Bram Stovel", "bram-stovel"),
    ]


def test_name_only_matching_meets_precision_and_recall_thresholds(spark, data_root):
    lake = open_lake(spark, data_root / "sf0.1")
    commits_df = lake.detail("stg_commits").filter(
        F.col("author_name") != F.col("account")
    )
    linked_df = materialize(
        commits_df.select("author_name", "account", "repo_name").distinct()
    )
    logins_df = materialize(
        filter_known_author_pull_requests(lake.read("stg_pull_requests")).select(
            "author_name", "repo_name"
        )
    )
    accounts_by_name = defaultdict(set)
    pr_authors = {login for login, _ in collect_rows(logins_df)}
    for name, account, _ in collect_rows(linked_df):
        accounts_by_name[name].add(account)

    names_only_df = linked_df.drop("account").withColumn(
        "author_email", F.lit(None).cast("string")
    )
    suggestions = collect_rows(
        find_best_login_matches(names_only_df, logins_df), "author_name", "login"
    )
    true_positives = sum(login in accounts_by_name[name] for name, login in suggestions)
    matchable_count = sum(
        not accounts.isdisjoint(pr_authors) for accounts in accounts_by_name.values()
    )
    assert true_positives >= 0.9 * len(suggestions)
    assert true_positives >= 0.7 * matchable_count
