"""Silver layer: bronze payloads parsed into typed columns, one row per repository name, commit and pull request.

Each entity goes through three stages. *Snapshots* are all bronze rows with typed columns. *Latest* rows are
the most recent snapshot per key; the warehouse stores these because they retain the ordering columns needed
by later merges and a few extra fields for analyses. The `stg_` model is the public view of the latest rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.documents import VariantAccessor
from forgelake.functions.text import coalesce_with_default
from forgelake.operators.payloads import evaluate_once, payload, with_payload
from forgelake.operators.rows import drop_null_keys, latest_per_key

# Placeholders for a commit without an author, and for a pull request or repository without an account.
UNKNOWN_AUTHOR = "Unknown Author"
UNKNOWN_ACCOUNT = "Unknown"

# One load assigns the same timestamp to files from many days, so the fetch date is the first tiebreaker.
# The last two columns make deduplication deterministic regardless of row order.
RECENCY_COLUMNS = ("ingested_at", "ingestion_date", "repo_name", "payload_md5")

_LINEAGE_COLUMNS = ("ingested_at", "ingestion_date", "payload_md5")


@cache
def _repository_fields() -> tuple[Column, ...]:
    record = payload()
    return (
        evaluate_once(record["id"].integer()).alias("repo_id"),
        F.col("repo_name"),
        record["name"].text().alias("repository_name"),
        F.coalesce(record["full_name"].text(), "repo_name").alias("full_name"),
        coalesce_with_default(
            record["owner.login"].text(), default=UNKNOWN_ACCOUNT
        ).alias("owner_name"),
        record["description"].text().alias("description"),
        record["stargazers_count"].integer().alias("stars_count"),
        record["forks_count"].integer().alias("forks_count"),
        record["open_issues_count"].integer().alias("open_issues_count"),
        record["language"].text().alias("primary_language"),
        *(record[field].time().alias(field) for field in ("created_at", "updated_at")),
    )


@cache
def _commit_fields() -> tuple[Column, ...]:
    record = payload()
    git_author = record["commit.author"]
    login = record["author.login"].text()
    return (
        evaluate_once(record["sha"].text()).alias("commit_sha"),
        F.col("repo_name"),
        coalesce_with_default(
            git_author["name"].text(), login, default=UNKNOWN_AUTHOR
        ).alias("author_name"),
        git_author["email"].text().alias("author_email"),
        git_author["date"].time().alias("commit_date"),
        record["commit.message"].text().alias("commit_message"),
        login.alias("account"),
        record["parents"].items().alias("parents"),
    )


@cache
def _pull_request_fields() -> tuple[Column, ...]:
    """Return the pull request columns. `is_merged` is true whenever `merged_at` is set, even if it is malformed."""
    record = payload()
    login = record["user.login"].text()
    return (
        evaluate_once(record["id"].integer()).alias("pr_id"),
        F.col("repo_name"),
        record["number"].integer().alias("pr_number"),
        *(record[field].text().alias(field) for field in ("title", "state")),
        coalesce_with_default(login, default=UNKNOWN_ACCOUNT).alias("author_username"),
        record["merged_at"].text().isNotNull().alias("is_merged"),
        *(
            record[field].time().alias(field)
            for field in ("created_at", "updated_at", "closed_at", "merged_at")
        ),
        login.alias("account"),
        *(
            record[field].text().alias(field)
            for field in ("merge_commit_sha", "author_association")
        ),
        F.length(record["body"].text()).alias("body_length"),
    )


def _with_payload_hash(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("payload_md5", F.md5("raw_payload"))


def _parse_snapshots(bronze: DataFrame, fields: tuple[Column, ...]) -> DataFrame:
    return with_payload(_with_payload_hash(bronze)).select(*fields, *_LINEAGE_COLUMNS)


def repository_snapshots(bronze: DataFrame) -> DataFrame:
    return _parse_snapshots(bronze, _repository_fields())


def commit_snapshots(bronze: DataFrame) -> DataFrame:
    return _parse_snapshots(bronze, _commit_fields())


def pull_request_snapshots(bronze: DataFrame) -> DataFrame:
    return _parse_snapshots(bronze, _pull_request_fields())


def newest(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return the latest snapshot for each combination of `keys`, dropping rows with a null key."""
    return latest_per_key(drop_null_keys(snapshots, *keys), keys, RECENCY_COLUMNS)


def latest_repositories(bronze: DataFrame, *within: str) -> DataFrame:
    """Return the latest snapshot per repository name and bronze columns `within`, deduplicating before parsing.

    The latest snapshot is kept even without a valid id, so that an older snapshot cannot replace it.
    """
    return repository_snapshots(
        newest(_with_payload_hash(bronze), "repo_name", *within)
    )


def _parent_sha(parent: Column) -> Column:
    return VariantAccessor(parent)["sha"].text()


def _get_latest_snapshots(
    bronze: DataFrame, fields: tuple[Column, ...], key: str, winners_first: bool
) -> DataFrame:
    """Return the latest snapshot per `key`, which must be the first of `fields`.

    Extracting all fields costs about as much as parsing. `winners_first` deduplicates before extraction, but
    shuffles whole parsed payloads. Avoid it when reading only a few fields, as otherwise only those are shuffled.
    """
    if not winners_first:
        return newest(_parse_snapshots(bronze, fields), key)
    keyed_payloads = with_payload(_with_payload_hash(bronze)).select(
        fields[0], *RECENCY_COLUMNS, payload().variant
    )
    return newest(keyed_payloads, key).select(key, *fields[1:], *_LINEAGE_COLUMNS)


def latest_commits(bronze: DataFrame, winners_first: bool = False) -> DataFrame:
    """Return the latest snapshot per SHA. A commit shared across forks is assigned to a single repository."""
    latest = _get_latest_snapshots(
        bronze, _commit_fields(), "commit_sha", winners_first
    )
    # `transform` is interpreted rather than code-generated, so apply it only after deduplication.
    return latest.withColumn("parent_shas", F.transform("parents", _parent_sha)).drop(
        "parents"
    )


def latest_pull_requests(bronze: DataFrame, winners_first: bool = False) -> DataFrame:
    return _get_latest_snapshots(bronze, _pull_request_fields(), "pr_id", winners_first)


def _finalize_columns(latest: DataFrame, *internal_cols: str) -> DataFrame:
    return latest.drop(
        "ingestion_date", "payload_md5", *internal_cols
    ).withColumnRenamed("ingested_at", "staged_at")


def stg_repositories(latest: DataFrame) -> DataFrame:
    """Return the staged repositories, excluding those whose latest snapshot has no valid id."""
    return drop_null_keys(_finalize_columns(latest), "repo_id")


def stg_commits(latest: DataFrame) -> DataFrame:
    return _finalize_columns(latest, "account", "parents", "parent_shas")


def stg_pull_requests(latest: DataFrame) -> DataFrame:
    return _finalize_columns(
        latest, "account", "merge_commit_sha", "author_association", "body_length"
    )
