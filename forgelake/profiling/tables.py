"""Profiles of whole tables: their columns, sizes and a few of their rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from forgelake.functions.text import text_preview
from forgelake.functions.times import to_utc_timestamp_ntz
from forgelake.models.records import BronzeTables
from forgelake.operators.rows import constant_rows, sample_rows, stack

# How much of a long value the samples show.
SAMPLE_VALUE_LENGTH = 120
SAMPLE_VALUE_SUFFIX = "... (truncated)"
MESSAGE_PREVIEW_LENGTH = 40
PREVIEW_ROWS = 3


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return stack(
        {
            name: rows.agg(F.count("*").alias("total_rows"))
            for name, rows in tables.items()
        },
        "table_name",
    )


def column_catalog(
    tables: Mapping[str, DataFrame], required: Collection[str] = ()
) -> DataFrame:
    """Each table's columns and row count, in order.

    Parquet reads every column as nullable, so `is_nullable` comes from the columns declared as `required`.
    """

    def describe(rows: DataFrame) -> DataFrame:
        columns = (
            F.struct(
                F.lit(ordinal).cast("long").alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name not in required).alias("is_nullable"),
            )
            for ordinal, field in enumerate(rows.schema, 1)
        )
        return rows.agg(F.count("*").alias("total_rows")).select(
            F.inline(F.array(*columns)), "total_rows"
        )

    catalog = stack(
        {name: describe(rows) for name, rows in tables.items()}, "table_name"
    )
    return catalog.orderBy("table_name", "ordinal")


def bronze_profile(bronze: BronzeTables) -> DataFrame:
    """Rows, rows without a payload and distinct repositories of each table.

    Null payloads are sought by a scan of their own, which Parquet answers from its statistics. So the payloads,
    which are nearly all of the bytes, are not read.
    """
    rows = stack(bronze, "table_name")
    counted = {
        "row": rows.select("table_name", "repo_name"),
        "null_payload": rows.filter(F.col("raw_payload").isNull()).select("table_name"),
        "table": constant_rows(
            rows.sparkSession, [(name,) for name in bronze], "table_name string"
        ),
    }
    return (
        stack(counted, "kind")
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("kind") == "row").alias("total_rows"),
            F.count_if(F.col("kind") == "null_payload").alias("null_payload_rows"),
            F.count_distinct("repo_name").alias("unique_repos"),
        )
    )


def _format_sample_value(field: StructField) -> Column:
    value = (
        to_utc_timestamp_ntz(field.name)
        if isinstance(field.dataType, TimestampType)
        else F.col(field.name)
    )
    return text_preview(
        value.cast("string"), SAMPLE_VALUE_LENGTH, SAMPLE_VALUE_SUFFIX
    ).alias(field.name)


def table_sample(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Any one row of each table as `(column_name, value)` pairs, with long values cut."""
    samples = {
        name: sample_rows(rows, 1)
        .select(*map(_format_sample_value, rows.schema))
        .unpivot([], None, "column_name", "value")
        for name, rows in tables.items()
    }
    return stack(samples, "table_name")


def preview(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Any `count` rows as JSON objects, numbered from 1."""
    as_json = F.to_json(
        F.struct("*"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    shown = sample_rows(rows, count).agg(F.collect_list(as_json).alias("all"))
    numbered = shown.select(F.posexplode("all").alias("index", "preview"))
    return numbered.select(
        (F.col("index") + 1).cast("long").alias("sample_no"), "preview"
    )


def silver_preview(
    repositories: DataFrame, commits: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """A few rows of the telling columns of each staging model."""
    message = text_preview(F.col("commit_message"), MESSAGE_PREVIEW_LENGTH).alias(
        "message_preview"
    )
    shown = {
        "stg_repositories": repositories.select(
            "repo_id", "full_name", "stars_count", "primary_language"
        ),
        "stg_commits": commits.select(
            "repo_name", "author_name", "commit_date", message
        ),
        "stg_pull_requests": pull_requests.select(
            "repo_name", "pr_number", "title", "state", "author_username", "is_merged"
        ),
    }
    return stack({model: preview(rows) for model, rows in shown.items()}, "model")
