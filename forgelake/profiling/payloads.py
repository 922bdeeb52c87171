"""Profiles of the bronze JSON payloads. Each scans the data once and shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.documents import VariantAccessor
from forgelake.models.records import BronzeTables
from forgelake.operators.payloads import is_wrapped, payload, with_payload
from forgelake.operators.rows import stack

AUTHOR_PATHS = ("commit.author", "user.login")

# The fields that staging casts, mapped to their cast functions.
TYPED_FIELDS = {
    "raw_repositories": {
        **dict.fromkeys(
            ("id", "stargazers_count", "forks_count", "open_issues_count"),
            VariantAccessor.integer,
        ),
        **dict.fromkeys(("created_at", "updated_at"), VariantAccessor.time),
    },
    "raw_commits": {"commit.author.date": VariantAccessor.time},
    "raw_pull_requests": {
        **dict.fromkeys(("id", "number"), VariantAccessor.integer),
        **dict.fromkeys(
            ("created_at", "updated_at", "closed_at", "merged_at"), VariantAccessor.time
        ),
    },
}


def shape_profile(bronze: BronzeTables) -> DataFrame:
    """Count payloads by wrapping and root type and, for arrays, by length and first element type."""
    root = payload()
    return (
        with_payload(stack(bronze, "table_name"))
        .groupBy(
            "table_name",
            is_wrapped().alias("is_wrapped"),
            F.coalesce(root.kind(), F.lit("invalid")).alias("root_type"),
            root.length().alias("array_length"),
            root[0].kind().alias("first_item_type"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def key_profile(bronze: BronzeTables) -> DataFrame:
    """Count the payloads containing each key at the root, in a root array's first element and under `commit`."""
    root = payload()
    scopes = {"root": root, "first_item": root[0], "commit": root["commit"]}
    scope_keys = (
        F.struct(F.lit(name).alias("scope"), node.keys().alias("keys"))
        for name, node in scopes.items()
    )
    # Most payloads have the same keys, so aggregate by key list before exploding.
    return (
        with_payload(stack(bronze, "table_name"))
        .select("table_name", F.inline(F.array(*scope_keys)))
        .groupBy("table_name", "scope", "keys")
        .agg(F.count("*").alias("row_count"))
        .withColumn("json_key", F.explode("keys"))
        .groupBy("table_name", "scope", "json_key")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _aggregate_per_path(
    df: DataFrame, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute one row of aggregates per JSON path in a single pass, even if the input is empty."""
    path_structs = (
        F.struct(F.lit(path).alias("json_path"), *columns)
        for path, columns in measures.items()
    )
    return df.agg(F.array(*path_structs).alias("paths")).select(F.inline("paths"))


def path_probe(bronze: BronzeTables, paths: Sequence[str] = AUTHOR_PATHS) -> DataFrame:
    """Count the payloads with a non-null value at each dotted path, and include an example value."""
    values = [
        payload()[path].content().alias(f"value_{index}")
        for index, path in enumerate(paths)
    ]
    measures = {
        path: (
            F.count(f"value_{index}").alias("present_rows"),
            F.count("*").alias("total_rows"),
            F.max(f"value_{index}").alias("example"),
        )
        for index, path in enumerate(paths)
    }
    profiles = {
        name: _aggregate_per_path(with_payload(df).select(values), measures)
        for name, df in bronze.items()
    }
    return stack(profiles, "table_name")


def cast_profile(bronze: BronzeTables) -> DataFrame:
    """Count the absent, non-scalar, uncastable and valid values of each field that staging casts."""
    outcomes = ("absent", "non_scalar", "failed", "valid")

    def profile_table(name: str) -> DataFrame:
        outcome_columns, measures = [], {}
        for index, (path, cast) in enumerate(TYPED_FIELDS[name].items()):
            field, column = payload()[path], f"outcome_{index}"
            outcome_columns.append(
                F.when(field.content().isNull(), "absent")
                .when(cast(field).isNotNull(), "valid")
                .when(field.text().isNull(), "non_scalar")
                .otherwise("failed")
                .alias(column)
            )
            measures[path] = [
                F.count_if(F.col(column) == outcome).alias(f"{outcome}_rows")
                for outcome in outcomes
            ]
        return _aggregate_per_path(
            with_payload(bronze[name]).select(outcome_columns), measures
        )

    return stack({name: profile_table(name) for name in bronze}, "table_name")


def _member_types(parent: VariantAccessor, prefix: Column, max_depth: int) -> Column:
    """Return an array of `(json_path, json_type)` for an object's members, recursing up to `max_depth` levels."""

    def describe_member(member: Column) -> Column:
        value = VariantAccessor(member["value"])
        path = F.concat(prefix, member["key"])
        entry = F.array(
            F.struct(path.alias("json_path"), value.kind().alias("json_type"))
        )
        if max_depth == 1:
            return entry
        return F.concat(
            entry,
            F.coalesce(
                _member_types(value, F.concat(path, F.lit(".")), max_depth - 1),
                F.array(),
            ),
        )

    return F.flatten(F.transform(parent.members(), describe_member))


def schema_drift(bronze: BronzeTables, max_depth: int = 3) -> DataFrame:
    """Report when each field was first and last seen with each JSON type, to detect schema drift in the API.

    Fields are aggregated map-side, so only the counts per path, type and load are shuffled.
    """
    fields = F.array_distinct(_member_types(payload(), F.lit(""), max_depth))
    group_keys = ("table_name", "json_path", "json_type")
    return (
        with_payload(stack(bronze, "table_name"))
        .select("table_name", "ingested_at", F.inline_outer(fields))
        .filter(F.col("json_path").isNotNull())
        .groupBy(*group_keys, "ingested_at")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            F.count("*").alias("loads"),
        )
    )
