"""Helpers for building small input tables and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forgelake.entities import BRONZE_TABLES
from forgelake.operators.rows import constant_rows
from forgelake.sources import folders

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()
_BRONZE_COLUMNS = {
    "repo_name": _STRING_TYPE,
    "ingested_at": _TIMESTAMP_TYPE,
    "raw_payload": _STRING_TYPE,
    "ingestion_date": pa.date32(),
}
_COLUMNS_BY_TABLE = {
    **dict.fromkeys(BRONZE_TABLES, _BRONZE_COLUMNS),
    "tracked_repositories": {"repo_name": _STRING_TYPE},
    "landing_files": {
        "file_path": _STRING_TYPE,
        "modified_at": _TIMESTAMP_TYPE,
        "body": _STRING_TYPE,
    },
    "api_responses": {
        "response_id": pa.int64(),
        "entity": _STRING_TYPE,
        "repo_name": _STRING_TYPE,
        "fetched_at": _TIMESTAMP_TYPE,
        "status_code": pa.int32(),
        "body": _STRING_TYPE,
    },
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_bronze_row(
    repo_name: str, ingested_at: str, payload, ingestion_date: str | None = None
) -> tuple:
    """Build a bronze row, serializing `payload` to JSON unless it is already a string."""
    raw_payload = payload if isinstance(payload, str) else json.dumps(payload)
    return (
        repo_name,
        utc(ingested_at),
        raw_payload,
        utc(ingestion_date).date() if ingestion_date else None,
    )


def commit(
    sha, name=None, date=None, *, email=None, login=None, message=None, parents=()
) -> dict:
    return {
        "sha": sha,
        "commit": {
            "author": {"name": name, "email": email, "date": date},
            "message": message,
        },
        "author": None if login is None else {"login": login},
        "parents": [{"sha": parent} for parent in parents],
    }


def pull_request(pr_id, state=None, login=None, created_at=None, **fields) -> dict:
    user = None if login is None else {"login": login}
    return {
        "id": pr_id,
        "state": state,
        "user": user,
        "created_at": created_at,
        **fields,
    }


def make_bronze_df(spark, rows) -> DataFrame:
    schema = "repo_name string, ingested_at timestamp, raw_payload string, ingestion_date date"
    return constant_rows(spark, rows, schema)


def make_bronze_dfs(spark, tables: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {name: make_bronze_df(spark, tables.get(name, ())) for name in BRONZE_TABLES}


def write_export(
    export_dir: Path, tables: dict[str, list[tuple]], base: Path | None = None
) -> str:
    """Write all source tables as Parquet, appending the given rows to those from the `base` export, if any."""
    export_dir.mkdir(exist_ok=True)
    for name, columns in _COLUMNS_BY_TABLE.items():
        schema = pa.schema(columns.items())
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in tables.get(name, ())], schema
        )
        if base:
            table = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet").cast(schema), table]
            )
        pq.write_table(table, export_dir / f"{name}.parquet")
    return str(export_dir)


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    for path, body in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(body if isinstance(body, bytes) else body.encode())


def run_sql(export, statement: str) -> tuple[list[str], list[tuple]]:
    """Run `statement` against an export in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in _COLUMNS_BY_TABLE:
            connection.read_parquet(f"{export}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        rows = [
            tuple(
                (
                    value.replace(tzinfo=timezone.utc)
                    if isinstance(value, datetime)
                    else value
                )
                for value in row
            )
            for row in result.fetchall()
        ]
        return result.columns, rows


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC."""
    return [
        tuple(
            value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            for value in row
        )
        for row in df.select(*(columns or "*")).collect()
    ]


def evaluate_expression(spark, expression, inputs, data_type: str = "string") -> list:
    """Apply a Column-to-Column function to each value in `inputs` and return the results."""
    df = constant_rows(spark, [(value,) for value in inputs], f"value {data_type}")
    return [value for (value,) in collect_rows(df.select(expression(df["value"])))]


def drop_audit_timestamps(df: DataFrame) -> DataFrame:
    return df.drop("mart_created_at", "mart_generated_at")


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating rounding errors in floating-point sums."""

    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily set Spark configs. On exit, they are reset to their defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class SimulatedJobFailure(RuntimeError):
    """A job failure injected by a test."""


@contextmanager
def stop_when_publishing(table: str, afterwards: bool = False):
    """Inject a job failure just before publishing to `table`, or just after if `afterwards` is set."""
    move_into_place = folders.move_into_place

    def move_with_failure(spark, staging_path, parent, name):
        is_target = parent.endswith(f"/{table}")
        if afterwards or not is_target:
            move_into_place(spark, staging_path, parent, name)
        if is_target:
            raise SimulatedJobFailure(table)

    with mock.patch.object(folders, "move_into_place", move_with_failure):
        yield
