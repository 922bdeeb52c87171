"""Tests for ingestion from API responses to landing files to bronze. All data is synthetic, some intentionally corrupt."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from forgelake.models.staging import latest_commits
from forgelake.operators.rows import constant_rows
from forgelake.plans import queries
from forgelake.sources.api import RESPONSE_SCHEMA
from forgelake.steps import loading
from tests.definitions import definition
from tests.support import assert_same_rows, collect_rows, run_sql, utc

INGESTED_AT = utc("2025-01-03")
DAY, NEXT_DAY = date(2025, 1, 1), date(2025, 1, 2)

FILES = {
    f"repositories/ingestion_date={DAY}/acme_idle_lib.json": '{\n  "id": "7"\n}',
    f"commits/ingestion_date={DAY}/acme_api.json": '[{"sha": "é"}, {"sha": "é"}, null]',
    f"commits/ingestion_date={DAY}/acme_api.json.tmp": '[{"sha": "ignored"}]',
    f"commits/ingestion_date={NEXT_DAY}/acme_api.json": '[{"sha": "later"}]',
    "commits/manual/acme_quiet.json": "[]",
    "pull_requests/manual/acme_api.json": '[{"id": 1}]',
}
RECORDS = [
    ("repositories", "acme/idle_lib", INGESTED_AT, DAY, "7", '{\n  "id": "7"\n}'),
    *[("commits", "acme/api", INGESTED_AT, DAY, "é", '{"sha": "é"}')] * 2,
    ("commits", "acme/api", INGESTED_AT, DAY, None, "null"),
    ("commits", "acme/api", INGESTED_AT, NEXT_DAY, "later", '{"sha": "later"}'),
    ("pull_requests", "acme/api", INGESTED_AT, None, "1", '{"id": 1}'),
]
MALFORMED_FILES = {
    "commits/manual/acme_cut.json": b'[{"sha": "cut"}, {"sh',
    "commits/manual/acme_empty.json": b"",
    "commits/manual/acme_latin.json": b'[{"sha": "\xe9"}]',
}


def responses(spark, *records):
    rows = [
        (response_id, "commits", repo_name, utc(fetched_at), *fields)
        for response_id, (repo_name, fetched_at, *fields) in enumerate(records)
    ]
    return constant_rows(spark, rows, RESPONSE_SCHEMA)


def read_files(root: Path) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text("utf-8")
        for path in root.rglob("*")
        if path.is_file()
    }


def fail_first_task_attempts(files_df):
    """Wrap `files_df` so that each task fails on its first attempt, after emitting its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task is lost on purpose.")

    return files_df.mapInArrow(yield_then_fail_once, files_df.schema)


@pytest.mark.parametrize("query", [loading.payload_explode, loading.bronze_envelope])
def test_preserves_json_value_of_every_record(spark, dirty_export, query):
    metadata_columns = ("entity", "repo_name", "ingestion_date")
    statement = f"SELECT {', '.join(metadata_columns)}, document FROM ({definition('landing_documents')}) WHERE document NOT NULL"
    expected = []
    for *metadata, text in run_sql(dirty_export, statement)[1]:
        value = json.loads(text)
        expected += [
            (*metadata, json.dumps(item, sort_keys=True))
            for item in (value if type(value) is list else [value])
        ]
    actual = collect_rows(query(spark, dirty_export), *metadata_columns, "raw_payload")
    assert_same_rows(
        [
            (*metadata, json.dumps(json.loads(text), sort_keys=True))
            for *metadata, text in actual
        ],
        expected,
    )
