"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.registry import all_queries
from tests.definitions import defined_names, definition
from tests.support import assert_same_rows, collect_rows, run_sql, drop_audit_timestamps

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in defined_names()]

# These queries must return rows even for empty tables, or run loops, merges and streams that must handle empty input.
EMPTY_INPUT_QUERIES = (
    "author_identity_clusters",
    "bronze_catalog",
    "bronze_compaction",
    "bronze_profile",
    "check_suite",
    "commit_first_parent_depth",
    "contribution_influence_rank",
    "declared_checks",
    "field_cast_profile",
    "language_owner_rollup",
    "mart_overview_refresh",
    "stream_commit_daily_counts",
    "stream_load_quality",
    "stream_repository_overview",
    "warehouse_build",
)
CASES = [
    *((name, "dirty") for name in QUERIES_WITH_SQL),
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def exports(dirty_export, empty_export):
    return {"dirty": dirty_export, "empty": empty_export}


@pytest.fixture(scope="module")
def results(request, spark, exports):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""

    def run_query(name, data):
        df = drop_audit_timestamps(QUERIES[name](spark, exports[data]))
        return df.columns, collect_rows(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql_definition(results, exports, name, data):
    expected_columns, expected_rows = run_sql(exports[data], definition(name))
    columns, rows = results[name, data].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or data == "empty"
