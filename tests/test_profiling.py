"""Tests for samples and approximate aggregates, which may vary within set tolerances, against exact results."""

import json
import logging
import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forgelake.entities import BRONZE_TABLES
from forgelake.profiling import queries, sketches, tables
from forgelake.steps import loading, values
from tests.definitions import build_full_query, definition
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_bronze_row,
    collect_rows,
    run_sql,
    utc,
)


@pytest.fixture(params=["dirty_export", "empty_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(export: str, sql: str) -> list[tuple]:
    return run_sql(export, build_full_query(sql))[1]


def is_near_quantile(estimate, numbers: list, share: float) -> bool:
    """Return whether `estimate` is within 1% rank error of the `share` quantile of `numbers`."""
    if not numbers:
        return estimate is None
    sorted_values = sorted(numbers)
    count = len(numbers)
    min_rank = max(math.floor((share - 0.01) * count), 1)
    max_rank = min(math.ceil((share + 0.01) * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_table_sample_shows_one_row_in_utc_and_truncates_long_values(spark):
    rows = [
        make_bronze_row(name, "2024-03-10T05:30:00.25", name * 121)
        for name in ("é", "\U0001f680")
    ]
    sample_df = tables.table_sample(
        {"full": make_bronze_df(spark, rows), "empty": make_bronze_df(spark, [])}
    )
    sampled_values = {
        (table, column): value for table, column, value in collect_rows(sample_df)
    }
    name = sampled_values["full", "repo_name"]
    assert sampled_values == {
        ("full", "repo_name"): name,
        ("full", "ingested_at"): "2024-03-10 05:30:00.25",
        ("full", "raw_payload"): name * 120 + "... (truncated)",
        ("full", "ingestion_date"): None,
    }


def test_silver_preview_returns_distinct_staged_rows(spark, golden_export):
    previews = defaultdict(dict)
    for model, row_number, row_json in collect_rows(
        queries.silver_preview(spark, golden_export)
    ):
        previews[model][row_number] = json.loads(row_json)
    assert {
        model: sorted(model_previews) for model, model_previews in previews.items()
    } == {
        "stg_repositories": [1, 2],
        "stg_commits": [1, 2, 3],
        "stg_pull_requests": [1, 2, 3],
    }
    for model, model_previews in previews.items():
        columns, rows = run_sql(golden_export, definition(model))
        staged_rows = [dict(zip(columns, row)) for row in rows]
        for preview in model_previews.values():
            if "commit_date" in preview:
                preview["commit_date"] = datetime.fromisoformat(preview["commit_date"])
            if "message_preview" in preview:
                preview["commit_message"] = preview.pop("message_preview")
            staged_rows.remove(
                next(row for row in staged_rows if preview.items() <= row.items())
            )


def test_path_probe_returns_example_iff_path_is_present(spark, export):
    probe_rows = collect_rows(queries.payload_path_probe(spark, export))
    assert_same_rows(
        [row[:-1] for row in probe_rows],
        run_sql(export, definition("path_presence"))[1],
    )
    assert all(
        (example is None) == (present_count == 0)
        for _, _, present_count, _, example in probe_rows
    )


def test_bronze_profile_warns_about_tables_without_payloads(
    spark, empty_export, caplog
):
    with caplog.at_level(logging.INFO, "forgelake"):
        queries.bronze_profile(spark, empty_export)
    assert "raw_commits holds no payload." in caplog.messages
    assert "ingested_at timestamp" in caplog.text


def test_column_catalog_describes_arbitrary_tables(spark, odd_export):
    catalog = collect_rows(loading.column_catalog(spark, odd_export))
    assert catalog == sorted(catalog) and len(catalog) == 10
    assert catalog[-1] == ("tracked_repositories", 1, "repo_name", "string", True, 6)


def test_audit_timestamp_can_be_overridden(spark, golden_export):
    as_of = utc("2030-01-01")
    assert (
        collect_rows(values.audit_stamp(spark, golden_export, as_of), "generated_at")
        == [(as_of,)] * 2
    )


def test_bronze_estimates(spark, export):
    records = run_reference_query(
        export,
        "SELECT table_name, repo_name, record_key, strlen(raw_payload) FROM bronze_records",
    )
    estimates = collect_rows(queries.approx_bronze_profile(spark, export))
    assert sorted(row[0] for row in estimates) == sorted(BRONZE_TABLES)
    for table, num_rows, num_repos, num_keys, median in estimates:
        table_records = [record for record in records if record[0] == table]
        assert num_rows == len(table_records)
        assert num_repos == pytest.approx(
            len({record[1] for record in table_records}), rel=0.05
        )
        assert num_keys == pytest.approx(
            len({record[2] for record in table_records} - {None}), rel=0.05
        )
        assert is_near_quantile(median, [record[3] for record in table_records], 0.5)


def test_committer_sketches_merge_at_every_grouping_level(spark, export):
    sql = "SELECT repo_name, date_trunc('month', commit_date)::DATE, author_name FROM stg_commits"
    authors = defaultdict(list, {("total", None, None): []})
    for repo, month, author in run_reference_query(
        export, f"{sql} WHERE commit_date NOT NULL"
    ):
        for key in (
            ("repo_month", repo, month),
            ("repo", repo, None),
            ("month", None, month),
            ("total", None, None),
        ):
            authors[key].append(author)
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_distinct_committers(spark, export))
    }
    assert estimates == {
        key: (len(names), pytest.approx(len(set(names)), rel=0.05))
        for key, names in authors.items()
    }


def test_lead_time_quantiles(spark, export):
    sql = """
        SELECT primary_language, resolution_time_hours
        FROM fct_pull_requests LEFT JOIN dim_repositories USING (repo_name)
        WHERE resolution_time_hours NOT NULL
    """
    groups = defaultdict(list, {("total", None): []})
    for language, hours in run_reference_query(export, sql):
        groups["language", language].append(hours)
        groups["total", None].append(hours)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_lead_time_quantiles(spark, export))
    }
    assert estimates.keys() == groups.keys()
    for group, (count, *quantiles) in estimates.items():
        assert count == len(groups[group])
        assert all(
            map(is_near_quantile, quantiles, [groups[group]] * 3, (0.5, 0.9, 0.99))
        )


def test_heavy_hitters(spark, export):
    rows = run_reference_query(
        export, "SELECT repo_name, author_name FROM typed_commits"
    )
    counts = Counter(
        pair for row in rows for pair in zip(("repository", "author"), row)
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_heavy_hitters(spark, export))
    }
    assert {
        value for value, count in counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * len(rows)
        assert estimate == pytest.approx(counts[value], abs=0.0025 * len(rows))


def test_sketches_stay_within_error_bounds_at_capacity(spark):
    row_id = F.col("id")
    repo_name = (
        F.when(row_id % 10 == 0, "tenth")
        .when(row_id % 100 == 1, "hundredth")
        .when(row_id % 250 == 2, "rare")
    )
    bronze_df = spark.range(100_000, numPartitions=12).select(
        F.coalesce(repo_name, row_id.cast("string")).alias("repo_name"),
        F.expr("to_json(struct(id % 60000 AS sha, repeat('x', id % 500)))").alias(
            "raw_payload"
        ),
    )
    estimates = dict(
        collect_rows(
            sketches.heavy_hitters(bronze_df, {"repository": "repo_name"}),
            "value",
            "estimated_rows",
        )
    )
    assert estimates == pytest.approx({"tenth": 10_000, "hundredth": 1000}, abs=250)
    [(_, num_rows, num_repos, num_keys, median)] = collect_rows(
        sketches.bronze_estimates({"raw_commits": bronze_df})
    )
    assert (num_rows, num_repos, num_keys) == (
        100_000,
        pytest.approx(88_603, rel=0.03),
        pytest.approx(60_000, rel=0.03),
    )
    assert is_near_quantile(
        median,
        [size for (size,) in collect_rows(bronze_df.select(F.length("raw_payload")))],
        0.5,
    )
