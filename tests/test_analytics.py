"""Edge-case tests for analytics and audit queries, using synthetic rows and hand-calculated results."""

import json
from datetime import date

import pytest

from forgelake.analytics import queries
from forgelake.profiling.queries import payload_schema_drift
from forgelake.quality.queries import dedup_tie_conflicts, layer_reconciliation
from tests.support import (
    assert_same_rows,
    commit,
    pull_request,
    make_bronze_row,
    utc,
    write_export,
)

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (f"2024-0{month}-01" for month in range(1, 6))
day = date.fromisoformat


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_export(tmp_path, tables))


def make_bronze_rows(
    *payloads, repo_name: str = "a/b", stamp: str = MAY
) -> list[tuple]:
    return [make_bronze_row(repo_name, stamp, payload) for payload in payloads]


def test_rolling_windows_span_7_and_28_days(ask):
    authors_by_day = {"01": "ann", "07": "bob", "08": "bob", "28": None, "29": "bob"}
    commits = [
        commit(day_of_month, name, f"2024-01-{day_of_month}T23:59:59Z")
        for day_of_month, name in authors_by_day.items()
    ]
    assert_same_rows(
        ask(
            queries.commit_activity_rolling,
            raw_commits=make_bronze_rows(*commits, commit("undated", "cy")),
        ),
        [
            ("a/b", day("2024-01-01"), 1, 1, 1, 1),
            ("a/b", day("2024-01-07"), 1, 2, 2, 2),
            ("a/b", day("2024-01-08"), 1, 2, 3, 2),
            ("a/b", day("2024-01-28"), 1, 1, 4, 3),
            ("a/b", day("2024-01-29"), 1, 2, 4, 2),
        ],
    )


def test_bus_factor_is_one_when_top_author_has_exactly_half_of_commits(ask):
    authors_by_repo = {
        "a/half": ["ann", "ann", "bob", "cy", "ci[bot]", None],
        "a/less": ["ann", "ann", "bob", "cy", "dee"],
    }
    rows = [
        make_bronze_row(repo_name, MAY, commit(f"{repo_name}{i}", author))
        for repo_name, authors in authors_by_repo.items()
        for i, author in enumerate(authors)
    ]
    expected = [("a/half", 4, 3, 0.5, 1, 6 / 16), ("a/less", 5, 4, 0.4, 2, 7 / 25)]
    assert_same_rows(ask(queries.contributor_concentration, raw_commits=rows), expected)


def test_retention_counts_pull_request_activity_after_inactive_month(ask):
    commits = make_bronze_rows(
        commit("1", "ann", JANUARY),
        commit("2", "bob", "2024-01-31T23:59:59"),
        commit("3", "cy", MARCH),
    )
    pull_requests = make_bronze_rows(
        pull_request(1, "open", "ann", MARCH), pull_request(2, "open", None, JANUARY)
    )
    assert_same_rows(
        ask(
            queries.contributor_retention_cohorts,
            raw_commits=commits,
            raw_pull_requests=pull_requests,
        ),
        [
            (day(JANUARY), 0, 2, 2, 1.0),
            (day(JANUARY), 2, 1, 2, 0.5),
            (day(MARCH), 0, 1, 1, 1.0),
        ],
    )


def test_pr_throughput_starts_weeks_on_monday_and_clamps_end_to_creation_time(ask):
    pull_requests = make_bronze_rows(
        pull_request(1, "open", "ann", "2024-01-07T23:59:59Z", merged_at="2024-01-08"),
        pull_request(2, "closed", "ann", "2024-01-22", closed_at="2023-06-01"),
        pull_request(3, "closed", "ann", JANUARY),
        pull_request(4, "closed", "ann", None, closed_at=JANUARY),
    )
    assert_same_rows(
        ask(queries.pr_throughput_weekly, raw_pull_requests=pull_requests).drop(
            "repo_name"
        ),
        [
            (day(JANUARY), 2, 0, 0, 2),
            (day("2024-01-08"), 0, 1, 0, 1),
            (day("2024-01-22"), 1, 0, 1, 1),
        ],
    )


def test_open_pr_age_is_whole_days_as_of_latest_load(ask):
    # One second under 7, 30 and 90 days, the exact boundaries, a tie for oldest, a future date and a null date.
    creation_times = [
        *(f"2024-{month_day}T00:00:01" for month_day in ("04-24", "04-01", "02-01")),
        "2024-04-24",
        APRIL,
        FEBRUARY,
    ]
    creation_times += FEBRUARY, "2036-01-01", None
    pull_requests = [
        pull_request(pr_id, "open", "ann", created_at)
        for pr_id, created_at in enumerate(creation_times)
    ]
    rows = make_bronze_rows(
        *pull_requests, pull_request(99, "OPEN", "ann", JANUARY), stamp=APRIL
    ) + make_bronze_rows("cut off on purpose")
    assert_same_rows(
        ask(queries.open_pr_aging, raw_pull_requests=rows),
        [("a/b", 9, 2, 2, 2, 2, 1, 5, 90)],
    )


def test_first_pr_per_author_breaks_ties_by_lowest_id(ask):
    pull_requests = make_bronze_rows(
        pull_request(2, "open", "ann", JANUARY),
        pull_request(1, "closed", "ann", JANUARY, merged_at="2024-01-01T03:59:59"),
        pull_request(3, "closed", "bob", MARCH, closed_at="2024-03-01T04:00:00"),
        pull_request(4, "open", None, JANUARY),
    )
    expected = [("a/b", True, 2, 1, 0.5, 3.5), ("a/b", False, 1, 0, 0.0, None)]
    assert_same_rows(
        ask(queries.first_time_author_outcomes, raw_pull_requests=pull_requests),
        expected,
    )


def test_state_transitions_include_reopens_and_ignore_unchanged_states(ask):
    states = {JANUARY: "open", FEBRUARY: "open", MARCH: "closed", APRIL: "open"}
    rows = [
        make_bronze_row("a/b", ingested_at, pull_request(1, state))
        for ingested_at, state in states.items()
    ] * 2
    assert_same_rows(
        ask(
            queries.pr_state_transitions,
            raw_pull_requests=rows
            + make_bronze_rows(pull_request(1, "open", merged_at="?")),
        ),
        [
            (1, 1, None, "open", utc(JANUARY)),
            (1, 2, "open", "closed", utc(MARCH)),
            (1, 3, "closed", "open", utc(APRIL)),
            (1, 4, "open", "merged", utc(MAY)),
        ],
    )


def test_reverting_to_previous_values_creates_new_scd2_version(ask):
    snapshots = {
        JANUARY: {"id": 1},
        FEBRUARY: {"id": 1, "stargazers_count": 5},
        MARCH: {"id": 1, "language": "Go"},
        APRIL: {"id": "broken"},
        MAY: {"id": 1},
    }
    assert_same_rows(
        ask(
            queries.dim_repositories_history,
            raw_repositories=[
                make_bronze_row("a/b", *snapshot) for snapshot in snapshots.items()
            ],
        ),
        [
            ("a/b", 1, 1, "Unknown", None, None, utc(JANUARY), utc(MARCH), False),
            ("a/b", 2, 1, "Unknown", None, "Go", utc(MARCH), utc(MAY), False),
            ("a/b", 3, 1, "Unknown", None, None, utc(MAY), None, True),
        ],
    )


def test_star_growth_compares_to_previous_month_with_non_null_stars(ask):
    counts = {
        JANUARY: (1, 1),
        "2024-01-31": (10, 2),
        FEBRUARY: (None, 3),
        APRIL: (7, None),
        MAY: (7, 4),
    }
    rows = [
        make_bronze_row(
            "a/b",
            ingested_at,
            {"id": 1, "stargazers_count": stars, "forks_count": forks},
        )
        for ingested_at, (stars, forks) in counts.items()
    ]
    assert_same_rows(
        ask(queries.star_growth_monthly, raw_repositories=rows),
        [
            ("a/b", day(JANUARY), 10, 2, None, None, None),
            ("a/b", day(APRIL), 7, None, day(JANUARY), -3, None),
            ("a/b", day(MAY), 7, 4, day(APRIL), 0, None),
        ],
    )


def test_every_bronze_row_is_keyless_superseded_or_staged(ask):
    commits = make_bronze_rows(
        commit("own"), commit("own"), commit("forked"), {}, stamp=APRIL
    )
    commits += make_bronze_rows(commit("forked"), repo_name="a/fork")
    assert_same_rows(
        ask(
            layer_reconciliation,
            raw_commits=commits,
            raw_repositories=make_bronze_rows({"id": 1}),
        ),
        [
            ("raw_commits", "a/b", 4, 1, 2, 1, 0),
            ("raw_commits", "a/fork", 1, 0, 0, 1, 1),
        ],
    )


def test_dedup_conflicts_only_compare_staged_columns_in_latest_load(ask):
    base_commit = commit("alike", "ann")
    commits = make_bronze_rows(
        commit("settled", "ann"), commit("settled", "bob"), stamp=APRIL
    ) + make_bronze_rows(commit("settled", "cy"))
    commits += make_bronze_rows(
        base_commit,
        json.dumps(json.dumps(base_commit)),
        base_commit | {"html_url": "x"},
    )
    commits += make_bronze_rows(
        commit("torn", "ann"), commit("torn", "ann"), commit("torn", "Ann")
    )
    assert_same_rows(
        ask(dedup_tie_conflicts, raw_commits=commits),
        [("raw_commits", "torn", utc(MAY), 3, 2)],
    )


def test_schema_drift_scans_three_levels_and_counts_each_row_once(ask):
    rows = make_bronze_rows(
        {"a": 1}, {"a": 1.5}, [{"in_array": 1}], stamp=MARCH
    ) + make_bronze_rows({"a": 2, "z": [{"y": 1}]}, stamp=APRIL)
    rows += make_bronze_rows({"a": {"b": {"c": {"too_deep": 1}}}, "a.b": {}, "z": None})
    assert_same_rows(
        ask(payload_schema_drift, raw_commits=rows).drop("table_name"),
        [
            ("a", "number", 3, utc(MARCH), utc(APRIL), 2),
            ("z", "array", 1, utc(APRIL), utc(APRIL), 1),
            ("z", "null", 1, utc(MAY), utc(MAY), 1),
            *(
                (path, "object", 1, utc(MAY), utc(MAY), 1)
                for path in ("a", "a.b", "a.b.c")
            ),
        ],
    )
