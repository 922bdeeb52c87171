"""Tests for each data quality check type, using invalid rows since an empty result proves little."""

import pytest

from forgelake.operators.rows import constant_rows
from forgelake.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    evaluate,
)
from forgelake.quality.declarations import DeclarationError, read_declarations
from forgelake.quality.queries import check_suite, declared_checks
from tests.support import assert_same_rows, collect_rows

UNIQUE_CHECK = Unique("child", "id")
NOT_NULL_CHECK = NotNull("child", "id")
ACCEPTED_VALUES_CHECK = AcceptedValues("child", "state", ("open", "closed"))
RELATIONSHIPS_CHECK = Relationships("child", "id", "parent", "key")


@pytest.fixture(scope="module")
def read(spark):
    child_rows = [
        (1, "open"),
        (1, "OPEN"),
        (1, "OPEN"),
        (2, ""),
        (3, None),
        (3, "closed"),
        (None, "open"),
        (None, None),
    ]
    return {
        "child": constant_rows(spark, child_rows, "id long, state string"),
        "parent": constant_rows(spark, [(2,), (2,), (9,), (9,), (None,)], "key long"),
    }.get


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (UNIQUE_CHECK, [(1, 3), (3, 2)]),
        (NOT_NULL_CHECK, [(None, "open"), (None, None)]),
        (ACCEPTED_VALUES_CHECK, [(1, "OPEN"), (1, "OPEN"), (2, "")]),
        (
            RELATIONSHIPS_CHECK,
            [(1, "open"), (1, "OPEN"), (1, "OPEN"), (3, None), (3, "closed")],
        ),
    ],
)
def test_violations(read, check, violations):
    assert_same_rows(check.violations(read), violations)


def test_failures_count_values_or_rows_depending_on_check_type(read):
    results_df = evaluate(
        [
            UNIQUE_CHECK,
            NOT_NULL_CHECK,
            ACCEPTED_VALUES_CHECK,
            RELATIONSHIPS_CHECK,
            Relationships("parent", "key", "parent", "key"),
        ],
        read,
    )
    assert_same_rows(
        results_df,
        [
            ("child", "id", "unique", 2, 5, "fail"),
            ("child", "id", "not_null", 2, 2, "fail"),
            ("child", "state", "accepted_values", 2, 3, "fail"),
            ("child", "id", "relationships", 5, 5, "fail"),
            ("parent", "key", "relationships", 0, 0, "pass"),
        ],
    )


def test_valid_declared_checks_run_when_others_error(spark, golden_export, tmp_path):
    (tmp_path / "checks.yml").write_text("""
        models:
          - name: fct_commits
            columns:
              - {name: commit_date, tests: [not_null, not_null]}
              - {name: typo, tests: [unique]}
              - {name: commit_day_of_week, data_tests: [accepted_values: {arguments: {values: [2, 3, 4, 5, 6]}}]}
              - {name: author_name, tests: [relationships: {to: "ref('dim_authors')", field: author_name}]}
              - {name: repo_id, tests: [relationships: {to: dim_typo, field: repo_id}]}
          - {name: fct_pull_requests, columns: [{name: is_merged, tests: [accepted_values: {values: [true, false]}]}]}
        sources:
          - tables: [{name: raw_commits, columns: [{name: repo_name, tests: [unique]}]}]
        """)
    assert_same_rows(
        declared_checks(spark, golden_export, [tmp_path / "checks.yml"]),
        [
            ("fct_commits", "commit_date", "not_null", 1, 1, "fail"),
            ("fct_commits", "typo", "unique", None, None, "error"),
            ("fct_commits", "commit_day_of_week", "accepted_values", 2, 2, "fail"),
            ("fct_commits", "author_name", "relationships", 1, 1, "fail"),
            ("fct_commits", "repo_id", "relationships", None, None, "error"),
            ("fct_pull_requests", "is_merged", "accepted_values", 0, 0, "pass"),
            ("raw_commits", "repo_name", "unique", 1, 6, "fail"),
        ],
    )


def test_reports_results_when_all_checks_error(read):
    assert collect_rows(evaluate([NotNull("child", "typo")], read)) == [
        ("child", "typo", "not_null", None, None, "error")
    ]


@pytest.mark.parametrize("tests", ["[uniqe]", "[accepted_values]", "[{"])
def test_invalid_declaration_raises_error(tmp_path, tests):
    (tmp_path / "checks.yml").write_text(
        f"models: [{{name: a, columns: [{{name: b, tests: {tests}}}]}}]"
    )
    with pytest.raises(DeclarationError, match="checks.yml"):
        read_declarations([tmp_path / "checks.yml"])


def test_check_suite_detects_orphaned_commit_and_invalid_pr_state(spark, golden_export):
    results = collect_rows(check_suite(spark, golden_export))
    assert len(results) == 23
    assert sorted(row for row in results if row[-1] != "pass") == [
        ("fct_commits", "repo_id", "not_null", 1, "fail"),
        ("stg_pull_requests", "state", "accepted_values", 1, "fail"),
    ]
