"""Tests for CLI commands, run in the order a scheduler would call them."""

import json
import re

import pytest

from forgelake import cli
from forgelake.quality.declarations import EXTRA_CHECKS
from forgelake.streaming.counters import load_quality
from tests.support import (
    commit,
    pull_request,
    collect_rows,
    utc,
    write_export,
    write_files,
)


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit code and return the captured stdout and stderr."""

    def run_command(*args, code: int = 0) -> str:
        assert cli.main(list(map(str, args))) == code
        return "".join(capsys.readouterr())

    return run_command


def test_initial_run_and_daily_refresh(run, landing_path, warehouse, tmp_path):
    initial_files = {
        "repositories/manual/a_b.json": '{"id": 1}',
        "commits/manual/a_b.json": json.dumps([commit("c")]),
    }
    write_files(landing_path, initial_files)
    assert "23 checks passed" in run(
        "run", landing_path, warehouse.root, "--stamp", "2025-01-01"
    )

    draft_payload = json.dumps([pull_request(7, "draft")])
    write_files(
        landing_path,
        {"pull_requests/ingestion_date=2025-01-02/a_b.json": draft_payload},
    )
    load_output = run("load", landing_path, warehouse.root, "--day", "2025-01-02")
    assert "Appended: {'raw_pull_requests': 1}" in load_output
    run("refresh", warehouse.root, re.search(r"Batch (\S+)\.", load_output)[1])

    assert "stg_pull_requests.state accepted_values: 1 failures" in run(
        "check", warehouse.root, code=1
    )
    assert "1 in error" in run(
        "check", warehouse.root, "--declared", EXTRA_CHECKS, code=1
    )
    assert "draft" in run("sql", "SELECT state FROM fct_pull_requests", warehouse.root)
    run(
        "query",
        "gold_audit",
        warehouse.root,
        "--output",
        tmp_path / "audit",
        "--format",
        "json",
    )
    (audit,) = (
        json.loads(line)
        for part_file in tmp_path.glob("audit/*.json")
        for line in part_file.read_text().splitlines()
    )
    assert (audit["repo_name"], audit["total_commits"], audit["total_prs"]) == (
        "a/b",
        1,
        1,
    )

    run("withdraw", warehouse.root, "2025-01-01")
    assert warehouse.read("fct_commits").isEmpty()


def test_land_writes_successful_responses_to_landing_zone(
    run, landing_path, warehouse, tmp_path
):
    fetched_at = utc("2025-01-01")
    responses = [
        (1, "commits", "a/b", fetched_at, 200, "[1]"),
        (2, "commits", "a/c", fetched_at, 404, "{}"),
    ]
    export = write_export(tmp_path / "export", {"api_responses": responses})
    assert "Landed 1 documents" in run(
        "land", f"{export}/api_responses.parquet", landing_path, warehouse.root
    )
    assert {path.name: path.read_text() for path in landing_path.glob("*/*/*")} == {
        "a_b.json": "[1]"
    }


def test_streams_process_available_data_and_stop(run, landing_path, warehouse):
    write_files(
        landing_path, {"commits/manual/a_b.json": json.dumps([commit("c"), {}])}
    )
    run("watch", landing_path, warehouse.root)
    run("follow", "load-quality", warehouse.root, "--max-bytes", 1000)
    assert collect_rows(
        load_quality(warehouse).read(), "total_rows", "keyless_rows"
    ) == [(2, 1)]


def test_maintenance(run, warehouse, golden_export):
    replay_output = run("replay", golden_export, "2024-02-02", "2024-02-03")
    assert re.findall(r"(2024-02-\d\d).*acme/gone", replay_output) == ["2024-02-02"]

    run("compact", golden_export, warehouse.root)
    for run_id in ("first", "second", "third"):
        run(
            "build",
            warehouse.root,
            "--model",
            "dim_repositories",
            "--upstream",
            "--run-id",
            run_id,
        )
    assert run("obsolete", warehouse.root).splitlines() == [
        f"{warehouse.root}/silver/stg_repositories/00000001-first",
        f"{warehouse.root}/gold/dim_repositories/00000001-first",
    ]


def test_user_errors_print_message_and_exit_nonzero(
    run, landing_path, warehouse, golden_export
):
    assert "no landing folder" in run("load", landing_path, warehouse.root, code=1)
    assert "No table has been published" in run("check", warehouse.root, code=1)
    assert "takes no target" in run(
        "query", "gold_audit", golden_export, "--target", warehouse.root, code=1
    )

    run("import", golden_export, warehouse.root)
    assert "no batch" in run("refresh", warehouse.root, "typo", code=1)
    assert "Build the models" in run("refresh", warehouse.root, "history", code=1)

    # This file is intentionally truncated.
    write_files(landing_path, {"commits/manual/a_b.json": "[{"})
    assert re.search(r"commits/manual/a_b.json.*malformed", run("scan", landing_path))
    assert "malformed" in run("load", landing_path, warehouse.root, "--strict", code=1)
