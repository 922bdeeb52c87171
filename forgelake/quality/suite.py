"""The 23 built-in model checks, and a runner for built-in or custom checks on a warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row

from forgelake.lake import Warehouse
from forgelake.models.catalog import MODELS
from forgelake.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationships,
    Unique,
    evaluate,
)
from forgelake.sources.tables import Table

log = logging.getLogger(__name__)

_FACTS = ("fct_commits", "fct_pull_requests")

PULL_REQUEST_STATES = AcceptedValues("stg_pull_requests", "state", ("open", "closed"))

CHECKS = (
    *(
        check_cls(name, model.identifier)
        for name, model in MODELS.items()
        for check_cls in (Unique, NotNull)
    ),
    NotNull("stg_repositories", "full_name"),
    NotNull("stg_commits", "repo_name"),
    PULL_REQUEST_STATES,
    *(NotNull(fact, "repo_id") for fact in _FACTS),
    *(Relationships(fact, "repo_id", "dim_repositories", "repo_id") for fact in _FACTS),
)


@dataclass(frozen=True)
class CheckReport:
    """Results of a check run, with one outcome row per check."""

    outcomes: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [outcome for outcome in self.outcomes if outcome.status == "fail"]

    @property
    def errors(self) -> list[Row]:
        return [outcome for outcome in self.outcomes if outcome.status == "error"]

    @property
    def totals(self) -> str:
        passed_count = len(self.outcomes) - len(self.failed) - len(self.errors)
        error_suffix = f", {len(self.errors)} in error" if self.errors else ""
        return f"{passed_count} checks passed, {len(self.failed)} failed{error_suffix}."

    def __str__(self) -> str:
        lines = (
            f"{row.model}.{row.column_name} {row.check_name}: "
            + (
                f"{row.failures} failures in {row.failing_rows} rows"
                if row.failures
                else "no such table or column"
            )
            for row in self.failed + self.errors
        )
        return "\n".join([self.totals, *sorted(lines)])


def check_outcomes(warehouse: Warehouse) -> Table:
    """Return the table that stores the outcomes of the latest check run."""
    return warehouse.result("check_outcomes", "model", "column_name", "check_name")


def run_checks(
    warehouse: Warehouse, run_id: str | None = None, checks: Sequence[Check] = CHECKS
) -> CheckReport:
    """Evaluate `checks` against the published models and bronze tables, and store the outcomes."""
    table = check_outcomes(warehouse)
    table.replace(evaluate(checks, warehouse.read), run_id)
    report = CheckReport(table.read().collect())
    level = logging.WARNING if report.failed or report.errors else logging.INFO
    log.log(level, "%s See %s.", report.totals, table.path)
    return report
