"""Full build of the silver and gold models from the complete bronze history."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from uuid import uuid4

from forgelake.lake import Warehouse
from forgelake.models.catalog import MODELS, Model, get_build_tiers
from forgelake.models.records import BronzeTables
from forgelake.plans.serve import keeping_served
from forgelake.session import run_concurrently, small_splits
from forgelake.sources.folders import checked_name

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when at least one model fails to build."""


@dataclass
class BuildReport:
    """Build status of each model. Failed and skipped models keep their last published version."""

    built: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def raise_on_failure(self) -> None:
        for error in self.failed.values():
            raise BuildError(
                f"Failed: {sorted(self.failed)}. Skipped: {sorted(self.skipped)}."
            ) from error


def build(
    warehouse: Warehouse,
    models: Collection[str] = tuple(MODELS),
    run_id: str | None = None,
    bronze: BronzeTables | None = None,
) -> BuildReport:
    """Fully rebuild `models`, reading any unselected upstream model at its last published version.

    A failure skips only the downstream models. Pass the `run_id` of an interrupted build to resume it: models
    already written by that run are rebuilt only if their inputs have changed since. `bronze` overrides the
    warehouse's own bronze tables.
    """
    if unknown_models := set(models) - MODELS.keys():
        raise ValueError(f"Unknown models: {sorted(unknown_models)}.")
    run_id = checked_name(run_id or uuid4().hex)
    overrides = bronze or {}
    report = BuildReport()

    def build_model(model: Model) -> None:
        if any(
            name in report.failed or name in report.skipped for name in model.inputs
        ):
            report.skipped.append(model.name)
            return
        try:
            if not (
                warehouse.tables[model.name].has(run_id) and warehouse.is_current(model)
            ):
                inputs = [
                    overrides[name] if name in overrides else warehouse.read(name)
                    for name in model.inputs
                ]
                warehouse.publish(model, model.for_build(*inputs), run_id)
        except Exception as error:
            log.exception("Building %s failed.", model.name)
            report.failed[model.name] = error
        else:
            report.built += MODELS.keys() & {model.name}

    with keeping_served(warehouse), small_splits(warehouse.spark):
        for tier in get_build_tiers(models):
            run_concurrently(warehouse.spark, build_model, tier)
    return report
