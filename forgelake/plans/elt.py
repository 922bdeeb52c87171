"""End-to-end ELT pipeline: land, load, build and run data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame

from forgelake.lake import Warehouse
from forgelake.plans.build import build
from forgelake.plans.ingest import batch_id_of, land_responses, load_files
from forgelake.quality.suite import CheckReport, run_checks
from forgelake.scratch import scratch_scope
from forgelake.sources.landing import LandingFolder


def run_elt(
    responses: DataFrame | None,
    landing: LandingFolder,
    warehouse: Warehouse,
    ingested_at: datetime,
) -> CheckReport:
    """Land `responses`, append the whole landing folder to bronze, rebuild all models and run their checks.

    The run ID is derived from `ingested_at`, so repeating the call resumes an interrupted run. Rejected responses,
    malformed files and failed checks are recorded in the warehouse's result tables and do not fail the run.
    """
    run_id = batch_id_of(ingested_at)
    if responses is not None:
        with scratch_scope(warehouse.spark):
            land_responses(responses, landing, warehouse)
    load_files(landing.documents(), warehouse, ingested_at, run_id)
    build(warehouse, run_id=run_id).raise_on_failure()
    return run_checks(warehouse, run_id)
