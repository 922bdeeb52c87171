"""CLI entry point: `python -m forgelake COMMAND`. Exits with status 1 if the job or its checks fail."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forgelake.entities import BRONZE_TABLES
from forgelake.lake import Warehouse, open_lake
from forgelake.models.catalog import MODELS, with_upstream
from forgelake.plans import ingest, maintenance, rollback, serve
from forgelake.plans.build import BuildError, build
from forgelake.plans.elt import run_elt
from forgelake.plans.refresh import refresh
from forgelake.quality.declarations import DeclarationError, read_declarations
from forgelake.quality.ingestion import load_audit
from forgelake.quality.suite import CHECKS, run_checks
from forgelake.registry import all_queries
from forgelake.scratch import materialize, scratch_scope
from forgelake.session import build_session
from forgelake.sources import api, folders
from forgelake.sources.landing import LandingFolder, describe_files
from forgelake.streaming import counters
from forgelake.streaming.ingest import start_landing_stream
from forgelake.streaming.models import follow_models
from forgelake.streaming.runner import TriggerConfig

_QUERY_OPTIONS = ("cutoff", "target", "declared", "topics", "min_score")

_BRONZE_STREAMS = {
    "models": follow_models,
    "load-quality": counters.follow_load_quality,
    "daily-commits": counters.follow_daily_commits,
}


class CommandError(Exception):
    """Raised when a CLI command cannot complete."""


# User-fixable errors, reported without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    BuildError,
    CommandError,
    DeclarationError,
    FileNotFoundError,
    ingest.MalformedFilesError,
)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _resolve_batch_timestamp(args: Namespace) -> datetime:
    batch_ts = args.stamp or datetime.now(timezone.utc)
    print(
        f"Batch {ingest.batch_id_of(batch_ts)}. To resume it after a stop, pass --stamp {batch_ts.isoformat()}"
    )
    return batch_ts


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(api.RESPONSE_SCHEMA).parquet(path)


def _require_landing_folder(spark: SparkSession, args: Namespace) -> LandingFolder:
    """Return the landing folder, raising if it is missing so a mistyped path is not treated as empty."""
    if not folders.exists(spark, args.landing):
        raise CommandError(f"There is no landing folder at {args.landing}.")
    return LandingFolder(spark, args.landing)


def _build_trigger_options(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.interval, args.max_bytes)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, format=args.format, header=True)
    else:
        df.show(args.rows, truncate=False)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Run the ELT pipeline: land, load, build and check. Failed checks are reported but do not fail the run."""
    responses_df = _read_responses(spark, args.responses) if args.responses else None
    landing = (
        LandingFolder(spark, args.landing)
        if args.responses
        else _require_landing_folder(spark, args)
    )
    print(
        run_elt(
            responses_df,
            landing,
            Warehouse(spark, args.warehouse),
            _resolve_batch_timestamp(args),
        )
    )


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Write API responses to the landing folder."""
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    landed_df = ingest.land_responses(
        _read_responses(spark, args.responses), landing, warehouse
    )
    print(
        f"Landed {landed_df.count()} documents. Refused responses are in {ingest.refused_responses(warehouse).path}."
    )


def _cmd_scan(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load, showing the result for each landing file and the totals per entity."""
    landing = _require_landing_folder(spark, args)
    files_df = materialize(
        describe_files(landing.read(landing.list(args.day))).drop("body", "payloads")
    )
    _output_result(files_df, args)
    load_audit(files_df).show()


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Append the landing folder's records to bronze."""
    landing = _require_landing_folder(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    batch_ts = _resolve_batch_timestamp(args)
    updated_tables = ingest.load_files(
        landing.documents(args.day), warehouse, batch_ts, strict=args.strict
    )
    row_counts = {
        table: warehouse.bronze.read(table, ingest.batch_id_of(batch_ts)).count()
        for table in updated_tables
    }
    print(f"Appended: {row_counts or 'nothing'}")


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a warehouse's bronze layer from existing tables."""
    ingest.import_bronze(
        Warehouse(spark, args.warehouse), open_lake(spark, args.data).read_bronze()
    )


def _cmd_build(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild all or selected models from bronze."""
    models = args.model or MODELS
    report = build(
        Warehouse(spark, args.warehouse),
        with_upstream(models) if args.upstream else models,
        args.run_id,
    )
    print(f"Built: {sorted(report.built)}")
    report.raise_on_failure()


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge one bronze batch into the models."""
    warehouse = Warehouse(spark, args.warehouse)
    updated_tables = [
        table
        for table in BRONZE_TABLES
        if warehouse.bronze.has_batch(table, args.batch_id)
    ]
    if not updated_tables:
        raise CommandError(f"Bronze has no batch {args.batch_id}.")
    if not all(warehouse.tables[name].exists() for name in MODELS):
        raise CommandError("Build the models before the first refresh.")
    refresh(
        warehouse,
        {
            table: warehouse.bronze.read(table, args.batch_id)
            for table in updated_tables
        },
        args.batch_id,
    )


def _cmd_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back the bronze loads for the given UTC dates and repair the models."""
    rollback.roll_back_loads(Warehouse(spark, args.warehouse), args.days)


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Run built-in or YAML-defined data quality checks on the published models."""
    if not folders.exists(spark, args.warehouse):
        raise CommandError(f"No table has been published at {args.warehouse}.")
    checks = read_declarations(args.declared) if args.declared else CHECKS
    report = run_checks(Warehouse(spark, args.warehouse), checks=checks)
    print(report)
    if report.failed or report.errors:
        raise CommandError("Some checks did not pass.")


def _cmd_serve(spark: SparkSession, args: Namespace) -> None:
    """Register bronze tables and models in a Spark catalog database that later jobs keep up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    serve.serve_models(warehouse, args.database)
    serve.serve_bronze(warehouse, args.database)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated bronze tables to a new warehouse."""
    maintenance.compact_bronze(
        open_lake(spark, args.data).read_bronze(), Warehouse(spark, args.warehouse)
    )


def _cmd_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders of old table versions that are eligible for deletion."""
    warehouse = Warehouse(spark, args.warehouse)
    for folder in (
        *warehouse.obsolete_folders(),
        *rollback.list_replaced_batches(warehouse),
    ):
        print(folder)


def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Show the overview as of the start of each given date."""
    _output_result(
        maintenance.replay_overview(
            open_lake(spark, args.data).read_bronze(), args.days
        ),
        args,
    )


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new and overwritten landing files into bronze."""
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    start_landing_stream(
        landing, warehouse, pace=_build_trigger_options(args)
    ).awaitTermination()


def _cmd_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream new bronze rows into the models or into running counts."""
    _BRONZE_STREAMS[args.stream](
        Warehouse(spark, args.warehouse), pace=_build_trigger_options(args)
    ).awaitTermination()


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query."""
    query = all_queries()[args.name]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _QUERY_OPTIONS and value is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise CommandError(f"{args.name} takes no {' or '.join(sorted(unsupported))}.")
    _output_result(query(spark, args.data, **options), args)


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the bronze tables and the models."""
    open_lake(spark, args.data).create_views()
    _output_result(spark.sql(args.statement), args)


_ARGUMENTS = {
    "data": dict(help="a warehouse, or a folder of NAME.parquet tables"),
    "warehouse": dict(help="the warehouse folder"),
    "landing": dict(help="the landing folder"),
    "database": dict(type=folders.checked_name, help="the database's name"),
    "responses": dict(help="a Parquet table of API responses"),
    "batch_id": dict(type=folders.checked_name, help="as printed by the load"),
    "days": dict(nargs="+", type=date.fromisoformat),
    "stream": dict(choices=_BRONZE_STREAMS),
    "name": dict(
        choices=all_queries(), metavar="name", help="one of those shown by `list`"
    ),
    "statement": dict(),
    "--responses": dict(help="a Parquet table of API responses to land first"),
    "--stamp": dict(type=_parse_timestamp, help="the batch's stamp; by default now"),
    "--day": dict(
        action="append", type=date.fromisoformat, help="read only this day's folders"
    ),
    "--strict": dict(action="store_true", help="stop on malformed files"),
    "--model": dict(action="append", choices=MODELS),
    "--upstream": dict(
        action="store_true", help="also build what the chosen models read"
    ),
    "--run-id": dict(
        type=folders.checked_name,
        help="give the same id again to resume a stopped build",
    ),
    "--interval": dict(
        help="keep running, such as '5 minutes'; by default stop when caught up"
    ),
    "--max-bytes": dict(
        type=int, help="the most that one micro-batch takes from each source"
    ),
    "--cutoff": dict(
        type=_parse_timestamp, help="where a predictor's training data ends"
    ),
    "--target": dict(help="a warehouse in which to keep what the query stores"),
    "--declared": dict(
        action="append", metavar="FILE", help="a YAML file that declares checks"
    ),
    "--topics": dict(type=int, help="into how many topics to cluster"),
    "--min-score": dict(type=float, help="the least score of a suggestion"),
    "--output": dict(help="write the result to this new folder instead of showing it"),
    "--format": dict(default="parquet", choices=("parquet", "json", "csv")),
    "--rows": dict(type=int, default=20, help="how many rows to show"),
}

_OUTPUT_OPTIONS = ("--output", "--format", "--rows")

_COMMANDS = {
    "run": (_cmd_run, "landing", "warehouse", "--responses", "--stamp"),
    "land": (_cmd_land, "responses", "landing", "warehouse"),
    "scan": (_cmd_scan, "landing", "--day", *_OUTPUT_OPTIONS),
    "load": (_cmd_load, "landing", "warehouse", "--stamp", "--day", "--strict"),
    "import": (_cmd_import, "data", "warehouse"),
    "build": (_cmd_build, "warehouse", "--model", "--upstream", "--run-id"),
    "refresh": (_cmd_refresh, "warehouse", "batch_id"),
    "withdraw": (_cmd_withdraw, "warehouse", "days"),
    "check": (_cmd_check, "warehouse", "--declared"),
    "serve": (_cmd_serve, "warehouse", "database"),
    "compact": (_cmd_compact, "data", "warehouse"),
    "obsolete": (_cmd_obsolete, "warehouse"),
    "replay": (_cmd_replay, "data", "days", *_OUTPUT_OPTIONS),
    "watch": (_cmd_watch, "landing", "warehouse", "--interval", "--max-bytes"),
    "follow": (_cmd_follow, "stream", "warehouse", "--interval", "--max-bytes"),
    "query": (
        _cmd_query,
        "name",
        "data",
        "--cutoff",
        "--target",
        "--declared",
        "--topics",
        "--min-score",
        *_OUTPUT_OPTIONS,
    ),
    "sql": (_cmd_sql, "statement", "data", *_OUTPUT_OPTIONS),
}


def _get_doc_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgelake")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34} {_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgelake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.handler(spark, args)
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0
