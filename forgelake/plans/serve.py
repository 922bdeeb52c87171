"""Register a warehouse in the Spark catalog so SQL users and dashboards can query it by name.

No data is copied. The catalog only references warehouse files, so dropping a database loses no data. The warehouse
tracks each registered table or view with an empty marker directory, `served/DATABASE/NAME`, and every build and
refresh keeps those relations up to date.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from forgelake.entities import BRONZE_TABLES
from forgelake.lake import Warehouse
from forgelake.models.catalog import MODELS, SILVER
from forgelake.session import run_concurrently
from forgelake.sources import folders
from forgelake.sources.bronze import BRONZE_SCHEMA


def serve_bronze(warehouse: Warehouse, database: str) -> None:
    """Create the database and its three bronze tables if missing, and refresh the tables to pick up new batches."""
    warehouse.bronze.ensure_tables()
    _publish_views(warehouse, database, BRONZE_TABLES)


def serve_models(
    warehouse: Warehouse, database: str, models: Collection[str] = tuple(MODELS)
) -> None:
    """Register a view for each model that tracks its latest committed version."""
    _publish_views(warehouse, database, models)


def refresh_served_views(warehouse: Warehouse) -> None:
    """Point all registered tables and views at the current versions."""
    served_dir = f"{warehouse.root}/served"
    for database in folders.list_children(warehouse.spark, served_dir):
        _publish_views(
            warehouse,
            database,
            folders.list_children(warehouse.spark, f"{served_dir}/{database}"),
        )


@contextmanager
def keeping_served(warehouse: Warehouse) -> Iterator[None]:
    """Refresh the served views before a job, in case the previous one was killed, and after it, even on failure.

    A view is therefore never more than one version behind, and retention preserves that version.
    """
    refresh_served_views(warehouse)
    try:
        yield
    finally:
        refresh_served_views(warehouse)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _publish_views(warehouse: Warehouse, database: str, names: Collection[str]) -> None:
    spark = warehouse.spark
    location = folders.qualify_path(
        spark, f"{warehouse.root}/catalog/{folders.checked_name(database)}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{location}}",
        location=location,
    )
    run_concurrently(spark, partial(_publish_view, warehouse, database), names)


def _publish_view(warehouse: Warehouse, database: str, name: str) -> None:
    spark = warehouse.spark
    relation = f"{_quote_identifier(database)}.{name}"
    is_new = not spark.catalog.tableExists(relation)
    if name in BRONZE_TABLES:
        if is_new:
            path = folders.qualify_path(spark, warehouse.bronze.path(name))
            spark.catalog.createTable(
                relation, path, "parquet", BRONZE_SCHEMA, recursiveFileLookup="true"
            )
        spark.catalog.refreshTable(relation)
    else:
        query = _view_query(warehouse, name)
        # Use ALTER VIEW because replacing a view drops it first, so a concurrent reader could find it missing.
        if is_new or query not in spark.sql(f"SHOW CREATE TABLE {relation}").first()[0]:
            spark.sql(f"{'CREATE' if is_new else 'ALTER'} VIEW {relation} AS {query}")
    folders.create(spark, f"{warehouse.root}/served/{database}/{name}")


def _view_query(warehouse: Warehouse, name: str) -> str:
    model = MODELS[name]
    table = warehouse.tables[name]
    schema = model.show(table.read(())).schema
    active_dirs = table.manifest().folders
    if not active_dirs:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    source_sql = "parquet." + _quote_identifier(
        f"{folders.qualify_path(warehouse.spark, table.path)}/{{{','.join(active_dirs)}}}"
    )
    if model.layer == SILVER:
        source_sql = f"(SELECT *, ingested_at AS staged_at FROM {source_sql} WHERE {model.identifier} IS NOT NULL)"
    return f"SELECT {', '.join(schema.names)} FROM {source_sql}"
