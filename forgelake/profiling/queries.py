"""Queries that run each profile on a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.lake import Warehouse, open_lake
from forgelake.models.staging import commit_snapshots
from forgelake.profiling import payloads, sketches, tables
from forgelake.sources.bronze import BRONZE_SCHEMA

log = logging.getLogger(__name__)


def bronze_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in the bronze namespace with their columns and row counts."""
    lake = open_lake(spark, data_dir)
    required_columns = [field.name for field in BRONZE_SCHEMA if not field.nullable]
    return tables.column_catalog(
        lake.read_bronze(lake.bronze_names()), required_columns
    )


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null payloads and repositories per table. Log each schema and warn if a table has no payloads."""
    bronze = open_lake(spark, data_dir).read_bronze()
    for name, df in bronze.items():
        log.info("%s has the columns %s.", name, ", ".join(map(" ".join, df.dtypes)))
        if df.select(F.octet_length("raw_payload")).dropna().first() is None:
            log.warning("%s holds no payload.", name)
    return tables.bronze_profile(bronze)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bronze table."""
    return tables.row_counts(open_lake(spark, data_dir).read_bronze())


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample row from each bronze table as column-value pairs."""
    return tables.table_sample(open_lake(spark, data_dir).read_bronze())


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three rows from each staging model."""
    lake = open_lake(spark, data_dir)
    return tables.silver_preview(
        *lake.read_all("stg_repositories", "stg_commits", "stg_pull_requests")
    )


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze payloads by wrapping, root type and array shape."""
    return payloads.shape_profile(open_lake(spark, data_dir).read_bronze())


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze payloads containing each JSON key."""
    return payloads.key_profile(open_lake(spark, data_dir).read_bronze())


def payload_path_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values at each author JSON path in each bronze table."""
    return payloads.path_probe(open_lake(spark, data_dir).read_bronze())


def field_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of each typed staging field by cast outcome."""
    return payloads.cast_profile(open_lake(spark, data_dir).read_bronze())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each payload field and type was first and last seen."""
    return payloads.schema_drift(open_lake(spark, data_dir).read_bronze())


def approx_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the repository count, record count and payload size of each bronze table."""
    return sketches.bronze_estimates(open_lake(spark, data_dir).read_bronze())


def approx_distinct_committers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches to `target` and use them to estimate distinct committers at four aggregation levels."""
    sketch_table = Warehouse.at(spark, target).result(
        "committer_sketches", "repo_name", "month_start"
    )
    sketch_table.replace(
        sketches.committer_sketches(open_lake(spark, data_dir).read("stg_commits"))
    )
    return sketches.committer_estimates(sketch_table.read())


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of pull request resolution time, per language and overall."""
    lake = open_lake(spark, data_dir)
    return sketches.lead_time_quantiles(
        *lake.read_all("stg_pull_requests", "dim_repositories")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repositories and authors that account for at least 1% of the raw commit rows."""
    snapshots = commit_snapshots(open_lake(spark, data_dir).read("raw_commits"))
    return sketches.heavy_hitters(
        snapshots, {"repository": "repo_name", "author": "author_name"}
    )
