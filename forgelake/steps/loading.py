"""Pipeline steps that load data into the warehouse and serve it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.paths import loaded_name, repo_key
from forgelake.lake import ViewLake, Lake, Warehouse, open_lake
from forgelake.plans.ingest import import_bronze
from forgelake.plans.queries import LOAD_STAMP
from forgelake.plans.serve import serve_bronze, serve_models
from forgelake.profiling import tables
from forgelake.scratch import scratch_database
from forgelake.sources.archive import from_landing_root
from forgelake.sources.bronze import with_ingestion_metadata
from forgelake.sources.landing import describe_files, explode_records


def _landed_records(lake: Lake) -> DataFrame:
    return explode_records(
        describe_files(from_landing_root(lake.read("landing_files")))
    )


def repo_path_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's landing file name and the repository name derived from it at load time."""
    responses_df = (
        open_lake(spark, data_dir)
        .read("api_responses")
        .withColumn("repo_key", repo_key("repo_name"))
    )
    return responses_df.select(
        "response_id",
        "repo_name",
        "repo_key",
        loaded_name("repo_key").alias("loaded_name"),
    )


def payload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landing files into one row per record."""
    return _landed_records(open_lake(spark, data_dir))


def bronze_envelope(
    spark: SparkSession, data_dir: str, stamp: datetime = LOAD_STAMP
) -> DataFrame:
    """Preview the rows a load would append to bronze without writing them."""
    return with_ingestion_metadata(_landed_records(open_lake(spark, data_dir)), stamp)


def bronze_ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze tables in the Spark catalog, load them, register them again and return row counts."""
    warehouse = Warehouse.scratch(spark)
    with scratch_database(spark) as database:
        serve_bronze(warehouse, database)
        import_bronze(warehouse, open_lake(spark, data_dir).read_bronze())
        serve_bronze(warehouse, database)
        return tables.row_counts(
            {
                name: spark.table(f"{database}.{name}")
                for name in warehouse.bronze_names()
            }
        )


def bronze_append(
    spark: SparkSession, data_dir: str, stamp: datetime = LOAD_STAMP
) -> DataFrame:
    """Append the landed commits to bronze and return the row count per ingestion timestamp."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_bronze(warehouse, lake.read_bronze(["raw_commits"]))
    commits_df = _landed_records(lake).filter(F.col("entity") == "commits")
    warehouse.bronze.append(
        "raw_commits", with_ingestion_metadata(commits_df, stamp), "landed"
    )
    return (
        warehouse.read("raw_commits")
        .groupBy("ingested_at")
        .agg(F.count("*").alias("total_rows"))
    )


def table_scan(
    spark: SparkSession, data_dir: str, name: str = "raw_repositories"
) -> DataFrame:
    """Read a source table or model by name."""
    return open_lake(spark, data_dir).read(name)


def materialize(
    spark: SparkSession,
    data_dir: str,
    name: str = "stg_repositories",
    stored: bool = True,
) -> DataFrame:
    """Publish a model to the Spark catalog as a table or a view over bronze, and read it back by name."""
    lake = open_lake(spark, data_dir)
    if not stored:
        ViewLake(spark, lake.source).create_views([name])
        return spark.table(name)
    warehouse = Warehouse.scratch(spark)
    warehouse.tables[name].replace(lake.detail(name))
    with scratch_database(spark) as database:
        serve_models(warehouse, database, [name])
        return spark.table(f"{database}.{name}")


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns and row counts for the tables upstream of bronze: tracked repos, responses and landing files."""
    lake = open_lake(spark, data_dir)
    table_names = ("tracked_repositories", "api_responses", "landing_files")
    return tables.column_catalog({name: lake.read(name) for name in table_names})
