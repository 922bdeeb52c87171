"""Entry points for querying the eight models from a data directory.

Silver models are returned as views. Gold models are first published to the `target` warehouse, replacing the
previous version.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelake.lake import Warehouse, open_lake


def _published(
    spark: SparkSession, data_dir: str, model_name: str, target: str | None
) -> DataFrame:
    lake = open_lake(spark, data_dir)
    if isinstance(lake, Warehouse) and target is None:
        return lake.read(model_name)
    table = Warehouse.at(spark, target).tables[model_name]
    table.replace(lake.read(model_name))
    return table.read()


def stg_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each repository name, with typed columns."""
    return open_lake(spark, data_dir).read("stg_repositories")


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each commit, with typed columns."""
    return open_lake(spark, data_dir).read("stg_commits")


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each pull request, with typed columns."""
    return open_lake(spark, data_dir).read("stg_pull_requests")


def dim_repositories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the repository dimension."""
    return _published(spark, data_dir, "dim_repositories", target)


def dim_authors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the contributor dimension, built from commits and pull requests."""
    return _published(spark, data_dir, "dim_authors", target)


def fct_commits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the commit fact table."""
    return _published(spark, data_dir, "fct_commits", target)


def fct_pull_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the pull request fact table."""
    return _published(spark, data_dir, "fct_pull_requests", target)


def mart_repository_overview(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return popularity, commit and pull request metrics for each repository."""
    return _published(spark, data_dir, "mart_repository_overview", target)
