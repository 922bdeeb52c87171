"""Source tables exported to a single directory, each as a Parquet file or directory named `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.entities import BRONZE_TABLES
from forgelake.sources import folders
from forgelake.sources.api import RESPONSE_SCHEMA
from forgelake.sources.bronze import BRONZE_SCHEMA

SCHEMAS = {
    **dict.fromkeys(BRONZE_TABLES, BRONZE_SCHEMA),
    "tracked_repositories": "repo_name string",
    "api_responses": RESPONSE_SCHEMA,
    "landing_files": "file_path string, modified_at timestamp, body string",
}

_SUFFIX = ".parquet"


def table_names(spark: SparkSession, root: str) -> list[str]:
    return [
        name.removesuffix(_SUFFIX)
        for name in folders.list_children(spark, root)
        if name.endswith(_SUFFIX)
    ]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{root}/{name}{_SUFFIX}")
