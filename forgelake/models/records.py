"""Union bronze tables into one DataFrame for audits and profiling that apply to all entity types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.documents import VariantAccessor
from forgelake.operators.payloads import evaluate_once, payload, with_payload
from forgelake.operators.rows import stack

BronzeTables = Mapping[str, DataFrame]


def record_key(record: VariantAccessor, is_commit: Column) -> Column:
    """Return a record's natural key as a string: the SHA for commits, or the integer id otherwise."""
    return F.when(is_commit, record["sha"].text()).otherwise(
        record["id"].integer().cast("string")
    )


def parse_bronze_records(bronze_tables: BronzeTables) -> DataFrame:
    """Return all bronze rows with their `table_name`, parsed payload and nullable `record_key`."""
    key = record_key(payload(), is_commit=F.col("table_name") == "raw_commits")
    return with_payload(stack(bronze_tables, "table_name")).withColumn(
        "record_key", evaluate_once(key)
    )
