"""Incremental refresh of published models from the bronze streams."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.lake import Warehouse
from forgelake.models.catalog import MODELS, get_bronze_inputs
from forgelake.operators.rows import stack
from forgelake.plans.refresh import refresh
from forgelake.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_bronze_stream


def follow_models(
    warehouse: Warehouse,
    models: Collection[str] = tuple(MODELS),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge new bronze rows into `models` and their upstream models.

    The bronze tables are unioned into one stream so that a single writer updates the models. The stored silver rows
    act as the state: they determine whether an incoming row is the latest for its key, regardless of arrival order.
    """
    tables = get_bronze_inputs(models)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        batch_by_table = {
            table: batch_df.filter(F.col("table_name") == table).drop("table_name")
            for table in tables
        }
        refresh(warehouse, batch_by_table, batch_id, models)

    return start_bronze_stream(
        warehouse,
        tables,
        "models",
        partial(stack, label="table_name"),
        merge_batch,
        pace,
    )
