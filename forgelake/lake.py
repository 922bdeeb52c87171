"""Access bronze tables and models by name, from a published warehouse or directly from a Parquet export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.entities import BRONZE_TABLES
from forgelake.models.catalog import (
    MODELS,
    RECORD_KEYS,
    SILVER,
    AGGREGATE_STATE_MODEL,
    Model,
)
from forgelake.operators.joins import fits_broadcast
from forgelake.scratch import materialize, scratch_folder
from forgelake.session import run_concurrently
from forgelake.sources import exports, folders
from forgelake.sources.bronze import Bronze
from forgelake.sources.tables import Table, bucket_count


class Lake(ABC):
    """Base class for reading tables and models by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def source(self, name: str) -> DataFrame:
        """Read a source table, i.e. one that is ingested rather than derived."""

    @abstractmethod
    def detail(self, name: str) -> DataFrame:
        """Read a model with its storage schema, which includes extra payload fields for staging models."""

    def read(self, name: str) -> DataFrame:
        return (
            MODELS[name].show(self.detail(name))
            if name in MODELS
            else self.source(name)
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def bronze_names(self) -> list[str]:
        """List the tables in the bronze namespace."""
        return list(BRONZE_TABLES)

    def read_bronze(self, names: Iterable[str] = BRONZE_TABLES) -> dict[str, DataFrame]:
        return {name: self.source(name) for name in names}

    def reuse(
        self, names: Collection[str], columns: Collection[str] | None = None
    ) -> Lake:
        """Hint that these models will be read repeatedly, optionally limited to `columns`."""
        return self

    def create_views(self, names: Iterable[str] = (*BRONZE_TABLES, *MODELS)) -> None:
        """Register tables and models as temporary views for `spark.sql`."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


class ViewLake(Lake):
    """A lake whose models are unmaterialized views, recomputed from the sources on each use."""

    def __init__(self, spark: SparkSession, read_source: Callable[[str], DataFrame]):
        super().__init__(spark)
        self._read_source = read_source
        self._known: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        return self._read_source(name)

    def detail(self, name: str) -> DataFrame:
        model = MODELS[name]
        return model.compute(*self.read_all(*(model.direct_inputs or model.inputs)))

    def read(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = super().read(name)
        return self._known[name]

    def reuse(
        self, names: Collection[str], columns: Collection[str] | None = None
    ) -> Lake:
        """Materialize the requested columns once. Pruned columns stay in the schema but raise if evaluated."""

        def prune_and_materialize(name: str) -> DataFrame:
            df = self.read(name)
            pruned_columns = {
                field.name: F.raise_error(
                    f"{name}.{field.name} was not announced."
                ).cast(field.dataType)
                for field in df.schema
                if columns is not None and field.name not in columns
            }
            return (
                materialize(df.drop(*pruned_columns))
                .withColumns(pruned_columns)
                .select(df.columns)
            )

        self._known.update(
            zip(names, run_concurrently(self.spark, prune_and_materialize, names))
        )
        return self


class ParquetExport(ViewLake):
    """A read-only folder with one `NAME.parquet` per source table."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, partial(exports.read_table, spark, root))
        self.root = root

    def bronze_names(self) -> list[str]:
        return [
            name
            for name in exports.table_names(self.spark, self.root)
            if name.startswith("raw_")
        ]


class Warehouse(Lake):
    """A folder with `bronze`, `silver` and `gold` namespaces, plus `results` for the output of other jobs."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.bronze = Bronze(spark, f"{self.root}/bronze")
        self.tables = {
            model.name: Table(
                spark, f"{self.root}/{model.layer}/{model.name}", model.key
            )
            for model in (*MODELS.values(), AGGREGATE_STATE_MODEL)
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at `root`, or create a temporary one if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def basis(self, model: Model) -> list | None:
        """Return the upstream silver versions `model` would reflect if built now, or None for a silver model."""
        if model.layer == SILVER:
            return None
        inputs = (
            (MODELS[name].layer, self.tables[name])
            for name in model.inputs
            if self.tables[name].exists()
        )
        return [
            table.versions()[-1] if layer == SILVER else table.manifest().basis
            for layer, table in inputs
        ]

    def is_current(self, model: Model) -> bool:
        """Return whether `model` is published and none of its upstream models has changed since."""
        table = self.tables[model.name]
        return table.exists() and table.manifest().basis == self.basis(model)

    def publish(self, model: Model, df: DataFrame, tag: str) -> None:
        """Overwrite `model` with `df`, computed from the current inputs, even if `tag` was already used."""
        table = self.tables[model.name]
        num_buckets = bucket_count(self.spark, model.key in RECORD_KEYS)
        overwrite = (
            table.replace_dealt
            if self._stays_dealt(model, num_buckets)
            else table.replace
        )
        overwrite(df, None if table.has(tag) else tag, self.basis(model), num_buckets)

    def _stays_dealt(self, model: Model, num_buckets: int) -> bool:
        """Return whether `model` preserves the bucketing of its staging table.

        Fact tables share their staging table's keys, so they stay bucketed if the repository IDs are broadcast.
        """
        if model.layer == SILVER or model.key not in RECORD_KEYS:
            return False
        staging, repositories = model.inputs
        return self.tables[
            staging
        ].manifest().buckets == num_buckets and fits_broadcast(self.read(repositories))

    def result(self, name: str, *key_columns: str) -> Table:
        return Table(self.spark, f"{self.root}/results/{name}", *key_columns)

    def obsolete_folders(self) -> list[str]:
        """List the folders of old model and result versions that are eligible for retention cleanup."""
        result_tables = map(
            self.result, folders.list_children(self.spark, f"{self.root}/results")
        )
        return [
            folder
            for table in (*self.tables.values(), *result_tables)
            for folder in table.obsolete_folders()
        ]

    def source(self, name: str) -> DataFrame:
        """Read a bronze or seed table. Seeds, such as tracked repositories, are stored at the root as in an export."""
        if name in self.bronze_names():
            return self.bronze.read(name)
        return exports.read_table(self.spark, self.root, name)

    def detail(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def bronze_names(self) -> list[str]:
        return self.bronze.tables()


def open_lake(spark: SparkSession, root: str) -> Lake:
    """Open `root` as a warehouse if it has a bronze layer, otherwise as a Parquet export."""
    root = str(root)
    return (
        Warehouse(spark, root)
        if folders.exists(spark, f"{root}/bronze")
        else ParquetExport(spark, root)
    )
