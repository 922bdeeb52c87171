"""Incremental refresh: merge one batch of bronze rows into the published models without reading bronze history.

Batch rows that are newer than the stored ones are upserted into silver. The resulting change set is computed once,
and each downstream table applies it to its affected buckets; no other bucket is read or written.

Every table records the input versions it was computed from. A table that is stale for any reason other than this
batch, such as an interrupted job, is fully recomputed from silver. No sequence of interruptions, builds and
refreshes can therefore lose a change.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.lake import Warehouse
from forgelake.models import marts, staging, tallies
from forgelake.models.catalog import (
    MODELS,
    SILVER,
    AGGREGATE_STATE_MODEL,
    Model,
    get_build_tiers,
    with_upstream,
)
from forgelake.models.records import BronzeTables
from forgelake.operators.joins import lookup, broadcast_or_salted_lookup
from forgelake.operators.rollups import MeasureSpec, apply_changes, roll_up
from forgelake.operators.rows import union_all
from forgelake.plans.serve import keeping_served
from forgelake.scratch import materialize, scratch_scope
from forgelake.session import run_concurrently
from forgelake.sources.folders import checked_name

_REPOSITORIES = "stg_repositories"

# Above this many rows per bucket, assume a batch affects every bucket to avoid materializing it to inspect its keys.
_ROWS_PER_BUCKET = 32


def refresh(
    warehouse: Warehouse,
    batch: BronzeTables,
    batch_id: str,
    models: Collection[str] = tuple(MODELS),
) -> None:
    """Incrementally update `models` and their upstream models to match a full build that includes `batch`.

    `batch` holds the new rows of each bronze table that has any. Batches may arrive out of order or more than once.
    An interrupted batch must eventually be rerun, but other batches may run first.
    """
    tiers = get_build_tiers(with_upstream(models))
    up_to_date_models = {
        model.name for tier in tiers for model in tier if warehouse.is_current(model)
    }
    job = _IncrementalRefresh(
        warehouse, batch, checked_name(batch_id), up_to_date_models
    )
    with keeping_served(warehouse), scratch_scope(warehouse.spark):
        for tier in tiers:
            run_concurrently(warehouse.spark, job.apply, tier)


class _IncrementalRefresh:
    def __init__(
        self,
        warehouse: Warehouse,
        batch: BronzeTables,
        batch_id: str,
        up_to_date_models: set[str],
    ):
        self.warehouse = warehouse
        self.tables = warehouse.tables
        self.batch = batch
        self.batch_id = batch_id
        # Tables eligible for incremental updates: their only pending or newly applied changes are in `self.changes`.
        self.in_step = up_to_date_models
        # Change set per silver table: upserted rows have `sign` 1, and the rows they replaced have -1.
        self.changes: dict[str, DataFrame] = {}

    def apply(self, model: Model) -> None:
        if not self.in_step.issuperset({model.name, *MODELS.keys() & model.inputs}):
            self.in_step.discard(model.name)
            inputs = [
                self.batch[name] if name in self.batch else self.warehouse.read(name)
                for name in model.inputs
            ]
            self.warehouse.publish(model, model.from_stored(*inputs), self.batch_id)
        elif model.layer == SILVER:
            self._stage(model)
        elif not self.warehouse.is_current(model):
            handlers = {
                "dim_repositories": self._repositories,
                "fct_commits": self._facts,
                "fct_pull_requests": self._facts,
                AGGREGATE_STATE_MODEL.name: self._tallies,
                "dim_authors": self._authors,
                "mart_repository_overview": self._overview,
            }
            handlers[model.name](model, self.warehouse.basis(model))

    def _changed(self, name: str) -> DataFrame:
        return MODELS[name].show(self._stored_changes(name))

    def _stored_changes(self, name: str) -> DataFrame:
        return (
            self.changes[name]
            if name in self.changes
            else self.tables[name].read(()).withColumn("sign", F.lit(1))
        )

    def _arrived(self, name: str) -> DataFrame:
        return self._changed(name).filter(F.col("sign") > 0).drop("sign")

    def _near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets of a table that contain the keys in `keys_df`."""
        return self.tables[name].read(self.tables[name].buckets_of(keys_df))

    def _stage(self, model: Model) -> None:
        """Upsert the batch's latest row per key if it is newer than the stored row."""
        table = self.tables[model.name]
        batch_df = self.batch.get(*model.inputs)
        if batch_df is None or table.has(self.batch_id):
            return
        updates_df = model.compute(batch_df)
        buckets = range(table.manifest().buckets)
        if batch_df.offset(_ROWS_PER_BUCKET * len(buckets)).isEmpty():
            if batch_df.isEmpty():
                return
            updates_df = materialize(updates_df)
            buckets = table.buckets_of(updates_df)
        if (
            changes := table.upsert(
                buckets, updates_df, staging.RECENCY_COLUMNS, self.batch_id
            )
        ) is not None:
            self.changes[model.name] = changes

    def _repositories(self, model: Model, input_versions: list) -> None:
        updates_df = model.compute(self._arrived(_REPOSITORIES))
        self.tables[model.name].merge(
            updates_df, scope=self.changes[_REPOSITORIES], basis=input_versions
        )

    def _facts(self, model: Model, input_versions: list) -> None:
        """Merge the batch's facts, plus existing facts whose repository was added, removed or assigned a new ID.

        Facts are bucketed by their own key to avoid skew from large repositories, so finding the affected existing
        facts requires a full scan.
        """
        staging_name = model.inputs[0]
        table = self.tables[model.name]
        facts = self._arrived(staging_name)
        if _REPOSITORIES in self.changes:
            id_changes = (
                self._changed(_REPOSITORIES)
                .groupBy("repo_name", "repo_id")
                .agg(F.sum("sign").alias("net"))
            )
            remapped_repos = materialize(
                id_changes.filter(F.col("net") != 0).select("repo_name").distinct()
            )
            if not remapped_repos.isEmpty():
                affected_facts = broadcast_or_salted_lookup(
                    self.warehouse.read(staging_name),
                    remapped_repos,
                    "repo_name",
                    F.col(model.key),
                    "left_semi",
                )
                already_in_batch = broadcast_or_salted_lookup(
                    facts, remapped_repos, "repo_name", F.col(model.key), "left_semi"
                )
                facts = facts.unionByName(
                    materialize(
                        affected_facts.join(already_in_batch, model.key, "left_anti")
                    )
                )
        repositories = MODELS[_REPOSITORIES].show(self._near(_REPOSITORIES, facts))
        table.merge_into(
            table.buckets_of(facts),
            model.from_stored(facts, repositories),
            basis=input_versions,
        )

    def _changed_amounts(self) -> DataFrame:
        return tallies.build_row_measures(
            *map(self._changed, AGGREGATE_STATE_MODEL.inputs)
        )

    def _roll_forward(
        self,
        model: Model,
        changes: DataFrame,
        keys: Sequence[str],
        measures: MeasureSpec,
        read_source: Callable[[], DataFrame],
    ) -> tuple[set[int], DataFrame]:
        """Apply `changes` to a rollup and return the affected buckets and their updated rows.

        `read_source` is called only to recompute keys whose minimum or maximum was retracted.
        """
        buckets = self.tables[model.name].buckets_of(changes)
        existing_df = self.tables[model.name].read(buckets)
        updated_df = materialize(
            tallies.filter_nonzero_rows(
                apply_changes(existing_df, changes, keys, measures)
            )
        )
        stale_keys = updated_df.filter("is_stale").select(*keys)
        valid_df = updated_df.filter("NOT is_stale").drop("is_stale")
        if not stale_keys.isEmpty():
            valid_df = valid_df.unionByName(
                roll_up(
                    lookup(read_source(), stale_keys, *keys, how="left_semi"),
                    keys,
                    measures,
                )
            )
        return buckets, valid_df

    def _tallies(self, model: Model, input_versions: list) -> None:
        def read_silver_measures() -> DataFrame:
            return tallies.build_row_measures(*self.warehouse.read_all(*model.inputs))

        buckets, rollup_df = self._roll_forward(
            model,
            self._changed_amounts(),
            tallies.KEY,
            tallies.MEASURES,
            read_silver_measures,
        )
        self.tables[model.name].rewrite(buckets, rollup_df, basis=input_versions)

    def _authors(self, model: Model, input_versions: list) -> None:
        def read_author_aggregates() -> DataFrame:
            return tallies.credited(self.tables[AGGREGATE_STATE_MODEL.name].read())

        changes = tallies.credited(self._changed_amounts())
        buckets, rollup_df = self._roll_forward(
            model, changes, [model.key], tallies.AUTHOR_MEASURES, read_author_aggregates
        )
        self.tables[model.name].rewrite(
            buckets, marts.build_author_dimension(rollup_df), basis=input_versions
        )

    def _overview(self, model: Model, input_versions: list) -> None:
        """Recompute the overview for every name of each repository ID whose names or facts changed."""
        changed_names = union_all(
            changes.select("repo_name") for changes in self.changes.values()
        )
        matched_repos = self._near("dim_repositories", changed_names).join(
            changed_names.distinct(), "repo_name", "left_semi"
        )
        affected_ids = union_all(
            df.select("repo_id") for df in (matched_repos, self._changed(_REPOSITORIES))
        )
        repositories = materialize(
            self.warehouse.read("dim_repositories").join(
                affected_ids, "repo_id", "left_semi"
            )
        )
        overview_df = tallies.build_overview(
            repositories, self._near(AGGREGATE_STATE_MODEL.name, repositories)
        )
        merge_scope = union_all(
            df.select("repo_name")
            for df in (repositories, self._stored_changes(_REPOSITORIES))
        )
        self.tables[model.name].merge(
            overview_df, scope=merge_scope, basis=input_versions
        )
