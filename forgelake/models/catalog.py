"""Catalog of the eight models, with their inputs, transformations and keys."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from forgelake.models import marts, staging, tallies

SILVER = "silver"
GOLD = "gold"

# Primary keys of the large models, which have one row per commit or pull request.
RECORD_KEYS = ("commit_sha", "pr_id")


@dataclass(frozen=True)
class Model:
    """A model definition: `compute` transforms `inputs` into stored rows, exposed through an optional `view`.

    When no models are materialized, `direct_inputs` produce the same rows more cheaply than computing `inputs`.
    If `measures_inputs` is set, the model uses row counts to plan its joins when told its inputs are materialized.
    `compute_whole` is an optional equivalent of `compute` that is cheaper when a build writes every column.

    The grain is one row per `key`. `identifier` is also expected to be unique, and is tested: repositories are
    keyed by name but identified by id, so a renamed repository is counted under both names and fails the check.
    """

    name: str
    layer: str
    key: str
    identifier: str
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    view: Callable[[DataFrame], DataFrame] | None = None
    direct_inputs: tuple[str, ...] = ()
    measures_inputs: bool = False
    compute_whole: Callable[..., DataFrame] | None = None

    def from_stored(self, *inputs: DataFrame) -> DataFrame:
        return (
            self.compute(*inputs, is_stored=True)
            if self.measures_inputs
            else self.compute(*inputs)
        )

    def for_build(self, *inputs: DataFrame) -> DataFrame:
        return (self.compute_whole or self.from_stored)(*inputs)

    def show(self, stored_df: DataFrame) -> DataFrame:
        return self.view(stored_df) if self.view else stored_df


# Models in a tier depend only on bronze tables and earlier tiers, so they can be built in parallel.
MODEL_TIERS = (
    (
        Model(
            "stg_repositories",
            SILVER,
            key="repo_name",
            identifier="repo_id",
            inputs=("raw_repositories",),
            compute=staging.latest_repositories,
            view=staging.stg_repositories,
        ),
        Model(
            "stg_commits",
            SILVER,
            key="commit_sha",
            identifier="commit_sha",
            inputs=("raw_commits",),
            compute=staging.latest_commits,
            view=staging.stg_commits,
            compute_whole=partial(staging.latest_commits, winners_first=True),
        ),
        Model(
            "stg_pull_requests",
            SILVER,
            key="pr_id",
            identifier="pr_id",
            inputs=("raw_pull_requests",),
            compute=staging.latest_pull_requests,
            view=staging.stg_pull_requests,
            compute_whole=partial(staging.latest_pull_requests, winners_first=True),
        ),
    ),
    (
        Model(
            "dim_repositories",
            GOLD,
            key="repo_name",
            identifier="repo_id",
            inputs=("stg_repositories",),
            compute=marts.dim_repositories,
        ),
        Model(
            "fct_commits",
            GOLD,
            key="commit_sha",
            identifier="commit_sha",
            inputs=("stg_commits", "stg_repositories"),
            compute=marts.fct_commits,
            measures_inputs=True,
        ),
        Model(
            "fct_pull_requests",
            GOLD,
            key="pr_id",
            identifier="pr_id",
            inputs=("stg_pull_requests", "stg_repositories"),
            compute=marts.fct_pull_requests,
            measures_inputs=True,
        ),
    ),
    (
        Model(
            "dim_authors",
            GOLD,
            key="author_name",
            identifier="author_id",
            inputs=("stg_commits", "stg_pull_requests"),
            compute=marts.dim_authors,
        ),
        Model(
            "mart_repository_overview",
            GOLD,
            key="repo_name",
            identifier="repo_id",
            inputs=("dim_repositories", "fct_commits", "fct_pull_requests"),
            compute=marts.mart_repository_overview,
            direct_inputs=("dim_repositories", "stg_commits", "stg_pull_requests"),
        ),
    ),
)

MODELS = {model.name: model for tier in MODEL_TIERS for model in tier}

# Internal aggregate state used to refresh the last tier. It has one row per `key` and author.
AGGREGATE_STATE_MODEL = Model(
    "tallies",
    "state",
    "repo_name",
    "repo_name",
    inputs=("stg_commits", "stg_pull_requests"),
    compute=tallies.tally,
)


def get_build_tiers(model_names: Collection[str]) -> list[list[Model]]:
    """Group the given models into tiers in build order, adding the aggregate state model if any of them needs it."""
    silver_tier, middle_tier, last_tier = (
        [model for model in tier if model.name in model_names] for tier in MODEL_TIERS
    )
    return [
        silver_tier,
        [*middle_tier, AGGREGATE_STATE_MODEL] if last_tier else middle_tier,
        last_tier,
    ]


def with_upstream(model_names: Iterable[str]) -> set[str]:
    """Return the names of the given models and all of their direct and transitive upstream models."""
    selected_names = {MODELS[name].name for name in model_names}
    for model in reversed(MODELS.values()):
        if model.name in selected_names:
            selected_names.update(MODELS.keys() & model.inputs)
    return selected_names


def get_bronze_inputs(model_names: Iterable[str]) -> list[str]:
    """Return the bronze tables that the given models depend on."""
    return sorted(
        {table for name in with_upstream(model_names) for table in MODELS[name].inputs}
        - MODELS.keys()
    )
