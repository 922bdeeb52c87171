"""Registry of built-in queries. Each query takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = (
    "plans.queries",
    "models.queries",
    "reports.queries",
    "quality.queries",
    "profiling.queries",
    "analytics.queries",
    "streaming.queries",
    "learning.queries",
    "steps.loading",
    "steps.relations",
    "steps.values",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"forgelake.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
