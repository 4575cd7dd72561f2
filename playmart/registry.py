"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function in these modules takes a SparkSession and a dataset folder.
QUERY_MODULES = (
    "playmart.plans.load_queries",
    "playmart.plans.star_queries",
    "playmart.plans.upkeep_queries",
    "playmart.plans.step_queries",
    "playmart.quality.queries",
    "playmart.catalog.queries",
    "playmart.analytics.queries",
    "playmart.streaming.queries",
    "playmart.learning.queries",
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries by name, in module order and then definition order."""
    return {
        name: value
        for module in QUERY_MODULES
        for name, value in vars(import_module(module)).items()
        if inspect.isfunction(value)
        and value.__module__ == module
        and not name.startswith("_")
    }
