"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chaintill.plans import (
    backtests,
    customers,
    feed,
    funding,
    health,
    indexing,
    quality,
    replays,
    sales,
    stores,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    indexing,
    feed,
    sales,
    quality,
    upkeep,
    stores,
    funding,
    customers,
    health,
    backtests,
    replays,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
