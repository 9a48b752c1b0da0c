"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth.plans import (
    alerts,
    ingest,
    monitors,
    records,
    shop,
    summaries,
    synthetic,
    telemetry,
    wire,
)

_MODULES = (
    alerts,
    monitors,
    telemetry,
    ingest,
    records,
    wire,
    summaries,
    shop,
    synthetic,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
