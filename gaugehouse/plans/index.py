"""Plan discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans import (
    archive,
    climate,
    landing,
    loading,
    models,
    spatial,
    streams,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            landing,
            archive,
            warehouse,
            climate,
            spatial,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
