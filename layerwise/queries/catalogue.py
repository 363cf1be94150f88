"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layerwise.queries import (
    audits,
    increments,
    predictions,
    refreshes,
    statistics,
    steps,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            refreshes,
            steps,
            audits,
            increments,
            streams,
            statistics,
            predictions,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
