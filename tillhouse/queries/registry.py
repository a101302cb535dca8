"""Registry for looking up queries by name from the CLI and tests."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    analytics,
    history,
    jobs,
    landing,
    layers,
    learning,
    maintenance,
    marts,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    jobs,
    maintenance,
    layers,
    marts,
    landing,
    quality,
    streams,
    history,
    analytics,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
