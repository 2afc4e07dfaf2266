"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wingledger.queries import (
    business,
    estimates,
    ingest,
    matching,
    members,
    quality,
    redemptions,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    members,
    redemptions,
    warehouse,
    quality,
    business,
    matching,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
