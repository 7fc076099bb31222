"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tramlake.queries import (
    activity,
    catalogue,
    forecasting,
    impact,
    operations,
    places,
    quality,
    streams,
    vehicles,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    catalogue,
    vehicles,
    weather,
    quality,
    activity,
    impact,
    places,
    forecasting,
    streams,
    operations,
)


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` query functions in this package, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
