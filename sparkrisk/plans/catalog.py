"""Registry of all named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.plans import (
    day_files,
    demand,
    drift,
    evaluation,
    experiments,
    features,
    messages,
    quality,
    service,
    training,
    transactions,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    day_files,
    transactions,
    training,
    evaluation,
    experiments,
    messages,
    service,
    features,
    demand,
    quality,
    drift,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
