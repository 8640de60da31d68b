"""Discover the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordflow.queries import audit, catalog, loads, models, movies, ratings, records


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: value
        for module in (records, catalog, movies, ratings, audit, models, loads)
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
