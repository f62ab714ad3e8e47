"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from salesops import queries


class Query(NamedTuple):
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with signature `(spark, data_dir)`, keyed by name."""
    registry = {}
    for module_info in iter_modules(queries.__path__):
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return registry
