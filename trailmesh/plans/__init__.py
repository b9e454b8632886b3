"""Predefined queries over a directory of Parquet tables, using the study's default parameters.

Every query is a function of ``(spark, data_dir)``. Queries that can be expressed in plain SQL have a
matching ``*_SQL`` constant with the DuckDB reference query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
