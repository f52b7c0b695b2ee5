"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables.

Queries that write use a scratch copy of the tables. Each module has a matching ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    modules = [
        importlib.import_module(m.name)
        for m in module_infos
        if not m.name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
