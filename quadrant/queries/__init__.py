"""Named queries over a folder of Parquet tables, each a function of ``(spark, tables)``.

Queries expressible in SQL have an equivalent DuckDB statement defined next to them, and the tests
compare the two results. Queries that write files use a new output folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the queries from all modules in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` that take ``(spark, tables)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if name[0] != "_" and "tables" in inspect.signature(member).parameters
    }
