"""Named queries. Each takes ``(spark, data_dir)``, runs a job or report over the feeds in that directory and
returns the result as a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "mart",
    "quality",
    "profit",
    "estimates",
    "customers",
    "profiles",
    "change_feed",
    "streams",
    "layout",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. A query is any public function defined in one of the ``QUERY_MODULES``."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
