"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use a new
lake under ``spark.checkpoint.dir``. To choose the output location, call the jobs in
:mod:`tarnflow.plans` and :mod:`tarnflow.streaming` directly.

Queries that can be expressed in SQL have a matching ``<QUERY>_SQL`` constant: a simple DuckDB
reference implementation that the tests compare the Spark output against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "extraction",
    "raw_layer",
    "layers",
    "recovery",
    "storage",
    "transforms",
    "quality",
    "uploads",
    "libraries",
    "vehicles",
    "traffic",
    "structure",
    "streams",
    "estimates",
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(
        import_module(query.__module__), f"{query.__name__.upper()}_SQL", None
    )
