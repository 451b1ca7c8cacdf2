"""Predefined queries over a data folder: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also write files use a new folder under `spark.checkpoint.dir`; to set the output
path, call the job in `straintrace.plans` or use the CLI. The `*_sql` modules provide equivalent
DuckDB SQL, used to verify the query results independently.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "cleaning",
    "surveillance",
    "deliveries",
    "matrix",
    "importance",
    "balancing",
    "modelling",
    "evaluation",
    "sequences",
    "live",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
