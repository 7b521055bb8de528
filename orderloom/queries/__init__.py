"""Built-in queries with the signature `query(spark, location) -> DataFrame`.

`location` is a directory of source tables. Queries that write data create a new store under
`spark.checkpoint.dir` and return what they wrote. To maintain a persistent warehouse, call the
jobs in `orderloom.plans` and `orderloom.streaming` with your own store.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from orderloom.queries import (
    documents,
    history,
    hosts,
    maintenance,
    predictions,
    reports,
    star_schema,
    streams,
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = (
        star_schema,
        reports,
        history,
        maintenance,
        hosts,
        documents,
        streams,
        predictions,
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
