"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job give it a new directory under `spark.checkpoint.dir`. To keep a job's
tables, run it from `tickertalk.jobs` or `tickertalk.streaming` with your own output directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertalk.plans import (
    dashboard,
    entities,
    ingestion,
    metrics,
    raw_table,
    sentiment,
    tickers,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    raw_table,
    metrics,
    dashboard,
    tickers,
    entities,
    words,
    sentiment,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
