"""Registry of the standard queries by name, such as ``air.city_ranking``, and a job to run one."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hexmill.queries import air, books, geo, graph, ticks, weblog
from hexmill.sources.store import Store

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (weblog, geo, air, ticks, books, graph)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe() -> str:
    """Return one line per query with its name and description."""
    return "\n".join(f"  {name}: {query.__doc__}" for name, query in QUERIES.items())


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> Store:
    """Run a standard query over raw Parquet tables and write the result to a table named after it."""
    if name not in QUERIES:
        raise ValueError(f"There is no query {name!r}. The queries are:\n{describe()}")
    store = Store(spark, output)
    store.replace(**{name: QUERIES[name](spark, data_dir)})
    return store
