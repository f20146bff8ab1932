"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans import (
    algorithms,
    estimates,
    history,
    loading,
    maintenance,
    models,
    pairs,
    people,
    report_steps,
    reports,
    streams,
    structure,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    reports,
    report_steps,
    loading,
    pairs,
    structure,
    people,
    maintenance,
    history,
    streams,
    algorithms,
    estimates,
    models,
]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
