"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from isotherm.queries import (
    audits,
    climate,
    dashboards,
    estimates,
    exploration,
    extremes,
    learning,
    loading,
    maintenance,
    quality,
    reports,
    spatial,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    reports,
    maintenance,
    exploration,
    audits,
    dashboards,
    climate,
    extremes,
    quality,
    spatial,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
