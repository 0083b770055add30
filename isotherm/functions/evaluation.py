"""Helpers that control where Spark evaluates an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    The optimizer inlines a column's expression into every filter on it, and pushes that filter
    below aggregations. For an expensive expression that rejects few rows this multiplies the work.
    Filters are not pushed through a generator, and this one yields exactly one row.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside the lambda of an array function.
    """
    return transform(array(value), func)[0]
