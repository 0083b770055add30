"""Sliding window aggregates whose cost does not depend on the frame width.

Spark recomputes a sliding frame for every row. Subtracting two running totals takes two
operations per row instead, and is exact for integers such as readings in tenths.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, zeroifnull


def _sliding_total(
    agg_expr: Column, window: WindowSpec, start: int, end: int
) -> Column:
    def running_total(offset: int) -> Column:
        return zeroifnull(
            agg_expr.over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    return running_total(end) - running_total(start - 1)


def sliding_count(column: str, window: WindowSpec, start: int, end: int) -> Column:
    """Count non-null values in the range frame ``[start, end]`` relative to the current row."""
    return _sliding_total(count(column), window, start, end)


def sliding_mean(column: str, window: WindowSpec, start: int, end: int) -> Column:
    """Average the non-null values in the range frame ``[start, end]``; null if there are none."""
    total = _sliding_total(F.sum(column), window, start, end)
    return try_divide(total, sliding_count(column, window, start, end))
