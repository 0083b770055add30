"""Numeric conversions and simple array statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, shiftright, when

from isotherm.functions.text import matches_fully

COORDINATE_TYPE = "DECIMAL(38, 9)"
NUMBER_PATTERN = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"

# Computed values equal to this many decimals are tied; further digits are floating-point noise.
TIE_DECIMALS = 9


def from_tenths(tenths: Column | str) -> Column:
    """Convert tenths of a degree or millimetre to degrees or millimetres.

    Operators sum and compare in tenths, where integer readings are exact, and divide last.
    """
    return (col(tenths) if isinstance(tenths, str) else tenths) / 10


def to_decimal(column: str) -> Column:
    """Cast a coordinate string to an exact decimal; null if it is empty or non-numeric."""
    return col(column).try_cast(COORDINATE_TYPE)


def to_double(text: Column | str) -> Column:
    """Cast a string to double; null unless it is a finite decimal number, optionally padded.

    A plain cast would also accept ``72F``, ``0x1p3``, ``NaN`` and ``Inf``.
    """
    text = col(text) if isinstance(text, str) else text
    number = text.try_cast("double")
    return when(matches_fully(text, NUMBER_PATTERN) & is_finite(number), number)


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.abs(value) < float("inf")


def array_sum(values: Column | str) -> Column:
    """Sum an array of non-null doubles; 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sorted_median(values: Column | str) -> Column:
    """Return the median of a sorted, null-free array, averaging the middle two; null if empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
