"""Parsing of ``yyyyMMdd`` date strings, and calendar arithmetic.

Strings are parsed with integer arithmetic. That is several times faster than a format pattern, and
it behaves the same under every ANSI, parser policy and time zone setting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    expr,
    last_day,
    lit,
    make_date,
    substring,
    timestamp_micros,
    unix_date,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _has_eight_digits_sql(column: str) -> str:
    # An 8-byte string can only contain a sign or padding if the number has fewer digits; a round
    # trip to a zero-padded string checks that rare case. Year 0 is invalid.
    number = f"try_cast({column} AS INT)"
    zero_padded = (
        f"{number} >= 10000 AND lpad(CAST({number} AS STRING), 8, '0') = {column}"
    )
    return f"octet_length({column}) = 8 AND ({number} >= 10000000 OR {zero_padded})"


def _date_from_number_sql(number: str) -> str:
    # make_date is faster but has no try_ variant, so use it only for days valid in every month.
    year = f"{number} div 10000"
    month = f"{number} div 100 % 100"
    day = f"{number} % 100"
    return (
        f"CASE WHEN {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= 28 "
        f"THEN make_date({year}, {month}, {day}) "
        f"ELSE CAST(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0) AS DATE) END"
    )


def parse_date_sql(column: str) -> str:
    """Return :func:`parse_date` as a SQL expression, for persistent view definitions."""
    date_sql = _date_from_number_sql(f"try_cast({column} AS INT)")
    return f"CASE WHEN {_has_eight_digits_sql(column)} THEN {date_sql} END"


def parse_date(column: str = "date_str") -> Column:
    """Parse a ``yyyyMMdd`` column; null unless it is a valid date of exactly eight digits."""
    return expr(parse_date_sql(column))


def parse_date_key(column: str = "date_str") -> Column:
    """Parse eight digits as an integer ``yyyyMMdd`` key, without validating the date."""
    return expr(
        f"CASE WHEN {_has_eight_digits_sql(column)} THEN try_cast({column} AS INT) END"
    )


def parse_month_key(column: str = "date_str") -> Column:
    """Extract the integer ``yyyyMM`` from eight digits; 0 for other input or an invalid month.

    Intended for partitioning. It does not validate the day, and casts only digits, because a failed
    ``try_cast`` incurs the cost of an exception.
    """
    has_valid_month = col(column).rlike(r"^[0-9]{4}(?:0[1-9]|1[0-2])[0-9]{2}\z")
    return when(has_valid_month, substring(column, 1, 6).cast("int")).otherwise(0)


def month_key_to_date(column: str) -> Column:
    """Convert an integer ``yyyyMM`` key to the first day of that month; null if invalid."""
    return expr(_date_from_number_sql(f"({column} * 100 + 1)"))


def days_in_month(date: Column | str) -> Column:
    return dayofmonth(last_day(date))


def day_of_leap_year(date: Column | str) -> Column:
    """Return the day of the year from 1 to 366, treating every year as a leap year."""
    return dayofyear(make_date(lit(2000), F.month(date), dayofmonth(date)))


def season_angle(date: Column | str) -> Column:
    """Return the phase of the annual cycle, in radians since 1 January 1970."""
    return unix_date(date) * (2 * math.pi / 365.25)


def epoch_period_index(timestamp_col: str, period_micros: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp_col})"
    return expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) div {period_micros}"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return timestamp_micros(
        epoch_period_index(timestamp_col, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        epoch_period_index(timestamp_col, MICROS_PER_DAY).cast("int")
    )
