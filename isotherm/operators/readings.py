"""Validate and deduplicate raw readings to one value per station, element and day.

The unit of work is the *station-month*: a row whose ``days`` array has an entry for each day of the
month, in tenths, or null if there is no valid reading. It is built with one partial aggregation, so
a station that reports thousands of times a day is reduced before the only shuffle. Downstream steps
see at most one value per station, element and day, so they can safely group or sort by station.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from isotherm.functions.dates import (
    parse_date_key,
    days_in_month,
    month_key_to_date,
    parse_date,
)
from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.functions.numbers import array_sum, from_tenths
from isotherm.partitioning import estimate_task_count

# Valid range of each element for climate statistics, in tenths.
PLAUSIBLE_RANGES = {
    "TAVG": (-1000, 1000),
    "TMAX": (-1000, 1000),
    "TMIN": (-1000, 1000),
    "PRCP": (0, 20000),
}

MIN_DAYS_PER_MONTH = 20


def filter_valid_readings(
    observations: DataFrame,
    elements: Sequence[str] = ("TAVG",),
    keep_flagged: bool = False,
) -> DataFrame:
    """Keep in-range readings of ``elements`` with a station id and, by default, no quality flag."""
    range_checks = [
        (col("element") == element)
        & col("obs_value").between(*PLAUSIBLE_RANGES[element])
        for element in elements
    ]
    valid = observations.filter(
        reduce(or_, range_checks) & col("station_id").isNotNull()
    )
    return valid if keep_flagged else valid.filter(col("q_flag").isNull())


def dated(df: DataFrame) -> DataFrame:
    """Parse ``date_str`` into ``obs_date`` and drop rows with invalid dates."""
    return df.withColumn("obs_date", with_pushdown_barrier(parse_date())).filter(
        "obs_date IS NOT NULL"
    )


def group_by_month(readings: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate per station, element and valid ``month_start``; ``agg_expr`` may use ``day``.

    Dates are validated once per group instead of once per reading, so ``day`` can be anything from
    0 to 99 and the caller must discard days that do not exist in the month.
    """
    return (
        readings.withColumn("number", parse_date_key())
        .withColumns({"month": expr("number div 100"), "day": col("number") % 100})
        .groupBy("station_id", "element", "month")
        .agg(agg_expr)
        .withColumn("month_start", with_pushdown_barrier(month_key_to_date("month")))
        .filter("month_start IS NOT NULL")
        .drop("month")
    )


def station_months(
    observations: DataFrame,
    elements: Sequence[str] = ("TAVG",),
    keep_flagged: bool = False,
) -> DataFrame:
    """Build a ``days`` array of daily maxima per ``station_id``, ``element``, ``month_start``."""
    day_exprs = ", ".join(
        f"max(if(day = {day}, obs_value, NULL))" for day in range(1, 32)
    )
    readings = filter_valid_readings(observations, elements, keep_flagged)
    return (
        group_by_month(readings, expr(f"array({day_exprs})").alias("days"))
        .withColumn("days", F.slice("days", 1, days_in_month("month_start")))
        .filter(array_max("days").isNotNull())
    )


def explode_days(months: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per non-null value, with ``obs_date`` and ``tenths``."""
    return (
        months.select("*", posexplode("days").alias("slot", "tenths"))
        .filter("tenths IS NOT NULL")
        .withColumn("obs_date", date_add("month_start", "slot"))
        .drop("days", "slot")
    )


def value_at_day(days: Column | str, offset: int = 0) -> Column:
    """Look up a monthly array's value at an exploded row's ``obs_date`` plus ``offset`` days."""
    return get(days, datediff("obs_date", "month_start") + offset)


def estimate_daily_partitions(
    observations: DataFrame, elements: Sequence[str] = ("TAVG",)
) -> int:
    """Estimate the partitions needed to sort the daily rows of ``elements``. Triggers a count."""
    reading_count = observations.filter(col("element").isin(*elements)).count()
    return estimate_task_count(observations.sparkSession, reading_count)


def months_by_station(
    observations: DataFrame,
    elements: Sequence[str] = ("TAVG",),
    keep_flagged: bool = False,
) -> DataFrame:
    """Return station-months partitioned by station, with partitions sized to sort daily rows."""
    months = station_months(observations, elements, keep_flagged)
    return months.repartition(
        estimate_daily_partitions(observations, elements), "station_id"
    )


def station_days(
    observations: DataFrame,
    elements: Sequence[str] = ("TAVG",),
    keep_flagged: bool = False,
) -> DataFrame:
    """Return daily values, partitioned so per-station windows and aggregations need no shuffle."""
    return explode_days(months_by_station(observations, elements, keep_flagged))


def pivot_monthly_elements(
    observations: DataFrame, elements: Sequence[str], keep_flagged: bool = False
) -> DataFrame:
    """Pivot to one row per station-month, with each element's ``days`` in a lower-case column."""
    pivot_exprs = [
        any_value(when(col("element") == element, col("days")), True).alias(
            element.lower()
        )
        for element in elements
    ]
    months = station_months(observations, elements, keep_flagged)
    return months.groupBy("station_id", "month_start").agg(*pivot_exprs)


def pivot_daily_elements(
    observations: DataFrame, elements: Sequence[str], keep_flagged: bool = False
) -> DataFrame:
    """Pivot to one row per station-day, with each element in a lower-case column, in tenths."""
    element_cols = [element.lower() for element in elements]
    return (
        pivot_monthly_elements(observations, elements, keep_flagged)
        .withColumn("slot", explode(sequence(lit(0), days_in_month("month_start") - 1)))
        .select(
            "station_id",
            date_add("month_start", "slot").alias("obs_date"),
            *[get(name, "slot").alias(name) for name in element_cols],
        )
        .filter(coalesce(*element_cols).isNotNull())
    )


def month_totals(observations: DataFrame) -> DataFrame:
    """Aggregate ``TAVG`` per station-month: ``day_count``, ``total``, ``highest``, ``lowest``."""
    months = station_months(observations).withColumn("days", array_compact("days"))
    return months.select(
        "station_id",
        "month_start",
        size("days").cast("long").alias("day_count"),
        array_sum("days").alias("total"),
        array_max("days").alias("highest"),
        array_min("days").alias("lowest"),
    )


def pooled_mean() -> Column:
    """Aggregate :func:`month_totals` rows to a day-weighted mean, in degrees."""
    return from_tenths(F.sum("total") / F.sum("day_count"))


def monthly_means(
    observations: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Compute ``mean_tmp`` in degrees for each station-month with at least ``min_days`` days."""
    mean = from_tenths(col("total") / col("day_count"))
    return (
        month_totals(observations)
        .filter(col("day_count") >= min_days)
        .select("station_id", "month_start", mean.alias("mean_tmp"))
    )
