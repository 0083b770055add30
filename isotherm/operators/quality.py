"""Data quality checks that detect bad temperatures, whether or not the source flagged them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    element_at,
    lag,
    lit,
    size,
    sort_array,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.functions.numbers import TIE_DECIMALS, from_tenths, sorted_median
from isotherm.operators.neighbours import (
    nearest_reporting_neighbours,
    join_neighbour_months,
)
from isotherm.operators.readings import (
    MIN_DAYS_PER_MONTH,
    pivot_daily_elements,
    explode_days,
    months_by_station,
    value_at_day,
    station_months,
)
from isotherm.operators.series import find_consecutive_runs
from isotherm.schemas import TEMPERATURE_ELEMENTS
from isotherm.workspace import materialize


def inconsistent_days(observations: DataFrame) -> DataFrame:
    """Find station-days that violate min <= mean <= max; ``problem`` names the first violation."""
    tavg = col("tavg")
    tmax = col("tmax")
    tmin = col("tmin")
    problem = (
        when(tmin > tmax, "min_above_max")
        .when(tavg > tmax, "mean_above_max")
        .when(tavg < tmin, "mean_below_min")
    )
    return (
        pivot_daily_elements(observations, TEMPERATURE_ELEMENTS, keep_flagged=True)
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .withColumns({name: from_tenths(name) for name in ("tavg", "tmax", "tmin")})
    )


def find_constant_runs(observations: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with the same temperature reading."""
    months = months_by_station(observations, TEMPERATURE_ELEMENTS, keep_flagged=True)
    days = explode_days(months.withColumn("month", col("days")))
    if min_days > 1:
        # Most days differ from both adjacent days in the month, so drop them before the sort.
        differs = [value_at_day("month", offset) != col("tenths") for offset in (-1, 1)]
        days = days.filter(~coalesce(differs[0] & differs[1], lit(False)))
    return (
        find_consecutive_runs(days, ["tenths", "station_id", "element"])
        .filter(col("day_count") >= min_days)
        .withColumn("tmp", from_tenths("tenths"))
        .drop("tenths")
    )


def find_duplicate_months(observations: DataFrame, min_distinct: int = 5) -> DataFrame:
    """Find months in which multiple stations report identical daily series.

    Series are grouped by value, so the cost is linear in the group size. Nearly constant series,
    with fewer than ``min_distinct`` distinct values, are excluded because they can match by chance.
    """
    values = array_compact("days")
    series = materialize(
        station_months(observations, TEMPERATURE_ELEMENTS, keep_flagged=True)
        .withColumn("day_count", size(values).cast("long"))
        .filter(col("day_count") >= MIN_DAYS_PER_MONTH)
        # Add zero to normalize -0.0 to 0.0, since array_distinct treats them as different.
        .filter(
            size(array_distinct(transform(values, lambda v: v + 0.0))) >= min_distinct
        )
    )
    keys = ["element", "month_start", "days"]
    # Materialize both sides so that AQE can split skewed join partitions.
    duplicate_groups = materialize(
        series.groupBy(*keys)
        .agg(count("*").alias("group_size"), F.min("station_id").alias("first_station"))
        .filter("group_size > 1")
    )
    return series.join(duplicate_groups, keys).select(
        "station_id",
        "element",
        "month_start",
        "day_count",
        "group_size",
        "first_station",
    )


def neighbour_check(
    observations: DataFrame,
    stations: DataFrame,
    tolerance: float = 8,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each daily mean with the same-day median of the station's nearest neighbours.

    A day is ``suspect`` if the two differ by ``tolerance`` degrees or more.
    """
    months = materialize(station_months(observations).drop("element"))
    neighbour_months = (
        join_neighbour_months(nearest_reporting_neighbours(stations, months), months)
        .groupBy("station_id", "month_start")
        .agg(collect_list("theirs").alias("around"))
        .filter(size("around") >= min_neighbours)
    )
    neighbour_values = sort_array(
        array_compact(transform("around", lambda days: value_at_day(days)))
    )
    median = sorted_median("others")
    # Add an epsilon: whole tenths subtract exactly, but fractional ones may round below the limit.
    deviation = F.abs(col("tenths") - median) + 10.0**-TIE_DECIMALS
    return (
        explode_days(months.join(neighbour_months, ["station_id", "month_start"]))
        .withColumn("others", with_pushdown_barrier(neighbour_values))
        .filter(size("others") >= min_neighbours)
        .select(
            "station_id",
            "obs_date",
            from_tenths("tenths").alias("tmp"),
            size("others").cast("long").alias("neighbour_count"),
            from_tenths(median).alias("neighbour_tmp"),
            (deviation >= tolerance * 10).alias("suspect"),
        )
    )


def neighbour_correlations(
    observations: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of day-to-day changes between a station and each neighbour.

    First differences are used because raw values would correlate through seasonality alone.
    """
    window = Window.partitionBy("station_id").orderBy("month_start")
    has_prev_month = lag("month_start").over(window) == add_months("month_start", -1)
    prev_month_last_value = when(
        has_prev_month, lag(element_at("days", -1)).over(window)
    )
    changes = materialize(
        station_months(observations)
        .withColumn("before", array_prepend("days", prev_month_last_value))
        .select(
            "station_id",
            "month_start",
            transform("days", lambda value, i: value - col("before")[i]).alias("days"),
        )
    )
    paired_changes = changes.join(
        join_neighbour_months(nearest_reporting_neighbours(stations, changes), changes),
        ["station_id", "month_start"],
    )
    x, y = col("tenths"), value_at_day("theirs")
    # The built-in corr fails in ANSI mode when either series is constant.
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        explode_days(paired_changes)
        .filter(y.isNotNull())
        .groupBy("station_id", "neighbour_id")
        .agg(count("*").alias("day_count"), correlation.alias("correlation"))
        .filter(col("day_count") >= min_days)
    )
