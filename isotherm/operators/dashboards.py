"""Daily mean temperature aggregates for charts and maps.

Each station-day is counted once, using its maximum unflagged, plausible value; see ``readings``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    month,
    struct,
    when,
    year,
)

from isotherm.functions.geo import cell_edge
from isotherm.functions.numbers import from_tenths
from isotherm.functions.text import extract_country_code
from isotherm.operators.ranking import top_per_group
from isotherm.operators.readings import (
    pivot_daily_elements,
    explode_days,
    month_totals,
    monthly_means,
    pooled_mean,
    station_months,
    estimate_daily_partitions,
)
from isotherm.operators.stations import station_names, station_positions
from isotherm.schemas import TEMPERATURE_ELEMENTS

ROLLUP_LEVELS = ["month", "year", "country", "world"]


def _pooled_aggregates() -> list[Column]:
    return [
        F.sum("day_count").alias("day_count"),
        pooled_mean().alias("mean_tmp"),
        from_tenths(F.max("highest")).alias("max_tmp"),
        from_tenths(F.min("lowest")).alias("min_tmp"),
    ]


def summarize_by_city_month(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return monthly statistics per city, grouping stations by country and station name."""
    city_keys = [
        extract_country_code().alias("country_code"),
        col("station_name").alias("city"),
    ]
    return (
        month_totals(observations)
        .join(station_names(stations), "station_id")
        .groupBy(*city_keys, "month_start")
        .agg(count("*").alias("station_count"), *_pooled_aggregates())
    )


def summarize_by_country_day(observations: DataFrame) -> DataFrame:
    """Return daily country statistics with the warmest and coldest station, breaking ties by id."""
    warmest = F.min(struct(-col("tenths"), "station_id"))["station_id"]
    coldest = F.min(struct("tenths", "station_id"))["station_id"]
    # Each range partition covers few months and countries, so partial aggregation emits few rows.
    # Range partitioning also spreads a large country across tasks.
    months = station_months(observations).repartitionByRange(
        estimate_daily_partitions(observations), "month_start", "station_id"
    )
    return (
        explode_days(months)
        .groupBy("obs_date", extract_country_code().alias("country_code"))
        .agg(
            count("*").alias("station_count"),
            from_tenths(avg("tenths")).alias("mean_tmp"),
            from_tenths(F.max("tenths")).alias("max_tmp"),
            from_tenths(F.min("tenths")).alias("min_tmp"),
            warmest.alias("warmest_station"),
            coldest.alias("coldest_station"),
        )
        .selectExpr("country_code", "* EXCEPT (country_code)")
    )


def hottest_stations(
    observations: DataFrame, stations: DataFrame, top_n: int = 5, min_days: int = 300
) -> DataFrame:
    """Return the ``top_n`` warmest stations per country and year, requiring ``min_days`` of data."""
    annual_means = (
        month_totals(observations)
        .groupBy("station_id", year("month_start").alias("obs_year"))
        .agg(F.sum("day_count").alias("day_count"), pooled_mean().alias("mean_tmp"))
        .filter(col("day_count") >= min_days)
        .withColumn("country_code", extract_country_code())
    )
    group_keys = ["country_code", "obs_year"]
    cities = stations.groupBy("station_id").agg(F.min("station_name").alias("city"))
    return (
        top_per_group(annual_means, group_keys, [desc("mean_tmp"), "station_id"], top_n)
        .join(cities, "station_id", "left")
        .select(*group_keys, "place", "station_id", "city", "day_count", "mean_tmp")
    )


def year_over_year(observations: DataFrame) -> DataFrame:
    """Return year-over-year change per country and month, using stations with both monthly means."""
    month_window = Window.partitionBy("station_id", month("month_start")).orderBy(
        "month_start"
    )
    has_previous_year = lag("month_start").over(month_window) == add_months(
        "month_start", -12
    )
    return (
        monthly_means(observations)
        .withColumn(
            "previous", when(has_previous_year, lag("mean_tmp").over(month_window))
        )
        .filter("previous IS NOT NULL")
        .groupBy(extract_country_code().alias("country_code"), "month_start")
        .agg(
            count("*").alias("station_count"),
            avg("mean_tmp").alias("mean_tmp"),
            avg("previous").alias("previous_mean_tmp"),
        )
        .withColumn("change_tmp", col("mean_tmp") - col("previous_mean_tmp"))
    )


def weather_by_day(observations: DataFrame) -> DataFrame:
    """Return one row per station and day, in degrees and millimetres.

    ``mean_tmp`` is the measured mean, falling back to the midpoint of the daily high and low.
    """
    elements = [*TEMPERATURE_ELEMENTS, "PRCP"]
    mean = coalesce("tavg", (col("tmax") + col("tmin")) / 2)
    return pivot_daily_elements(observations, elements).select(
        "station_id",
        "obs_date",
        *[from_tenths(element.lower()).alias(element.lower()) for element in elements],
        from_tenths(mean).alias("mean_tmp"),
    )


def aggregate_to_grid(
    observations: DataFrame, stations: DataFrame, degrees: int = 1
) -> DataFrame:
    """Return monthly means per grid cell, keyed by south-west corner, weighting stations equally."""
    return (
        monthly_means(observations, min_days=1)
        .join(station_positions(stations), "station_id")
        .groupBy(
            cell_edge("lat", degrees).cast("int").alias("cell_lat"),
            cell_edge("lon", degrees).cast("int").alias("cell_lon"),
            "month_start",
        )
        .agg(count("*").alias("station_count"), avg("mean_tmp").alias("mean_tmp"))
    )


def rollup(observations: DataFrame) -> DataFrame:
    """Return statistics at the world, country, country-year and country-year-month levels."""
    keys = {
        "country_code": extract_country_code(),
        "obs_year": year("month_start"),
        "obs_month": month("month_start"),
    }
    level = get(lit(ROLLUP_LEVELS), bit_count(grouping_id()))
    return (
        month_totals(observations)
        .withColumns(keys)
        .rollup(*keys)
        .agg(
            level.alias("level"),
            count_distinct("station_id").alias("station_count"),
            *_pooled_aggregates(),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
