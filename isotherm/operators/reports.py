"""The published temperature reports.

Reports use raw readings: duplicate, flagged and -9999 values are all included. ``City`` is the
station name, and the maximum and minimum are taken over the selected element, so for ``TAVG`` they
are the extremes of the daily mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when, year

from isotherm.functions.dates import parse_date
from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.functions.numbers import from_tenths, to_decimal
from isotherm.functions.text import extract_country_code
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import dated
from isotherm.operators.stations import station_names
from isotherm.schemas import OBSERVATION_COLUMNS

METRIC_COLUMNS = ["Average_tmp", "Max_tmp", "Min_tmp"]

DAILY_COLUMNS = [
    "Station_id",
    "Created_date",
    "Element",
    "Value",
    "M_Flag",
    "Q_Flag",
    "S_Flag",
    "Obs_Time",
    "Lat",
    "Long",
    "City",
]


def _metric_aggregates() -> list[Column]:
    return [
        count("obs_value").alias("Readings"),
        from_tenths(avg("obs_value")).alias("Average_tmp"),
        from_tenths(F.max("obs_value")).alias("Max_tmp"),
        from_tenths(F.min("obs_value")).alias("Min_tmp"),
    ]


def aggregate_station_years(
    observations: DataFrame, element: str = "TAVG"
) -> DataFrame:
    """Aggregate readings with a valid date by ``station_id`` and ``Year``.

    Also supports streaming DataFrames.
    """
    readings = dated(observations.filter(col("element") == element))
    return readings.groupBy("station_id", year("obs_date").alias("Year")).agg(
        *_metric_aggregates()
    )


def with_city(metrics: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each station's metrics to each of its distinct names, dropping unmatched stations."""
    joined = metrics.join(station_names(stations), "station_id")
    return joined.withColumnsRenamed(
        {"station_id": "Station_id", "station_name": "City"}
    )


def yearly_temperature(
    observations: DataFrame,
    stations: DataFrame,
    element: str = "TAVG",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the count and the mean, max and min in degrees per station, year and station name.

    Readings without a valid date are grouped under a null ``Year``. ``by`` adds grouping keys.
    Duplicate station listings cannot change a mean or an extreme, so the readings are
    pre-aggregated to one row per station and year before the join.
    """
    metrics = (
        observations.filter(col("element") == element)
        .groupBy(*by, "station_id", year(parse_date()).alias("Year"))
        .agg(*_metric_aggregates())
    )
    return with_city(metrics, stations).select(
        *by,
        "Station_id",
        lit(element).alias("Element"),
        "Year",
        "City",
        "Readings",
        *METRIC_COLUMNS
    )


def join_stations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each reading to every listing of its station, dropping unmatched readings."""
    return lookup_join(
        observations, stations.drop("country_code"), ["station_id"], "date_str"
    )


def daily_temperature(
    observations: DataFrame, stations: DataFrame, element: str = "TAVG"
) -> tuple[DataFrame, DataFrame]:
    """Enrich readings with a parsed date, station name and coordinates; values stay in tenths.

    Returns the joined rows that parse successfully, and the rejected rows with their raw values and
    a ``reason``. A missing date stays null and does not cause rejection.
    """
    listings = stations.select(
        "station_id",
        "station_name",
        col("lat").alias("lat_str"),
        col("lon").alias("lon_str"),
        to_decimal("lat").alias("Lat"),
        to_decimal("lon").alias("Long"),
    )
    reason = (
        when(col("date_str").isNotNull() & col("Created_date").isNull(), "date")
        .when(col("Lat").isNull(), "lat")
        .when(col("Long").isNull(), "lon")
    )
    joined = (
        join_stations(observations.filter(col("element") == element), listings)
        .withColumn("Created_date", with_pushdown_barrier(parse_date()))
        .withColumn("reason", reason)
    )
    accepted = joined.filter("reason IS NULL").select(
        "station_id",
        "Created_date",
        *OBSERVATION_COLUMNS[2:],
        "Lat",
        "Long",
        "station_name"
    )
    rejected = joined.filter("reason IS NOT NULL").drop("Created_date", "Lat", "Long")
    return accepted.toDF(*DAILY_COLUMNS), rejected


def element_counts(observations: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` (element, country) pairs by row count, in descending order."""
    return (
        observations.groupBy(
            col("element").alias("Element"), extract_country_code().alias("countryCode")
        )
        .agg(count("*").alias("num_records"))
        .orderBy(desc("num_records"), "Element", "countryCode")
        .limit(limit)
    )
