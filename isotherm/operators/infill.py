"""Extend and gap-fill daily records using co-located or nearby stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    expr,
    size,
    stddev_samp,
    struct,
)

from isotherm.functions.numbers import TIE_DECIMALS, from_tenths
from isotherm.operators.neighbours import (
    nearest_reporting_neighbours,
    join_neighbour_months,
)
from isotherm.operators.readings import (
    explode_days,
    value_at_day,
    station_months,
    estimate_daily_partitions,
)
from isotherm.operators.sites import group_sites
from isotherm.operators.stations import station_positions
from isotherm.workspace import materialize


def site_series(
    observations: DataFrame, stations: DataFrame, link_km: float = 1
) -> DataFrame:
    """Merge co-located stations into one daily mean temperature series per site.

    Each day uses the reporting station with the longest record, to minimize instrument changes.
    ``spread_tmp`` is the range of the values reported by the site's stations on that day.
    """
    months = materialize(station_months(observations).drop("element"))
    record_length = F.sum(size(array_compact("days")))
    record_lengths = months.groupBy("station_id").agg(record_length.alias("length"))
    members = group_sites(station_positions(stations), link_km).join(
        record_lengths, "station_id"
    )
    preferred = F.min(struct(-col("length"), "station_id", "tenths"))
    # Repartition by site and month before exploding to avoid shuffling daily rows.
    partition_keys = ["site_id", "month_start"]
    site_months = months.join(members, "station_id").repartition(
        estimate_daily_partitions(observations), *partition_keys
    )
    return (
        explode_days(site_months)
        .groupBy("obs_date", *partition_keys)
        .agg(
            from_tenths(preferred["tenths"]).alias("tmp"),
            preferred["station_id"].alias("source_station"),
            count("*").alias("station_count"),
            from_tenths(F.max("tenths") - F.min("tenths")).alias("spread_tmp"),
        )
        .select(
            "site_id",
            "obs_date",
            "tmp",
            "source_station",
            "station_count",
            "spread_tmp",
        )
    )


def fill_from_neighbours(
    observations: DataFrame, stations: DataFrame, min_overlap: int = 30
) -> DataFrame:
    """Impute missing daily means within a station's date range, for gaps of any length.

    The mean and standard deviation of the daily difference are computed for each nearest neighbour
    with at least ``min_overlap`` days in common. A missing day uses the reporting neighbour with
    the lowest standard deviation, adjusted by the mean difference. That standard deviation is
    returned as ``stddev_tmp``.
    """
    months = materialize(station_months(observations).drop("element"))
    pairs = (
        join_neighbour_months(
            materialize(nearest_reporting_neighbours(stations, months)), months
        )
        .withColumnRenamed("theirs", "days")
        .join(
            months.withColumnRenamed("days", "own"),
            ["station_id", "month_start"],
            "left",
        )
    )

    difference = value_at_day("own") - col("tenths")
    offsets = (
        explode_days(pairs)
        .filter(difference.isNotNull())
        .groupBy("station_id", "neighbour_id")
        .agg(
            count("*").alias("overlap"),
            avg(difference).alias("offset"),
            stddev_samp(difference).alias("scatter"),
        )
        .filter(col("overlap") >= min_overlap)
    )
    date_ranges = (
        explode_days(months)
        .groupBy("station_id")
        .agg(F.min("obs_date").alias("opened"), F.max("obs_date").alias("closed"))
    )

    estimate = (col("tenths") + col("offset")).alias("estimate")
    best = F.min(
        struct(F.round("scatter", TIE_DECIMALS), "neighbour_id", "scatter", estimate)
    )
    return (
        explode_days(
            pairs.join(
                offsets.join(date_ranges, "station_id"), ["station_id", "neighbour_id"]
            )
        )
        .filter(
            value_at_day("own").isNull() & expr("obs_date BETWEEN opened AND closed")
        )
        .groupBy("station_id", "obs_date")
        .agg(
            from_tenths(best["estimate"]).alias("estimated_tmp"),
            from_tenths(best["scatter"]).alias("stddev_tmp"),
            best["neighbour_id"].alias("neighbour_id"),
        )
    )
