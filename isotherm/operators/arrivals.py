"""Arrival metrics for change records: hourly delays and per-station sessionisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, unix_micros

from isotherm.functions.dates import (
    MICROS_PER_MINUTE,
    parse_date,
    epoch_period_index,
    utc_date,
    utc_hour,
)
from isotherm.functions.text import extract_country_code

BACKDATED_AFTER_DAYS = 7


def compute_hourly_delays(changes: DataFrame) -> DataFrame:
    """Aggregate change counts and reading ages in days by UTC arrival hour and country."""
    age = col("age")
    return (
        changes.withColumn("age", datediff(utc_date("received_at"), parse_date()))
        .groupBy(
            utc_hour("received_at").alias("hour_start"),
            extract_country_code().alias("country_code"),
        )
        .agg(
            count("*").alias("change_count"),
            count_if(age.isNull()).alias("bad_dates"),
            count_if(age > BACKDATED_AFTER_DAYS).alias("backdated"),
            F.max(age).alias("max_age_days"),
        )
    )


def extend_sessions(
    sessions: DataFrame, changes: DataFrame, gap_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Merge ``changes`` into existing sessions. Return the new sessions and those they replace.

    Changes in the same gap-sized time bucket always share a session, so they are pre-aggregated.
    This limits the window input to one row per station and bucket, regardless of change volume.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    start = unix_micros("first_received")
    end = unix_micros("last_received")
    buckets = (
        changes.groupBy(
            "station_id", epoch_period_index("received_at", gap_micros).alias("slot")
        )
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("change_count"),
        )
        .drop("slot")
    )
    time_ranges = buckets.groupBy("station_id").agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )
    affected_sessions = (
        sessions.join(time_ranges, "station_id")
        .filter(
            (end + gap_micros >= col("since")) & (start - gap_micros <= col("until"))
        )
        .select(buckets.columns)
    )

    window = Window.partitionBy("station_id").orderBy("first_received")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_sessions = (
        buckets.union(affected_sessions)
        .withColumn("opens", start > max_previous_end + gap_micros)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("change_count").alias("change_count"),
        )
        .drop("session")
    )
    return merged_sessions, affected_sessions
