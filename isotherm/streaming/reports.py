"""Streaming reports and alerts over observations.

Both use partial aggregation before the shuffle, so even a heavily skewed station shuffles only one
row per key and task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, date_add, date_sub, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.extremes import HOT_DAY_DEGREES
from isotherm.operators.readings import dated, filter_valid_readings
from isotherm.operators.reports import aggregate_station_years, with_city
from isotherm.streaming.runner import start_foreach_batch
from isotherm.streaming.tables import AppendTable, KeyedTable


class YearlyReport:
    """Yearly temperature report for all countries. Late rows update the year they belong to."""

    SCHEMA = (
        "Station_id string, Year int, City string, Readings bigint, "
        "Average_tmp double, Max_tmp double, Min_tmp double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        keys = ["Station_id", "Year", "City"]
        self.table = KeyedTable(
            spark, f"{folder}/report", self.SCHEMA, keys, period="Year"
        )

    def start(
        self, observations: DataFrame, stations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.write(with_city(batch_df, stations), batch_id)

        return start_foreach_batch(
            aggregate_station_years(observations), self.folder, upsert_batch, interval
        )


class HeatAlerts:
    """Emits an alert for each date that ends ``days`` consecutive hot days, once all arrive."""

    SCHEMA = "station_id string, alert_date date, first_date date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = HOT_DAY_DEGREES,
        days: int = 3,
    ):
        self.folder = folder
        self.threshold = threshold
        self.days = days
        self.table = AppendTable(spark, f"{folder}/alerts", self.SCHEMA)

    def start(
        self, observations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # Each hot day sets one bit in the bitmask of every alert window that contains it.
        hot_days = dated(
            filter_valid_readings(observations, ["TMAX"]).filter(
                col("obs_value") >= self.threshold * 10
            )
        )
        alerts = (
            hot_days.withColumn("days_ahead", explode(lit(list(range(self.days)))))
            .groupBy(
                "station_id", date_add("obs_date", "days_ahead").alias("alert_date")
            )
            .agg(expr("bit_or(shiftleft(1L, days_ahead))").alias("known"))
            .filter(bit_count("known") == self.days)
            .withColumn("first_date", date_sub("alert_date", self.days - 1))
        )

        def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
            # Filter on the batch's date range so the scan skips files that cannot hold duplicates.
            date_range = batch_df.agg(F.min("alert_date"), F.max("alert_date")).first()
            existing_alerts = self.table.read(before=batch_id).filter(
                col("alert_date").between(*date_range)
            )
            new_alerts = batch_df.join(
                existing_alerts, ["station_id", "alert_date"], "left_anti"
            )
            self.table.write(new_alerts, batch_id)

        return start_foreach_batch(alerts, self.folder, append_new_alerts, interval)
