"""Tables maintained from the source's change feed, which may deliver late or duplicate changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.dates import parse_date
from isotherm.functions.numbers import COORDINATE_TYPE, to_decimal
from isotherm.operators.arrivals import extend_sessions, compute_hourly_delays
from isotherm.operators.changes import get_latest_changes
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import dated
from isotherm.operators.stations import deduplicate_listings
from isotherm.streaming.runner import start_foreach_batch
from isotherm.streaming.tables import AppendTable, KeyedTable
from isotherm.workspace import materialize

# Default bucket count for tables keyed by station. A table's bucket count is fixed at creation.
STATION_BUCKETS = 16
SECONDS_PER_PERIOD = 30 * 24 * 3600


def _period_sql(timestamp_expr: str) -> str:
    return f"floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_PERIOD})"


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``. Duplicates may arrive at any time, so state never expires."""
    return changes_df.dropDuplicates(["change_id"])


class DailyTemperatures:
    """Deduplicated daily mean temperature inserts, enriched with station name and coordinates.

    Inserts with an invalid date or an unknown station are quarantined in ``refused`` with a reason.
    """

    SCHEMA = (
        "change_id bigint, Station_id string, Created_date date, Value double, Q_Flag string, "
        f"City string, Lat {COORDINATE_TYPE}, Long {COORDINATE_TYPE}"
    )
    REFUSED_SCHEMA = (
        "change_id bigint, station_id string, date_str string, obs_value double, q_flag string, "
        "reason string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = AppendTable(spark, f"{folder}/daily", self.SCHEMA)
        self.refused = AppendTable(spark, f"{folder}/refused", self.REFUSED_SCHEMA)

    def start(
        self, changes_df: DataFrame, stations_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        columns = ["station_name", "lat", "lon"]
        lookup_df = deduplicate_listings(
            stations_df.select("station_id", *columns), columns
        ).select(
            "station_id",
            lit(True).alias("listed"),
            col("station_name").alias("City"),
            to_decimal("lat").alias("Lat"),
            to_decimal("lon").alias("Long"),
        )
        lookup_df = materialize(lookup_df)
        reason = when(isnull("Created_date"), "date").when(isnull("listed"), "station")
        rename_map = {
            "station_id": "Station_id",
            "obs_value": "Value",
            "q_flag": "Q_Flag",
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            df = (
                lookup_join(batch_df, lookup_df, ["station_id"], "change_id", "left")
                .withColumn("Created_date", parse_date())
                .withColumn("reason", reason)
            )
            self.refused.write(df.filter("reason IS NOT NULL"), batch_id)
            self.table.write(
                df.filter("reason IS NULL").withColumnsRenamed(rename_map), batch_id
            )

        inserts_df = changes_df.filter(
            "change_type = 'insert' AND element = 'TAVG'"
        ).select("change_id", "station_id", "date_str", "obs_value", "q_flag")
        return start_foreach_batch(
            deduplicate_changes(inserts_df), self.folder, write_batch, interval
        )


class LatestReadings:
    """The latest non-deleted reading for each station and element.

    A delete can make any older reading the latest, so ``readings`` holds the current state of all
    of them. It is read only for stations whose latest reading is deleted in a batch.
    """

    SCHEMA = (
        "station_id string, element string, obs_date date, obs_value double, q_flag string, "
        "change_id bigint"
    )
    SERIES = ["station_id", "element"]
    READING = [*SERIES, "obs_date"]

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = STATION_BUCKETS
    ):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/latest", self.SCHEMA, self.SERIES, buckets=buckets
        )
        self.readings = KeyedTable(
            spark,
            f"{folder}/readings",
            self.SCHEMA,
            self.READING,
            "year(obs_date)",
            buckets,
        )

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        is_delete = col("change_type") == "delete"
        latest_col = F.max(
            struct("obs_date", "change_id", "obs_value", "q_flag")
        ).alias("latest")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.readings.write(
                batch_df.filter(~is_delete),
                batch_id,
                removed=batch_df.filter(is_delete),
            )
            existing_df = self.table.read(
                batch_id, matching=batch_df.select(self.SERIES)
            )
            deleted_keys_df = existing_df.join(
                batch_df.filter(is_delete), self.READING, "left_semi"
            ).select(self.SERIES)
            candidates_df = (
                existing_df.join(deleted_keys_df, self.SERIES, "left_anti")
                .union(batch_df.filter(~is_delete).select(existing_df.columns))
                .union(self.readings.read(matching=deleted_keys_df))
            )
            latest_df = candidates_df.groupBy(self.SERIES).agg(latest_col)
            self.table.write(
                latest_df.select(*self.SERIES, "latest.*"),
                batch_id,
                removed=deleted_keys_df,
            )

        projected_df = changes_df.drop("received_at", "m_flag", "s_flag", "obs_time")
        return start_foreach_batch(
            dated(get_latest_changes(projected_df)), self.folder, write_batch, interval
        )


class ArrivalDelays:
    """Change counts and reading age statistics per arrival hour and country."""

    SCHEMA = (
        "hour_start timestamp, country_code string, change_count bigint, bad_dates bigint, "
        "backdated bigint, max_age_days int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        keys = ["hour_start", "country_code"]
        period = _period_sql("hour_start")
        self.table = KeyedTable(spark, f"{folder}/hours", self.SCHEMA, keys, period)

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        arrivals_df = changes_df.select(
            "change_id", "received_at", "station_id", "date_str"
        )
        hourly_delays_df = compute_hourly_delays(deduplicate_changes(arrivals_df))
        return start_foreach_batch(
            hourly_delays_df, self.folder, self.table.write, interval
        )


class StationSessions:
    """Per-station sessions of changes, which end after more than ``gap_minutes`` of inactivity.

    Spark's session windows would need a watermark that drops late rows, and sort all of a station's
    rows in one task. Instead, each batch is merged into the stored sessions. These are partitioned
    by end time, so a batch can prune sessions that ended too early for it to extend.
    """

    SCHEMA = "station_id string, first_received timestamp, last_received timestamp, change_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        buckets: int = STATION_BUCKETS,
    ):
        self.folder = folder
        self.gap_minutes = gap_minutes
        keys = ["station_id", "first_received"]
        period = _period_sql("last_received")
        self.table = KeyedTable(
            spark, f"{folder}/sessions", self.SCHEMA, keys, period, buckets
        )

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        start_period = expr(
            _period_sql(f"received_at - INTERVAL {self.gap_minutes:d} MINUTES")
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            lower_bounds_df = batch_df.groupBy("station_id").agg(
                F.min(start_period).alias("since")
            )
            existing_df = self.table.read(batch_id, matching=lower_bounds_df)
            sessions_df, superseded_df = extend_sessions(
                existing_df, batch_df, self.gap_minutes
            )
            self.table.write(sessions_df, batch_id, removed=superseded_df)

        arrivals_df = changes_df.filter("station_id IS NOT NULL").select(
            "change_id", "received_at", "station_id"
        )
        return start_foreach_batch(
            deduplicate_changes(arrivals_df), self.folder, write_batch, interval
        )
