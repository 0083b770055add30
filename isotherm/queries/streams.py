"""Run the streaming jobs until all available snapshot files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.audits import compute_control_totals
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import Sandbox
from isotherm.streaming import feed, landing, reports

_DELIVERED_ONCE = (
    f"(SELECT DISTINCT *, {sql.PARSED_DATE_SQL} AS obs_date FROM observation_changes)"
)


def stream_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest yearly file parts as they arrive and return the lake's control totals."""
    sandbox = Sandbox(spark, data_dir)
    year_files = sandbox.restore_year_files(repeat_header=False)
    landing.start_loading(year_files.folder, sandbox.lake).awaitTermination()
    return compute_control_totals(sandbox.lake.observations())


STREAM_FILES_TO_LAKE_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT {sql.PARTITION_SUMMARY_SQL} FROM all_rows
WHERE file_year IS NOT NULL AND station_id IS DISTINCT FROM 'StationId' GROUP BY ALL
"""


def stream_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the yearly report for all countries from the observation stream."""
    sandbox = Sandbox(spark, data_dir)
    job = reports.YearlyReport(spark, sandbox.folder)
    job.start(
        sandbox.snapshot.stream("observations"), sandbox.snapshot.stations()
    ).awaitTermination()
    return job.table.read()


STREAM_YEARLY_TEMPERATURE_SQL = f"""
SELECT station_id AS Station_id, year({sql.PARSED_DATE_SQL})::INT AS Year, station_name AS City,
       count(obs_value) AS Readings, {sql.METRICS_SQL}
FROM observations JOIN {sql.STATION_NAMES_SQL} USING (station_id)
WHERE element = 'TAVG' AND Year IS NOT NULL GROUP BY ALL
"""


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a station reaches the heat threshold on three consecutive days."""
    sandbox = Sandbox(spark, data_dir)
    job = reports.HeatAlerts(spark, sandbox.folder)
    job.start(sandbox.snapshot.stream("observations")).awaitTermination()
    return job.table.read()


STREAM_HEAT_ALERTS_SQL = f"""
WITH {sql.build_days_cte("TMAX")}
SELECT station_id, obs_date AS alert_date, obs_date - 2 AS first_date FROM days WHERE tmp >= 35
QUALIFY first_date = lag(obs_date, 2) OVER (PARTITION BY station_id ORDER BY obs_date)
"""


def stream_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated temperature inserts from the change feed to the daily table."""
    sandbox = Sandbox(spark, data_dir)
    job = feed.DailyTemperatures(spark, sandbox.folder)
    changes = sandbox.snapshot.stream("observation_changes")
    job.start(changes, sandbox.snapshot.stations()).awaitTermination()
    return job.table.read()


STREAM_DAILY_TEMPERATURE_SQL = f"""
SELECT change_id, station_id AS Station_id, obs_date AS Created_date, obs_value AS Value,
       q_flag AS Q_Flag, station_name AS City, try_cast(lat AS DECIMAL(38, 9)) AS Lat,
       try_cast(lon AS DECIMAL(38, 9)) AS Long
FROM {_DELIVERED_ONCE}
JOIN (SELECT DISTINCT ON (station_id) * FROM stations ORDER BY station_name, lat, lon)
USING (station_id)
WHERE change_type = 'insert' AND element = 'TAVG' AND obs_date IS NOT NULL
"""


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per station and element, applying updates and deletes."""
    sandbox = Sandbox(spark, data_dir)
    job = feed.LatestReadings(spark, sandbox.folder)
    job.start(sandbox.snapshot.stream("observation_changes")).awaitTermination()
    return job.table.read()


STREAM_LATEST_READINGS_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT station_id, element, obs_date, obs_value, q_flag, change_id
FROM (SELECT *, {sql.PARSED_DATE_SQL} AS obs_date FROM last_changes WHERE change_type <> 'delete')
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY station_id, element)
"""


def stream_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly change volume and arrival delay per country."""
    sandbox = Sandbox(spark, data_dir)
    job = feed.ArrivalDelays(spark, sandbox.folder)
    job.start(sandbox.snapshot.stream("observation_changes")).awaitTermination()
    return job.table.read()


STREAM_ARRIVAL_DELAYS_SQL = f"""
SELECT date_trunc('hour', utc) AS hour_start, station_id[1:2] AS country_code,
       count(*) AS change_count, count(*) FILTER (obs_date IS NULL) AS bad_dates,
       count(*) FILTER (utc::DATE - obs_date > 7) AS backdated,
       max(utc::DATE - obs_date)::INT AS max_age_days
FROM (SELECT *, make_timestamp(epoch_us(received_at)) AS utc FROM {_DELIVERED_ONCE}) GROUP BY ALL
"""


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's change events into session windows."""
    sandbox = Sandbox(spark, data_dir)
    job = feed.StationSessions(spark, sandbox.folder)
    job.start(sandbox.snapshot.stream("observation_changes")).awaitTermination()
    return job.table.read()


STREAM_STATION_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
               PARTITION BY station_id ORDER BY received_at) > 1800000000 AS opens
    FROM {_DELIVERED_ONCE} WHERE station_id IS NOT NULL
)
SELECT station_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS change_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY received_at) AS burst
      FROM marked)
GROUP BY station_id, burst
"""
