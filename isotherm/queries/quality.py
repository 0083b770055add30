"""Detect and correct inconsistent, stuck, duplicated and shifted temperature readings."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import infill, quality
from isotherm.operators.homogenization import homogenize
from isotherm.operators.readings import monthly_means
from isotherm.queries import shared_sql as sql
from isotherm.sources.snapshot import Snapshot

_ALL_TEMPERATURES = sql.build_days_cte("TAVG", "TMAX", "TMIN", keep_flagged=True)

_NEIGHBOURS = f"""{sql.DAYS_CTE}, {sql.POSITIONS_CTE},
reporting AS (SELECT * FROM positions SEMI JOIN days USING (station_id)),
{sql.build_nearby_pairs_cte("reporting", 100)},
neighbours AS (SELECT station_id, neighbour_id FROM pairs WHERE place <= 5)"""


def temperature_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with inconsistent minimum, mean and maximum temperatures."""
    return quality.inconsistent_days(Snapshot(spark, data_dir).observations())


TEMPERATURE_CONSISTENCY_CHECK_SQL = f"""
WITH {_ALL_TEMPERATURES}, {sql.WIDE_CTE}
SELECT station_id, obs_date, tavg, tmax, tmin,
       CASE WHEN tmin > tmax THEN 'min_above_max' WHEN tavg > tmax THEN 'mean_above_max'
            WHEN tavg < tmin THEN 'mean_below_min' END AS problem
FROM wide WHERE problem IS NOT NULL
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive days on which a sensor reported the same value."""
    return quality.find_constant_runs(Snapshot(spark, data_dir).observations())


STUCK_SENSOR_RUNS_SQL = f"""
WITH {_ALL_TEMPERATURES}
SELECT station_id, element, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*) AS day_count, tmp
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY station_id, element, tmp
                                              ORDER BY obs_date)::INT AS run FROM days)
GROUP BY station_id, element, tmp, run HAVING count(*) >= 5
"""


def copied_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which multiple station IDs have identical temperature series."""
    return quality.find_duplicate_months(Snapshot(spark, data_dir).observations())


COPIED_STATION_MONTHS_SQL = f"""
WITH {_ALL_TEMPERATURES}
SELECT station_id, element, month_start, day_count, count(*) OVER alike AS group_size,
       min(station_id) OVER alike AS first_station
FROM (SELECT station_id, element, month_start, count(*) AS day_count,
             list((obs_date, tmp) ORDER BY obs_date) AS series
      FROM days GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT tmp) >= 5)
WINDOW alike AS (PARTITION BY element, series) QUALIFY group_size > 1
"""


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily temperature with same-day readings from nearby stations."""
    snapshot = Snapshot(spark, data_dir)
    return quality.neighbour_check(snapshot.observations(), snapshot.stations())


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH {_NEIGHBOURS}
SELECT own.station_id, own.obs_date, own.tmp, count(*) AS neighbour_count,
       median(other.tmp) AS neighbour_tmp, abs(median(other.tenths - own.tenths)) >= 80 AS suspect
FROM days own JOIN neighbours USING (station_id)
JOIN days other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
GROUP BY ALL HAVING count(*) >= 2
"""


def neighbour_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of day-to-day temperature changes between nearby stations."""
    snapshot = Snapshot(spark, data_dir)
    return quality.neighbour_correlations(snapshot.observations(), snapshot.stations())


NEIGHBOUR_CORRELATIONS_SQL = f"""
WITH {_NEIGHBOURS},
steps AS (
    SELECT station_id, today.obs_date, today.tenths - yesterday.tenths AS step
    FROM days today JOIN days yesterday USING (station_id)
    WHERE yesterday.obs_date = today.obs_date - 1
)
SELECT own.station_id, neighbour_id, count(*) AS day_count,
       CASE WHEN min(own.step) < max(own.step) AND min(other.step) < max(other.step)
            THEN corr(own.step, other.step) END AS correlation
FROM steps own JOIN neighbours USING (station_id)
JOIN steps other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
GROUP BY ALL HAVING count(*) >= 30
"""


def fill_gaps_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily means within each station's date range from nearby stations."""
    snapshot = Snapshot(spark, data_dir)
    return infill.fill_from_neighbours(snapshot.observations(), snapshot.stations())


FILL_GAPS_FROM_NEIGHBOURS_SQL = f"""
WITH {_NEIGHBOURS},
compared AS (
    SELECT pair.station_id, neighbour_id, other.obs_date, own.tmp AS measured,
           other.tmp + avg(own.tmp - other.tmp) OVER both_stations AS estimated_tmp,
           stddev_samp(own.tenths - other.tenths) OVER both_stations AS scatter
    FROM neighbours pair JOIN days other ON other.station_id = neighbour_id
    LEFT JOIN days own ON own.station_id = pair.station_id AND own.obs_date = other.obs_date
    WINDOW both_stations AS (PARTITION BY pair.station_id, neighbour_id)
    QUALIFY count(own.tmp) OVER both_stations >= 30
)
SELECT station_id, obs_date, estimated_tmp, scatter / 10 AS stddev_tmp, neighbour_id
FROM compared
JOIN (SELECT station_id, min(obs_date) AS opened, max(obs_date) AS closed FROM days GROUP BY ALL)
USING (station_id)
WHERE measured IS NULL AND obs_date BETWEEN opened AND closed
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, obs_date
                               ORDER BY round(scatter, 9), neighbour_id)
"""


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenize monthly series by removing level shifts absent from neighbouring stations."""
    snapshot = Snapshot(spark, data_dir)
    return homogenize(monthly_means(snapshot.observations()), snapshot.stations())
