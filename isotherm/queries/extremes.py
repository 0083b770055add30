"""Heat waves, record highs and yearly climate indices."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import events, extremes
from isotherm.queries import shared_sql as sql
from isotherm.sources.snapshot import Snapshot


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three consecutive days with highs of 35 degrees or more."""
    return extremes.heat_waves(Snapshot(spark, data_dir).observations())


HEAT_WAVES_SQL = f"""
WITH {sql.build_days_cte("TMAX")}
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS day_count,
       max(tmp) AS peak_tmp, first(obs_date ORDER BY tmp DESC, obs_date) AS peak_date
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY station_id ORDER BY obs_date)::INT AS run
      FROM days WHERE tmp >= 35)
GROUP BY station_id, run HAVING count(*) >= 3
"""


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hot grid cells connected in space and time into events lasting three days or more."""
    snapshot = Snapshot(spark, data_dir)
    return events.heat_events(snapshot.observations(), snapshot.stations())


REGIONAL_HEAT_EVENTS_SQL = f"""
WITH RECURSIVE {sql.build_days_cte("TMAX")}, {sql.POSITIONS_CTE},
hot AS (
    SELECT *, row_number() OVER (ORDER BY obs_date, south, west) AS id
    FROM (SELECT obs_date, least(floor(lat / 2) * 2, 88) AS south,
                 least(floor(lon / 2) * 2, 178) AS west, count(*) AS members, max(tmp) AS peak
          FROM days JOIN positions USING (station_id) WHERE tmp >= 35 GROUP BY ALL)
),
adjacent AS (
    SELECT a.id, b.id AS next
    FROM (SELECT *, obs_date + unnest([-1, 0, 1]) AS near_date FROM hot) a
    JOIN hot b ON b.obs_date = a.near_date
    WHERE abs(a.south - b.south) <= 2 AND abs(a.west - b.west) IN (0, 2, 358)
),
reached AS (
    SELECT id AS origin, id FROM adjacent GROUP BY id HAVING id = min(next)
    UNION
    SELECT origin, next FROM reached JOIN adjacent USING (id)
)
SELECT min(obs_date) AS start_date, arg_min(south, id) AS start_lat, arg_min(west, id) AS start_lon,
       max(obs_date) AS end_date, count(DISTINCT (south, west)) AS cell_count,
       count(*) AS cell_days, sum(members)::BIGINT AS station_days, max(peak) AS peak_tmp
FROM hot JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event HAVING end_date - start_date >= 2
"""


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a station set a new record high for that calendar month."""
    return extremes.record_highs(Snapshot(spark, data_dir).observations())


RECORD_HIGHS_SQL = f"""
WITH {sql.build_days_cte("TMAX")}
SELECT station_id, obs_date, tmp, max(tmp) OVER history AS old_record_tmp,
       (min({{'cooler': -tmp, 'day': obs_date}}) OVER history).day AS old_record_date
FROM days
WINDOW history AS (PARTITION BY station_id, obs_month ORDER BY obs_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 30 AND tmp > old_record_tmp
"""


def warm_and_cold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per year above each station's monthly 90th percentile and below its 10th."""
    return extremes.warm_and_cold_days(Snapshot(spark, data_dir).observations())


WARM_AND_COLD_DAYS_SQL = f"""
WITH {sql.DAYS_CTE},
limits AS (
    SELECT station_id, obs_month, list(tmp ORDER BY tmp)[(count(*) + 9) // 10] AS low,
           list(tmp ORDER BY tmp)[(9 * count(*) + 9) // 10] AS high
    FROM days GROUP BY ALL HAVING count(*) >= 60
)
SELECT station_id, obs_year, count(*) AS day_count, count(*) FILTER (tmp > high) AS warm_days,
       count(*) FILTER (tmp < low) AS cold_days
FROM days JOIN limits USING (station_id, obs_month) GROUP BY ALL
"""


def yearly_temperature_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard temperature extreme indices per station and year."""
    return extremes.temperature_indices(Snapshot(spark, data_dir).observations())


YEARLY_TEMPERATURE_INDICES_SQL = f"""
WITH {sql.build_days_cte("TMAX", "TMIN")}, {sql.WIDE_CTE}
SELECT station_id, obs_year, count(*) FILTER (tmax > 25) AS summer_days,
       count(*) FILTER (tmax < 0) AS ice_days, count(*) FILTER (tmin > 20) AS tropical_nights,
       count(*) FILTER (tmin < 0) AS frost_days, max(tmax) AS highest_tmax,
       min(tmin) AS lowest_tmin, avg(tmax - tmin) FILTER (tmax >= tmin) AS mean_range
FROM wide GROUP BY ALL
"""


def yearly_rainfall_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall totals, maxima and longest dry and wet spells per station and year."""
    return extremes.rainfall_indices(Snapshot(spark, data_dir).observations())


YEARLY_RAINFALL_INDICES_SQL = f"""
WITH {sql.build_days_cte("PRCP")},
marked AS (
    SELECT station_id, obs_year, tmp AS mm, tmp >= 1 AS wet,
           if(count(*) OVER five = 5, sum(tmp) OVER five, NULL) AS five_days,
           obs_date - row_number() OVER (PARTITION BY station_id, tmp >= 1
                                         ORDER BY obs_date)::INT AS run
    FROM days
    WINDOW five AS (PARTITION BY station_id, obs_year ORDER BY obs_date
                    RANGE INTERVAL 4 DAYS PRECEDING)
)
SELECT station_id, obs_year, count(*) AS day_count, count(*) FILTER (wet) AS wet_days,
       sum(mm) AS total_mm, max(mm) AS max_1day_mm, max(five_days) AS max_5day_mm,
       max(if(wet, 0, spell)) AS longest_dry_spell, max(if(wet, spell, 0)) AS longest_wet_spell
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, obs_year, wet, run) AS spell FROM marked)
GROUP BY ALL
"""
