"""Temperature aggregates for charts and maps."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import dashboards
from isotherm.plans.reporting import publish_weather_table
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import Sandbox
from isotherm.sources.snapshot import Snapshot

_POOLED = """count(DISTINCT station_id) AS station_count, count(*) AS day_count,
       avg(tmp) AS mean_tmp, max(tmp) AS max_tmp, min(tmp) AS min_tmp"""


def monthly_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by city (station name) and month."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.summarize_by_city_month(
        snapshot.observations(), snapshot.stations()
    )


MONTHLY_CITY_TEMPERATURE_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT country_code, station_name AS city, month_start, {_POOLED}
FROM days JOIN {sql.STATION_NAMES_SQL} USING (station_id) GROUP BY ALL
"""


def national_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures by country and day, with the warmest and coldest station."""
    return dashboards.summarize_by_country_day(Snapshot(spark, data_dir).observations())


NATIONAL_DAILY_TEMPERATURE_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT country_code, obs_date, count(*) AS station_count, avg(tmp) AS mean_tmp, max(tmp) AS max_tmp,
       min(tmp) AS min_tmp, first(station_id ORDER BY tmp DESC, station_id) AS warmest_station,
       first(station_id ORDER BY tmp, station_id) AS coldest_station
FROM days GROUP BY ALL
"""


def hottest_stations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stations by mean temperature for each country and year."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.hottest_stations(snapshot.observations(), snapshot.stations())


HOTTEST_STATIONS_PER_YEAR_SQL = f"""
WITH {sql.DAYS_CTE},
years AS (
    SELECT country_code, obs_year, station_id, count(*) AS day_count,
           sum(tenths) / count(*) / 10 AS mean_tmp
    FROM days GROUP BY ALL HAVING count(*) >= 300
)
SELECT country_code, obs_year,
       row_number() OVER (PARTITION BY country_code, obs_year
                          ORDER BY mean_tmp DESC, station_id)::INT AS place,
       station_id, (SELECT min(station_name) FROM stations WHERE station_id = y.station_id) AS city,
       day_count, mean_tmp
FROM years y QUALIFY place <= 5
"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year change per country, using stations present in both periods."""
    return dashboards.year_over_year(Snapshot(spark, data_dir).observations())


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH {sql.MONTHS_CTE}
SELECT now.country_code, now.month_start, count(*) AS station_count, avg(now.mean_tmp) AS mean_tmp,
       avg(past.mean_tmp) AS previous_mean_tmp, avg(now.mean_tmp - past.mean_tmp) AS change_tmp
FROM months now JOIN months past USING (station_id, obs_month)
WHERE past.obs_year = now.obs_year - 1
GROUP BY ALL
"""


def daily_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per station and day, with a column for each main element."""
    env = Sandbox(spark, data_dir)
    return publish_weather_table(env.snapshot, env.warehouse)


DAILY_WEATHER_WIDE_SQL = f"""
WITH {sql.build_days_cte("TAVG", "TMAX", "TMIN", "PRCP")}, {sql.WIDE_CTE}
SELECT * EXCLUDE (obs_year), coalesce(tavg, (tmax + tmin) / 2) AS mean_tmp FROM wide
"""


def temperature_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly mean temperatures to a one-degree grid."""
    snapshot = Snapshot(spark, data_dir)
    return dashboards.aggregate_to_grid(snapshot.observations(), snapshot.stations())


TEMPERATURE_MAP_GRID_SQL = f"""
WITH {sql.DAYS_CTE}, {sql.POSITIONS_CTE}
SELECT floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, month_start,
       count(*) AS station_count, avg(own_mean) AS mean_tmp
FROM (SELECT station_id, month_start, avg(tmp) AS own_mean FROM days GROUP BY ALL)
JOIN positions USING (station_id)
GROUP BY ALL
"""


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up temperatures at the world, country, year and month levels for drill-down."""
    return dashboards.rollup(Snapshot(spark, data_dir).observations())


TEMPERATURE_ROLLUP_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT CASE grouping(country_code, obs_year, obs_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'world' END AS level,
       country_code, obs_year, obs_month, {_POOLED}
FROM days GROUP BY ROLLUP (country_code, obs_year, obs_month) HAVING count(*) > 0
"""
