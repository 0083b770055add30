"""Queries that publish yearly temperature reports, daily tables, views and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.operators.reports import element_counts
from isotherm.plans import reporting
from isotherm.plans.publish import as_raw_rows, raw_table_name
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import COUNTRY, YEAR, YEARS, Sandbox
from isotherm.sources.snapshot import Snapshot


def yearly_temperature_report(
    spark: SparkSession, data_dir: str, year: int = YEAR, country: str = COUNTRY
) -> DataFrame:
    """Publish each station's average, max and min daily mean for one country and file year."""
    sandbox = Sandbox(spark, data_dir)
    return reporting.publish_yearly_report(
        sandbox.snapshot, sandbox.warehouse, year, country
    )


YEARLY_TEMPERATURE_REPORT_SQL = f"""
SELECT station_id AS Station_id, element AS Element, year({sql.PARSED_DATE_SQL})::INT AS Year,
       station_name AS City, {sql.METRICS_SQL}
FROM observations JOIN stations USING (station_id)
WHERE file_year = {YEAR} AND station_id ^@ '{COUNTRY}' AND element = 'TAVG'
GROUP BY ALL
"""


def yearly_reports_for_years(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    country: str = COUNTRY,
) -> DataFrame:
    """Publish a country's yearly reports, one table per file year."""
    sandbox = Sandbox(spark, data_dir)
    return reporting.publish_yearly_reports(
        sandbox.snapshot, sandbox.warehouse, years, country
    )


YEARLY_REPORTS_FOR_YEARS_SQL = f"""
SELECT file_year AS fileYear, station_id AS Station_id, element AS Element,
       year({sql.PARSED_DATE_SQL})::INT AS Year, station_name AS City, {sql.METRICS_SQL}
FROM observations JOIN stations USING (station_id)
WHERE file_year IN {YEARS} AND station_id ^@ '{COUNTRY}' AND element = 'TAVG'
GROUP BY ALL
"""


def world_yearly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly report for all countries and file years at once."""
    sandbox = Sandbox(spark, data_dir)
    return reporting.publish_world_report(sandbox.snapshot, sandbox.warehouse)


WORLD_YEARLY_TEMPERATURE_SQL = f"""
SELECT file_year AS fileYear, station_id[1:2] AS countryCode, station_id AS Station_id,
       year({sql.PARSED_DATE_SQL})::INT AS Year, station_name AS City, count(obs_value) AS Readings,
       {sql.METRICS_SQL}
FROM observations JOIN {sql.STATION_NAMES_SQL} USING (station_id) WHERE element = 'TAVG' GROUP BY ALL
"""


def daily_temperature_table(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Build a country's table of daily means with parsed dates, coordinates and station names."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.stock_station_table()
    readings = sandbox.snapshot.observations(country=country)
    sandbox.warehouse.append(raw_table_name(country), as_raw_rows(readings))
    return reporting.build_daily_table(sandbox.warehouse, country)


DAILY_TEMPERATURE_TABLE_SQL = f"""
SELECT * EXCLUDE (date_str)
FROM (SELECT station_id AS Station_id, {sql.PARSED_DATE_SQL} AS Created_date, element AS Element,
             obs_value AS Value, m_flag AS M_Flag, q_flag AS Q_Flag, s_flag AS S_Flag,
             obs_time AS Obs_Time, try_cast(lat AS DECIMAL(38, 9)) AS Lat,
             try_cast(lon AS DECIMAL(38, 9)) AS Long, station_name AS City, date_str
      FROM observations JOIN stations USING (station_id)
      WHERE station_id ^@ '{COUNTRY}' AND element = 'TAVG')
WHERE (date_str IS NULL OR Created_date IS NOT NULL) AND Lat IS NOT NULL AND Long IS NOT NULL
"""


def temperature_view(
    spark: SparkSession, data_dir: str, later_from: int = YEAR
) -> DataFrame:
    """Create the permanent view of daily means, load the later file years, and read the view."""
    sandbox = Sandbox(spark, data_dir)
    table_name = "all_raw"
    readings = sandbox.snapshot.observations()
    is_later_year = col("file_year") >= later_from
    sandbox.stock_station_table()
    sandbox.warehouse.append(table_name, as_raw_rows(readings.filter(~is_later_year)))
    reporting.define_daily_view(sandbox.warehouse, table_name)
    sandbox.warehouse.append(table_name, as_raw_rows(readings.filter(is_later_year)))
    return sandbox.warehouse.table(reporting.DAILY_VIEW)


TEMPERATURE_VIEW_SQL = f"""
SELECT station_id AS Station_id, {sql.PARSED_DATE_SQL} AS Created_date, obs_value AS Value,
       try_cast(lat AS DECIMAL(38, 9)) AS Lat, try_cast(lon AS DECIMAL(38, 9)) AS Long,
       station_name AS City
FROM observations JOIN stations USING (station_id) WHERE element = 'TAVG'
"""


def country_report_by_sql(
    spark: SparkSession, data_dir: str, country: str = COUNTRY, element: str = "TMAX"
) -> DataFrame:
    """Register readings as a view named after their country; query an element's yearly metrics."""
    reporting.register_country_view(Snapshot(spark, data_dir), country)
    return reporting.query_yearly_metrics(spark, country, element)


COUNTRY_REPORT_BY_SQL_SQL = f"""
SELECT station_id AS StationId, element AS Element, year({sql.PARSED_DATE_SQL})::INT AS Year,
       station_name AS City, {sql.METRICS_SQL.lower()}
FROM observations JOIN stations USING (station_id)
WHERE station_id ^@ '{COUNTRY}' AND element = 'TMAX'
GROUP BY ALL
"""


def export_readings_csv(
    spark: SparkSession, data_dir: str, file_format: str = "csv_gzip"
) -> DataFrame:
    """Export all daily means with station details, and read the export back."""
    sandbox = Sandbox(spark, data_dir)
    return reporting.export_temperatures(
        sandbox.snapshot, f"{sandbox.folder}/export", file_format
    )


EXPORT_READINGS_CSV_SQL = """
SELECT station_id, date_str, obs_value, q_flag, obs_time, station_name, state_code, wmo_id
FROM observations JOIN stations USING (station_id) WHERE element = 'TAVG'
"""


def element_country_counts(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the top 100 (element, country) pairs by row count for a file year."""
    return element_counts(Snapshot(spark, data_dir).observations([year]))


ELEMENT_COUNTRY_COUNTS_SQL = f"""
SELECT element AS Element, station_id[1:2] AS countryCode, count(*) AS num_records
FROM observations WHERE file_year = {YEAR}
GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 100
"""
