"""Build the report tables and views used by dashboards and analysts."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from isotherm.concurrency import map_concurrently, run_concurrently
from isotherm.errors import RejectedRowsError
from isotherm.filesystem import discard
from isotherm.functions.dates import parse_date_sql
from isotherm.functions.numbers import COORDINATE_TYPE
from isotherm.functions.text import extract_country_code, in_country
from isotherm.operators.dashboards import weather_by_day
from isotherm.operators.exploration import enrich_readings
from isotherm.operators.reports import (
    METRIC_COLUMNS,
    daily_temperature,
    join_stations,
    yearly_temperature,
)
from isotherm.operators.sketches import station_sketches
from isotherm.plans.ingest import STATION_TABLE
from isotherm.plans.progress import DEFAULT_RUN, ProgressTracker
from isotherm.plans.publish import raw_table_name
from isotherm.schemas import OBSERVATION_NAMES, STATION_NAMES
from isotherm.sources.exports import read_export, write_export
from isotherm.sources.lake import LakeReader
from isotherm.sources.warehouse import Warehouse, country_table_name

WORLD_REPORT_TABLE = "world_avg_tmp"
WEATHER_TABLE = "daily_weather"
SKETCH_TABLE = "station_sketches"
DAILY_VIEW = "daily_temperature"
VIEW_SALTS = 16

YEARLY_METRICS_SQL = """
SELECT StationId, Element, year(obs_date) AS Year, station_name AS City,
       avg(Value) / 10 AS average_tmp, max(Value) / 10 AS max_tmp, min(Value) / 10 AS min_tmp
FROM IDENTIFIER(:view)
WHERE Element = :element
GROUP BY ALL
"""


def yearly_report_table_name(country: str, year: int) -> str:
    return country_table_name(country, f"avg_tmp_{year:d}")


def daily_table_name(country: str) -> str:
    return country_table_name(country, "temp")


def publish_yearly_report(
    lake: LakeReader,
    warehouse: Warehouse,
    year: int,
    country: str,
    replace: bool = False,
) -> DataFrame:
    """Write a country's report for one file year and return the table.

    Appends by default, or overwrites the table if ``replace`` is set.
    """
    table = yearly_report_table_name(country, year)
    readings = lake.observations([year], country)
    stations = lake.stations(country)
    report = yearly_temperature(readings, stations).drop("Readings")
    if replace:
        return warehouse.replace(table, report)
    warehouse.append(table, report)
    return warehouse.table(table)


def publish_yearly_reports(
    lake: LakeReader,
    warehouse: Warehouse,
    years: Iterable[int],
    country: str,
    run: str = DEFAULT_RUN,
) -> DataFrame:
    """Write one report table per file year concurrently and return their union with ``fileYear``.

    A report is overwritten if its readings or the stations have changed, and skipped otherwise. The
    report for a year missing from the lake is empty until that year is loaded.
    """
    progress = ProgressTracker(warehouse, run)
    stations_fingerprint = lake.stations_stamp()

    def publish_year(year: int) -> DataFrame:
        progress.when_due(
            f"report/{country}/{year}",
            [lake.stamp(year, country), stations_fingerprint],
            lambda: publish_yearly_report(lake, warehouse, year, country, replace=True),
        )
        report = warehouse.table(yearly_report_table_name(country, year))
        return report.select(lit(year).alias("fileYear"), "*")

    return reduce(
        DataFrame.union,
        map_concurrently(warehouse.spark, publish_year, sorted(set(years))),
    )


def publish_world_report(lake: LakeReader, warehouse: Warehouse) -> DataFrame:
    """Overwrite the yearly report for all countries and years, partitioned by file year."""
    report = yearly_temperature(lake.observations(), lake.stations(), by=["file_year"])
    columns = [
        "fileYear",
        "countryCode",
        "Station_id",
        "Year",
        "City",
        "Readings",
        *METRIC_COLUMNS,
    ]
    derived_columns = {
        "fileYear": col("file_year"),
        "countryCode": extract_country_code("Station_id"),
    }
    rebalanced = (
        report.withColumns(derived_columns)
        .select(columns)
        .hint("rebalance", "fileYear")
    )
    return warehouse.replace(WORLD_REPORT_TABLE, rebalanced, ["fileYear"]).select(
        columns
    )


def build_daily_table(
    warehouse: Warehouse, country: str, strict: bool = False
) -> DataFrame:
    """Rebuild and return a country's daily table from its raw table and the station table.

    Joined rows whose date or coordinates fail to parse are quarantined in ``<table>_refused`` with
    a reason. With ``strict``, any rejected row fails the run and leaves the daily table unchanged.
    """
    table = daily_table_name(country)
    readings = OBSERVATION_NAMES.from_stored(warehouse.table(raw_table_name(country)))
    stations = STATION_NAMES.from_stored(warehouse.table(STATION_TABLE))
    accepted, rejected = daily_temperature(
        readings, stations.filter(in_country(country))
    )
    staged, rejected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(table, accepted),
        lambda: warehouse.replace(f"{table}_refused", rejected),
    )
    if strict and not rejected.isEmpty():
        discard(warehouse.spark, staged.folder)
        raise RejectedRowsError(
            f"{rejected.count()} rows do not convert; see {table}_refused"
        )
    warehouse.publish(table, staged)
    return warehouse.table(table)


def define_daily_view(
    warehouse: Warehouse,
    readings_table: str,
    view: str = DAILY_VIEW,
    num_salts: int = VIEW_SALTS,
) -> None:
    """Create a persistent view of a raw table's daily means that reflects later loads.

    Rows cannot be quarantined at query time, so values that fail to parse become null. The join is
    salted by date and file split, so even duplicates of one reading are spread across tasks.
    A view cannot measure the skew of later loads, so increase ``num_salts`` on a larger cluster.
    """
    # Unlike exploding an array of salts, a union lets Spark estimate the broadcast size correctly.
    salted_sql = " UNION ALL ".join(
        f"SELECT *, {salt} AS salt FROM listed" for salt in range(num_salts)
    )
    warehouse.define_view(
        view,
        f"""
        WITH listed AS (
            SELECT stationId, lat, long, name FROM {warehouse.qualified(STATION_TABLE)}
        ),
        station AS ({salted_sql}),
        reading AS (
            SELECT StationId, DateStr, Value,
                   pmod(hash(DateStr, _metadata.file_name, _metadata.file_block_start), {num_salts})
                       AS salt
            FROM {warehouse.qualified(readings_table)}
            WHERE Element = 'TAVG'
        )
        SELECT reading.StationId AS Station_id,
               {parse_date_sql("reading.DateStr")} AS Created_date,
               reading.Value,
               try_cast(station.lat AS {COORDINATE_TYPE}) AS Lat,
               try_cast(station.long AS {COORDINATE_TYPE}) AS Long,
               station.name AS City
        FROM reading
        JOIN station ON reading.StationId = station.stationId AND reading.salt = station.salt
        """,
    )


def register_country_view(lake: LakeReader, country: str) -> None:
    """Register a country's readings, joined to stations, as a temporary view named ``country``."""
    joined = enrich_readings(lake.observations(country=country), lake.stations(country))
    OBSERVATION_NAMES.to_stored(joined).createOrReplaceTempView(country)


def query_yearly_metrics(spark: SparkSession, view: str, element: str) -> DataFrame:
    """Query an element's yearly metrics from a country view, binding both names as parameters."""
    return spark.sql(YEARLY_METRICS_SQL, args={"view": view, "element": element})


def publish_weather_table(lake: LakeReader, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the weather table, which has one row per station and day."""
    return warehouse.replace(WEATHER_TABLE, weather_by_day(lake.observations()))


def update_station_sketches(
    lake: LakeReader, warehouse: Warehouse, years: Iterable[int] | None = None
) -> DataFrame:
    """Write station sketches for the given file years (default: all) and return the full table."""
    years = None if years is None else set(years)
    sketches = station_sketches(lake.observations(years))
    return warehouse.replace_partitions(
        SKETCH_TABLE,
        sketches,
        ["file_year"],
        lambda year: years is not None and year not in years,
    )


def export_temperatures(
    lake: LakeReader, path: str, file_format: str = "csv_gzip"
) -> DataFrame:
    """Export all daily means with station details to ``path`` and read the export back."""
    readings = lake.observations().filter(col("element") == "TAVG")
    rows = join_stations(
        readings.select("station_id", "date_str", "obs_value", "q_flag", "obs_time"),
        lake.stations().select("station_id", "station_name", "state_code", "wmo_id"),
    )
    write_export(rows, path, file_format)
    return read_export(rows.sparkSession, path, rows.schema, file_format)
