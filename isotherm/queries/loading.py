"""Jobs that ingest downloaded files into the lake and publish the data to the warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from isotherm.operators.audits import compute_control_totals
from isotherm.plans import ingest, publish, reporting
from isotherm.plans.rebuild import rebuild
from isotherm.queries import shared_sql as sql
from isotherm.queries.reports import DAILY_TEMPERATURE_TABLE_SQL
from isotherm.queries.sandbox import COUNTRY, LATEST_YEAR, YEAR, YEARS, Sandbox
from isotherm.schemas import OBSERVATION_NAMES


def ingest_year_to_lake(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Ingest one yearly gzip CSV file into the lake, partitioned by country, and read it back."""
    env = Sandbox(spark, data_dir)
    ingest.ingest_year(env.restore_year_files([year]), env.lake, year)
    return OBSERVATION_NAMES.to_stored(env.lake.observations([year]).drop("file_year"))


INGEST_YEAR_TO_LAKE_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT {sql.RAW_COLUMNS_SQL}, station_id[1:2] AS countryCode FROM data_rows WHERE file_year = {YEAR}
"""


def convert_year_to_parquet(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Convert one yearly file to an unpartitioned Parquet dataset and read it back."""
    env = Sandbox(spark, data_dir)
    path = f"{env.folder}/{year}"
    ingest.convert_year(env.restore_year_files([year]), year, path)
    return spark.read.parquet(path)


CONVERT_YEAR_TO_PARQUET_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT {sql.RAW_COLUMNS_SQL}, station_id[1:2] AS countryCode
FROM data_rows WHERE file_year = {LATEST_YEAR}
"""


def reload_year_in_lake(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Overwrite one year of a populated lake with a new download and return control totals."""
    env = Sandbox(spark, data_dir)
    env.lake.create_from(env.snapshot.observations())
    ingest.ingest_year(env.restore_year_files([year]), env.lake, year)
    return compute_control_totals(env.lake.observations())


RELOAD_YEAR_IN_LAKE_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT {sql.PARTITION_SUMMARY_SQL}
FROM (SELECT file_year, station_id, obs_value FROM observations WHERE file_year <> {YEAR}
      UNION ALL SELECT file_year, station_id, obs_value FROM data_rows WHERE file_year = {YEAR})
GROUP BY ALL
"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from all yearly files and return the quarantined lines with reasons."""
    env = Sandbox(spark, data_dir)
    ingest.ingest_with_quarantine(
        env.snapshot.observation_lines(), env.lake, env.warehouse
    )
    return env.warehouse.table(ingest.LINE_QUARANTINE_TABLE)


INGEST_WITH_QUARANTINE_SQL = rf"""
WITH checked AS (
    SELECT *, string_split(raw_line, ',') AS fields, fields[2] AS date_str FROM observation_lines
    QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
)
SELECT line_id, file_name,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '[A-Z]{{2}}[A-Z0-9]{{9}}') THEN 'station'
            WHEN {sql.PARSED_DATE_SQL} IS NULL THEN 'date'
            WHEN NOT regexp_full_match(fields[3], '[A-Z0-9]{{4}}') THEN 'element'
            WHEN NOT regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?') THEN 'value'
            WHEN NOT regexp_full_match(fields[8], '([0-9]{{4}})?') THEN 'time' END AS reason,
       raw_line
FROM checked WHERE reason IS NOT NULL
"""


def load_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fixed-width catalogue into the lake and the warehouse; return the station table."""
    env = Sandbox(spark, data_dir)
    ingest.load_stations(env.restore_catalogue(), env.lake, env.warehouse)
    return env.warehouse.table(ingest.STATION_TABLE)


LOAD_STATION_CATALOGUE_SQL = f"""
WITH {sql.CATALOGUE_CTE}
SELECT station_id AS stationId, country_code AS countryCode, lat, lon AS long, elevation,
       state_code AS state, station_name AS name, gsn, hcn_crn AS hcnCrn, wmo_id AS wmoId
FROM catalogue
"""


def validate_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed, deduplicated station table and return each line's validation status."""
    env = Sandbox(spark, data_dir)
    validated_df = ingest.validate_catalogue(
        env.snapshot.station_lines(), env.warehouse
    )
    return validated_df.select(
        "line_id", "station_id", "verdict", "lat", "lon", "elevation"
    )


VALIDATE_STATION_CATALOGUE_SQL = f"""
WITH {sql.CATALOGUE_CTE},
checked AS (
    SELECT line_id, station_id, try_cast(lat AS DECIMAL(38, 9)) AS north,
           try_cast(lon AS DECIMAL(38, 9)) AS east, try_cast(elevation AS DECIMAL(38, 9)) AS height,
           CASE WHEN is_blank THEN 'blank'
                WHEN NOT regexp_full_match(station_id, '[A-Z]{{2}}[A-Z0-9]{{9}}') THEN 'bad_id'
                WHEN abs(north) <= 90 AND abs(east) <= 180 THEN 'ok'
                ELSE 'bad_position' END AS state
    FROM catalogue
),
judged AS (
    SELECT *, if(state = 'ok' AND line_id < max(line_id) OVER (PARTITION BY station_id, state),
                 'superseded', state) AS verdict
    FROM checked
)
SELECT line_id, station_id, verdict, if(verdict = 'ok', north, NULL) AS lat,
       if(verdict = 'ok', east, NULL) AS lon,
       if(verdict = 'ok' AND height <> -999.9, height, NULL) AS elevation
FROM judged
"""


def publish_country_raw(
    spark: SparkSession, data_dir: str, year: int = YEAR, country: str = COUNTRY
) -> DataFrame:
    """Append one country-year lake partition to the country's raw table; return the table."""
    env = Sandbox(spark, data_dir)
    env.lake.replace_year(year, env.snapshot.observations([year]))
    publish.publish_country(env.lake, env.warehouse, year, country)
    return env.warehouse.table(publish.raw_table_name(country))


PUBLISH_COUNTRY_RAW_SQL = f"""
SELECT {sql.RAW_COLUMNS_SQL} FROM observations WHERE file_year = {YEAR} AND station_id ^@ '{COUNTRY}'
"""


def backfill_years(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    country: str = COUNTRY,
) -> DataFrame:
    """Backfill the lake and one country's raw table from yearly files; return the table."""
    env = Sandbox(spark, data_dir)
    publish.backfill(
        env.restore_year_files(years), env.lake, env.warehouse, years, country
    )
    return env.warehouse.table(publish.raw_table_name(country))


BACKFILL_YEARS_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT {sql.RAW_COLUMNS_SQL} FROM data_rows WHERE file_year IN {YEARS} AND station_id ^@ '{COUNTRY}'
"""


def publish_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every country and year and return control totals for the published table.

    Exercises idempotency: a partial run, a resumed run and a full rerun must not duplicate rows.
    """
    env = Sandbox(spark, data_dir)
    years = env.snapshot.years()
    for batch_years in (years[: len(years) // 2], years, years):
        publish.publish_all_countries(env.snapshot, env.warehouse, batch_years)
    published_df = OBSERVATION_NAMES.from_stored(
        env.warehouse.table(publish.ALL_COUNTRIES_TABLE)
    )
    return published_df.groupBy("country_code", "file_year").agg(
        count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        F.sum("obs_value").alias("value_sum"),
    )


PUBLISH_ALL_COUNTRIES_SQL = """
SELECT station_id[1:2] AS country_code, file_year, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count, sum(obs_value) AS value_sum
FROM observations WHERE regexp_matches(station_id, '^[A-Z]{2}') GROUP BY ALL
"""


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    country: str = COUNTRY,
) -> DataFrame:
    """Rebuild the lake and warehouse from the downloaded files and return the yearly reports."""
    env = Sandbox(spark, data_dir)
    files = env.restore_year_files(years)
    catalogue = env.restore_catalogue()
    return rebuild(files, catalogue, env.lake, env.warehouse, years, country).drop(
        "Element"
    )


REBUILD_WAREHOUSE_SQL = f"""
WITH {sql.CSV_ROWS_CTE}, {sql.CATALOGUE_CTE}
SELECT file_year AS fileYear, station_id AS Station_id, year({sql.PARSED_DATE_SQL})::INT AS Year,
       station_name AS City, {sql.METRICS_SQL}
FROM data_rows JOIN catalogue USING (station_id)
WHERE file_year IN {YEARS} AND station_id ^@ '{COUNTRY}' AND element = 'TAVG'
GROUP BY ALL
"""


def reopen_warehouse(
    spark: SparkSession, data_dir: str, later_from: int = YEAR, country: str = COUNTRY
) -> DataFrame:
    """Create, append to and summarize a warehouse in three jobs that share only its directory."""
    env = Sandbox(spark, data_dir)
    raw_table = publish.raw_table_name(country)
    obs_df = env.snapshot.observations(country=country)
    in_second_batch = col("file_year") >= later_from
    env.stock_station_table()
    env.warehouse.append(
        raw_table, publish.as_raw_rows(obs_df.filter(~in_second_batch))
    )

    append_warehouse = env.open_warehouse()
    append_warehouse.append(
        raw_table, publish.as_raw_rows(obs_df.filter(in_second_batch))
    )
    reporting.build_daily_table(append_warehouse, country)

    read_warehouse = env.open_warehouse()

    def summarize_table(
        table_name: str, station_col: str, value_expr: str
    ) -> DataFrame:
        return read_warehouse.table(table_name).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(station_col).alias("station_count"),
            F.sum(expr(value_expr)).alias("value_sum"),
        )

    summary_dfs = [
        summarize_table(ingest.STATION_TABLE, "stationId", "double(NULL)"),
        summarize_table(raw_table, "StationId", "Value"),
        summarize_table(reporting.daily_table_name(country), "Station_id", "Value"),
    ]
    return reduce(DataFrame.union, summary_dfs)


REOPEN_WAREHOUSE_SQL = f"""
SELECT 'stations' AS table_name, count(*) AS row_count,
       count(DISTINCT station_id) AS station_count, NULL::DOUBLE AS value_sum
FROM stations
UNION ALL
SELECT '{COUNTRY}_raw', count(*), count(DISTINCT station_id), sum(obs_value)
FROM observations WHERE station_id ^@ '{COUNTRY}'
UNION ALL
SELECT '{COUNTRY}_temp', count(*), count(DISTINCT Station_id), sum(Value)
FROM ({DAILY_TEMPERATURE_TABLE_SQL})
"""
