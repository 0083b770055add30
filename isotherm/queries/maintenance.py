"""Change feed merges, raw table deduplication and station table upserts."""

from datetime import date, datetime, time, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from isotherm.functions.text import extract_country_code
from isotherm.plans import maintenance
from isotherm.plans.observation_store import ObservationStore
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import Sandbox

LOAD_DATE = date(2024, 1, 1)
MERGE_DATES = (date(2024, 2, 1), date(2024, 2, 15), date(2024, 3, 1))


def merge_observation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply change feed inserts, updates and deletes to the observations table and return it."""
    env = Sandbox(spark, data_dir)
    maintenance.store_observations(env.snapshot.observations(), env.warehouse)
    return maintenance.merge_changes(env.snapshot.changes(), env.warehouse)


MERGE_OBSERVATION_CHANGES_SQL = f"WITH {sql.MERGED_CTE} SELECT * FROM merged"


def restore_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes as three dated versions, roll them back and summarize the retained versions."""
    env = Sandbox(spark, data_dir)
    store = ObservationStore(env.warehouse)
    pending_df = env.snapshot.changes()
    initial_version = store.load(env.snapshot.observations(), LOAD_DATE)
    for merge_date in MERGE_DATES:
        before_cutoff = col("received_at") < datetime.combine(
            merge_date, time(), timezone.utc
        )
        store.merge(pending_df.filter(before_cutoff), merge_date)
        pending_df = pending_df.filter(~before_cutoff)
    store.restore(initial_version, MERGE_DATES[-1])
    store.expire(days=30)
    version_numbers = [version.number for version in store.versions()]
    retained_dfs = [
        store.read(n).withColumn("version_no", lit(n)) for n in version_numbers
    ]
    return (
        reduce(DataFrame.union, retained_dfs)
        .groupBy(
            "version_no", nullif(extract_country_code(), lit("")).alias("country_code")
        )
        .agg(
            count("*").alias("row_count"),
            count("obs_value").alias("value_count"),
            F.sum("obs_value").alias("value_sum"),
        )
    )


def _version_sql(number: int, before: date) -> str:
    changes_sql = (
        f"(FROM observation_changes WHERE epoch(received_at) < epoch(DATE '{before}'))"
    )
    merged_cte = sql.MERGED_CTE.replace("observation_changes", changes_sql)
    return f"(WITH {merged_cte} SELECT {number} AS version_no, station_id, obs_value FROM merged)"


RESTORE_TABLE_VERSION_SQL = f"""
SELECT version_no, nullif(station_id[1:2], '') AS country_code, count(*) AS row_count,
       count(obs_value) AS value_count, sum(obs_value) AS value_sum
FROM ({" UNION ALL ".join(_version_sql(*args) for args in enumerate(MERGE_DATES, start=2))}
      UNION ALL SELECT 5, station_id, obs_value FROM observations)
GROUP BY ALL
"""


def refresh_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly report, then incrementally refresh the station-years in the change feed."""
    env = Sandbox(spark, data_dir)
    obs_df = env.snapshot.observations()
    stations_df = env.snapshot.stations()
    maintenance.store_current_report(obs_df, stations_df, env.warehouse)
    return maintenance.refresh_current_report(
        obs_df, env.snapshot.changes(), stations_df, env.warehouse
    )


REFRESH_YEARLY_REPORT_SQL = f"""
WITH {sql.MERGED_CTE}
SELECT station_id AS Station_id, year({sql.PARSED_DATE_SQL})::INT AS Year, station_name AS City,
       {sql.METRICS_SQL}
FROM merged JOIN stations USING (station_id)
WHERE element = 'TAVG' AND Year IS NOT NULL
GROUP BY ALL
"""


def observation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each reading's revision history from the change feed, including previous values."""
    env = Sandbox(spark, data_dir)
    changes_df = env.snapshot.changes()
    obs_df = env.snapshot.observations()
    return maintenance.record_revisions(changes_df, obs_df, env.warehouse)


OBSERVATION_REVISION_HISTORY_SQL = f"""
WITH {sql.CHANGES_CTE},
stored AS (
    SELECT station_id, date_str, element, max(obs_value) AS old FROM observations GROUP BY ALL
)
SELECT change_id, station_id, date_str, element, change_type, obs_value, received_at,
       (row_number() OVER versions)::INT AS version_no,
       lag(if(change_type = 'delete', NULL, obs_value), 1, old) OVER versions AS previous_value,
       lead(change_id) OVER versions AS replaced_by
FROM applicable LEFT JOIN stored USING (station_id, date_str, element)
WINDOW versions AS (PARTITION BY station_id, date_str, element ORDER BY change_id)
"""


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table after repeated appends, keeping the top-ranked row per key."""
    env = Sandbox(spark, data_dir)
    return maintenance.deduplicate(env.snapshot.observations(), env.warehouse)


DEDUPLICATE_OBSERVATIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY station_id, date_str, element) AS copies
FROM observations WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, date_str, element
    ORDER BY obs_value IS NULL, q_flag IS NOT NULL, file_year DESC, obs_value DESC,
             s_flag NULLS FIRST, obs_time NULLS FIRST, m_flag NULLS FIRST, q_flag NULLS FIRST)
"""


def upsert_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new catalogue into the station table and return the outcome for each station."""
    env = Sandbox(spark, data_dir)
    env.stock_station_table()
    upsert_log_df = maintenance.upsert_stations(
        env.restore_catalogue(), env.lake, env.warehouse
    )
    return upsert_log_df.select(
        "station_id", "lat", "lon", "elevation", "station_name", "outcome"
    )


UPSERT_STATION_CATALOGUE_SQL = f"""
WITH {sql.CATALOGUE_CTE},
fresh AS (
    SELECT station_id, arg_max([station_name, lat, lon, elevation], line_id) AS new FROM catalogue
    WHERE regexp_full_match(station_id, '[A-Z0-9]{{11}}') AND station_name <> '' GROUP BY ALL
),
stored AS (
    SELECT station_id, min([station_name, lat, lon, elevation]) AS old FROM stations GROUP BY ALL
)
SELECT station_id, coalesce(new, old)[2] AS lat, coalesce(new, old)[3] AS lon,
       coalesce(new, old)[4] AS elevation, coalesce(new, old)[1] AS station_name,
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
            WHEN old = new THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored FULL JOIN fresh USING (station_id)
"""
