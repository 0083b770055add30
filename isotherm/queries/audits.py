"""Data quality audits of the lake."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import audits
from isotherm.queries import shared_sql as sql
from isotherm.sources.line_archive import read_archived_years
from isotherm.sources.snapshot import Snapshot

_REPORTED = f"""
reported AS (
    SELECT DISTINCT station_id, element, {sql.PARSED_DATE_SQL} AS obs_date FROM observations
    WHERE station_id IS NOT NULL AND element IS NOT NULL AND obs_value <> -9999
      AND obs_date IS NOT NULL
)"""


def audit_observation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that would fail a strict build or fall outside their file year."""
    return audits.audit_dates(Snapshot(spark, data_dir).observations())


AUDIT_OBSERVATION_DATES_SQL = f"""
SELECT file_year, station_id[1:2] AS country_code,
       count(*) FILTER (date_str IS NULL) AS missing_dates,
       count(date_str) FILTER (obs_year IS NULL) AS invalid_dates,
       count(*) FILTER (obs_year < file_year) AS earlier_year,
       count(*) FILTER (obs_year = file_year) AS same_year,
       count(*) FILTER (obs_year > file_year) AS later_year
FROM (SELECT *, year({sql.PARSED_DATE_SQL}) AS obs_year FROM observations) GROUP BY ALL
"""


def audit_station_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that the station join drops or duplicates, and stations with no readings."""
    snapshot = Snapshot(spark, data_dir)
    return audits.join_audit(snapshot.observations(), snapshot.stations())


AUDIT_STATION_JOIN_SQL = """
SELECT station_id, coalesce(sent, 0) AS observation_rows, coalesce(listed, 0) AS catalogue_rows,
       coalesce(sent * listed, 0) AS joined_rows,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN sent IS NULL THEN 'silent'
            WHEN listed > 1 THEN 'multiplied' ELSE 'matched' END AS status
FROM (SELECT station_id, count(*) AS sent FROM observations GROUP BY ALL)
FULL JOIN (SELECT station_id, count(*) AS listed FROM stations GROUP BY ALL) USING (station_id)
"""


def audit_report_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate, flagged and missing values bias each published yearly mean."""
    return audits.report_bias(Snapshot(spark, data_dir).observations())


AUDIT_REPORT_BIAS_SQL = f"""
WITH {sql.DAYS_CTE}
SELECT station_id, obs_year, reported_values, reported_tmp, count(tmp) AS clean_days,
       avg(tmp) AS clean_tmp, reported_tmp - avg(tmp) AS bias_tmp
FROM (SELECT station_id, year({sql.PARSED_DATE_SQL})::INT AS obs_year,
             count(obs_value) AS reported_values, avg(obs_value) / 10 AS reported_tmp
      FROM observations WHERE element = 'TAVG' AND obs_year IS NOT NULL GROUP BY ALL)
LEFT JOIN days USING (station_id, obs_year)
WHERE station_id IS NOT NULL
GROUP BY station_id, obs_year, reported_values, reported_tmp
"""


def reconcile_download_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a new download against the lake, counting differences per station and year."""
    snapshot = Snapshot(spark, data_dir)
    years, download = read_archived_years(snapshot.observation_lines())
    return audits.reconcile(download, snapshot.observations(years))


RECONCILE_DOWNLOAD_WITH_LAKE_SQL = f"""
WITH {sql.CSV_ROWS_CTE},
download AS (
    SELECT file_year, station_id, date_str, element, [max(obs_value)] AS new FROM data_rows
    WHERE file_year IS NOT NULL GROUP BY ALL
),
lake AS (
    SELECT file_year, station_id, date_str, element, [max(obs_value)] AS old FROM observations
    WHERE file_year || '.csv.gz' IN (SELECT file_name FROM observation_lines) GROUP BY ALL
)
SELECT file_year, station_id, count(*) FILTER (old IS NULL) AS only_in_file,
       count(*) FILTER (new IS NULL) AS only_in_lake,
       count(old) FILTER (new IS NOT DISTINCT FROM old) AS same_value,
       count(old) FILTER (new IS NOT NULL AND new IS DISTINCT FROM old) AS other_value
FROM download FULL JOIN lake USING (file_year, station_id, date_str, element)
WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL
GROUP BY ALL
"""


def source_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged and missing values per source."""
    return audits.audit_source_quality(Snapshot(spark, data_dir).observations())


SOURCE_QUALITY_RATES_SQL = """
SELECT file_year, s_flag, element, count(*) AS row_count, count(q_flag) AS flagged_count,
       count(q_flag) / count(*) AS flagged_share,
       count(*) FILTER (obs_value IS NULL OR obs_value = -9999) AS missing_count,
       first(q_flag ORDER BY q_flag IS NULL, uses DESC, q_flag) AS commonest_flag
FROM (SELECT *, count(*) OVER (PARTITION BY file_year, s_flag, element, q_flag) AS uses
      FROM observations)
GROUP BY ALL
"""


def yearly_element_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every known element per station and year in its physical unit."""
    snapshot = Snapshot(spark, data_dir)
    return audits.summarize_elements(snapshot.observations(), snapshot.element_types())


YEARLY_ELEMENT_SUMMARY_SQL = f"""
SELECT station_id, obs_year, element, unit_name, count(*) FILTER (plausible) AS value_count,
       count(*) FILTER (NOT plausible) AS implausible_count,
       avg(scaled) FILTER (plausible) AS mean_value,
       arg_min(scaled, obs_value) FILTER (plausible) AS lowest_value,
       arg_max(scaled, obs_value) FILTER (plausible) AS highest_value
FROM (SELECT *, year({sql.PARSED_DATE_SQL})::INT AS obs_year, obs_value / nullif(divisor, 0) AS scaled,
             obs_value BETWEEN min_value AND max_value AS plausible
      FROM observations JOIN element_types USING (element))
WHERE station_id IS NOT NULL AND obs_year IS NOT NULL AND obs_value IS NOT NULL
GROUP BY ALL
"""


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elements each station measures, with their date range and completeness."""
    return audits.station_inventory(Snapshot(spark, data_dir).observations())


STATION_INVENTORY_SQL = f"""
WITH {_REPORTED}
SELECT station_id, element, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) AS day_count, count(DISTINCT year(obs_date)) AS year_count,
       count(*) / (max(obs_date) - min(obs_date) + 1) AS completeness
FROM reported GROUP BY ALL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps of at least seven days per station and element."""
    return audits.reporting_gaps(Snapshot(spark, data_dir).observations())


REPORTING_GAPS_SQL = f"""
WITH {_REPORTED}
SELECT station_id, element, earlier + 1 AS gap_start, obs_date - 1 AS gap_end,
       (obs_date - earlier - 1)::INT AS missing_days
FROM (SELECT *, lag(obs_date) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS earlier
      FROM reported)
WHERE missing_days >= 7
"""
