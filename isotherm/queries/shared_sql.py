"""DuckDB SQL fragments shared by the reference queries."""

from isotherm.schemas import STATION_FIELDS

PARSED_DATE_SQL = """CASE WHEN regexp_full_match(date_str, '[0-9]{8}') AND date_str >= '0001'
         THEN try_strptime(date_str, '%Y%m%d')::DATE END"""

RAW_COLUMNS_SQL = """station_id AS StationId, date_str AS DateStr, element AS Element,
       obs_value AS Value, m_flag AS M_Flag, q_flag AS Q_Flag, s_flag AS S_Flag,
       obs_time AS Obs_Time"""

METRICS_SQL = """avg(obs_value) / 10 AS Average_tmp, max(obs_value) / 10 AS Max_tmp,
       min(obs_value) / 10 AS Min_tmp"""

PARTITION_SUMMARY_SQL = """file_year, nullif(station_id[1:2], '') AS country_code, count(*) AS row_count,
       count(obs_value) AS value_count, sum(obs_value) AS value_sum"""

STATION_NAMES_SQL = "(SELECT DISTINCT station_id, station_name FROM stations)"

CSV_ROWS_CTE = r"""
all_rows AS (
    SELECT line_id, file_name, is_first, fields,
           try_cast(regexp_extract(file_name, '^([0-9]{4})\.csv\.gz$', 1) AS INT) AS file_year,
           fields[1] AS station_id, fields[2] AS date_str, fields[3] AS element,
           CASE WHEN NOT regexp_matches(fields[4], '[^-+.0-9eE\s]')
                 AND isfinite(try_cast(fields[4] AS DOUBLE))
                THEN try_cast(fields[4] AS DOUBLE) END AS obs_value,
           fields[5] AS m_flag, fields[6] AS q_flag, fields[7] AS s_flag, fields[8] AS obs_time
    FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_first,
                 [nullif(field, '') FOR field IN string_split(raw_line, ',')] AS fields
          FROM observation_lines)
    WHERE trim(raw_line, ' ') <> ''
),
data_rows AS (SELECT * FROM all_rows WHERE NOT is_first)"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_CATALOGUE_FIELDS_SQL = ",\n           ".join(
    f"regexp_replace(raw_line[{start}:{end}], '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS {name}"
    for name, _, start, end in STATION_FIELDS
)
CATALOGUE_CTE = f"""
catalogue AS (
    SELECT line_id, regexp_full_match(raw_line, '{_WHITESPACE_PATTERN}*') AS is_blank,
           {_CATALOGUE_FIELDS_SQL}
    FROM station_lines
)"""

CHANGES_CTE = """
applicable AS (
    SELECT DISTINCT * FROM observation_changes
    WHERE station_id IS NOT NULL AND date_str IS NOT NULL AND element IS NOT NULL
      AND change_type IN ('insert', 'update', 'delete')
),
last_changes AS (
    SELECT * FROM applicable
    QUALIFY change_id = max(change_id) OVER (PARTITION BY station_id, date_str, element)
)"""

MERGED_CTE = f"""{CHANGES_CTE},
merged AS (
    SELECT * EXCLUDE (file_year)
    FROM observations ANTI JOIN last_changes USING (station_id, date_str, element)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, received_at, change_type)
    FROM last_changes WHERE change_type <> 'delete'
)"""


def build_days_cte(*elements: str, keep_flagged: bool = False) -> str:
    """Build the ``days`` CTE: the maximum in-range value per station, day and element."""
    return f"""
days AS (
    SELECT *, tenths / 10 AS tmp, station_id[1:2] AS country_code,
           date_trunc('month', obs_date)::DATE AS month_start,
           year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month
    FROM (SELECT station_id, element, {PARSED_DATE_SQL} AS obs_date, max(obs_value) AS tenths
          FROM observations
          WHERE element IN {list(elements)} AND station_id IS NOT NULL
            AND ({keep_flagged} OR q_flag IS NULL)
            AND if(element = 'PRCP', obs_value BETWEEN 0 AND 20000, abs(obs_value) <= 1000)
          GROUP BY ALL)
    WHERE obs_date IS NOT NULL
)"""


DAYS_CTE = build_days_cte("TAVG")

WIDE_CTE = """
wide AS (
    SELECT station_id, obs_date, obs_year,
           max(tmp) FILTER (element = 'TAVG') AS tavg, max(tmp) FILTER (element = 'TMAX') AS tmax,
           max(tmp) FILTER (element = 'TMIN') AS tmin, max(tmp) FILTER (element = 'PRCP') AS prcp
    FROM days GROUP BY ALL
)"""

MONTHS_CTE = f"""{DAYS_CTE},
months AS (
    SELECT station_id, country_code, month_start, obs_year, obs_month, avg(tmp) AS mean_tmp
    FROM days GROUP BY ALL HAVING count(*) >= 20
)"""

ANOMALIES_CTE = f"""{MONTHS_CTE},
anomalies AS (
    SELECT station_id, month_start, mean_tmp - avg(mean_tmp) OVER same_month AS anomaly
    FROM months WINDOW same_month AS (PARTITION BY station_id, obs_month)
    QUALIFY count(*) OVER same_month >= 3
)"""

POSITIONS_CTE = """
positions AS (
    SELECT * FROM (SELECT station_id, try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
                   FROM stations)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1
)"""


def build_nearby_pairs_cte(positions_table: str, radius_km: float) -> str:
    """Build the ``pairs`` CTE: station pairs within ``radius_km``, ranked nearest first.

    It is materialized because DuckDB can fail when a recursive query re-evaluates the range join.
    """
    return f"""
pairs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY station_id
                                 ORDER BY round(distance_km, 9), neighbour_id)::INT AS place
    FROM (SELECT a.station_id, b.station_id AS neighbour_id,
                 2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ^ 2
                     + cos(radians(a.lat)) * cos(radians(b.lat))
                     * sin(radians(a.lon - b.lon) / 2) ^ 2))) AS distance_km
          FROM {positions_table} a JOIN {positions_table} b
            ON b.lat BETWEEN a.lat - {radius_km / 100} AND a.lat + {radius_km / 100}
          WHERE a.station_id <> b.station_id)
    WHERE distance_km <= {radius_km}
)"""
