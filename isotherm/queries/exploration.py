"""Exploratory queries over the downloaded files and the lake."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import exploration
from isotherm.operators.sampling import sample_per_group
from isotherm.queries import shared_sql as sql
from isotherm.queries.sandbox import COUNTRY, YEAR, Sandbox
from isotherm.schemas import READING_KEY
from isotherm.sources.snapshot import Snapshot


def read_untyped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly files without column names or types to inspect the raw field values."""
    return (
        Sandbox(spark, data_dir).restore_year_files(repeat_header=False).read_untyped()
    )


READ_UNTYPED_FILES_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT file_name, {", ".join(f"fields[{i + 1}] AS _c{i}" for i in range(8))} FROM all_rows
"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each yearly file's column names and types to detect schema drift between years."""
    files = Sandbox(spark, data_dir).restore_year_files()
    headers = files.column_names()
    num_cols = max(map(len, headers.values()), default=1)
    return exploration.infer_column_types(
        files.read_untyped(num_cols, skip_header=True), headers
    )


INFER_FILE_SCHEMAS_SQL = f"""
WITH {sql.CSV_ROWS_CTE},
headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM (SELECT file_name, string_split(arg_min(raw_line, line_id), ',') AS fields
          FROM observation_lines GROUP BY ALL)
)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN count(field) = nullif(count(try_cast(field AS DOUBLE)), 0) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) AS row_count, count(line_id) - count(field) AS null_count
FROM (SELECT *, fields[column_no] AS field FROM headers LEFT JOIN data_rows USING (file_name))
GROUP BY ALL
"""


def last_rows_per_file(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the last ``count`` rows of each yearly file to check where the download ends."""
    tail_df = exploration.get_last_rows(
        Snapshot(spark, data_dir).observation_lines(), count
    )
    return tail_df.select("file_name", "line_id", *READING_KEY, "obs_value")


LAST_ROWS_PER_FILE_SQL = f"""
WITH {sql.CSV_ROWS_CTE}
SELECT file_name, line_id, station_id, date_str, element, obs_value FROM data_rows
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id DESC) <= 5
"""


def preview_joined_rows(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    country: str = COUNTRY,
    count: int = 5,
) -> DataFrame:
    """Preview up to ``count`` arbitrary readings for a country and year, with station names."""
    snapshot = Snapshot(spark, data_dir)
    station_names_df = snapshot.stations(country).select("station_id", "station_name")
    joined_df = exploration.enrich_readings(
        snapshot.observations([year], country), station_names_df
    )
    columns = [
        "station_id",
        "date_str",
        "obs_date",
        "element",
        "obs_value",
        "station_name",
    ]
    return joined_df.select(columns).limit(count)


def sample_observations(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample for each file year and country."""
    keys = ["file_year", "country_code"]
    df = Snapshot(spark, data_dir).observations().filter("station_id IS NOT NULL")
    return sample_per_group(
        df.select(*keys, *READING_KEY, "obs_value", "q_flag"), keys, size
    )
