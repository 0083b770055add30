"""Exploration and profiling of downloaded files and country readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from isotherm.frames import create_small_dataframe
from isotherm.functions.dates import parse_date
from isotherm.functions.lines import parse_lines
from isotherm.functions.text import is_blank, matches_fully
from isotherm.operators.ranking import top_per_group
from isotherm.operators.reports import join_stations

INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Ordered narrowest to widest: each type can represent the values of the preceding types.
TYPES_BY_WIDTH = ["integer", "double", "string"]


def enrich_readings(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add all station columns and ``obs_date`` (null for invalid dates) to the readings."""
    return join_stations(observations, stations).withColumn("obs_date", parse_date())


def get_last_rows(lines: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the last ``num_rows`` data lines of each archived file, parsed into typed columns."""
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    non_blank_lines = lines.filter(~is_blank("raw_line"))
    # Dropping the header after the limit is safe: it ranks last, so it never displaces a data line.
    last_lines = top_per_group(
        non_blank_lines, ["file_name"], [desc("line_id")], num_rows
    )
    data_lines = last_lines.join(headers, ["file_name", "line_id"], "left_anti")
    return parse_lines(data_lines.select("file_name", "line_id", "raw_line"))


def infer_column_types(
    df: DataFrame, headers_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Infer the narrowest type for each column of each file, with row and null counts.

    ``df`` holds data lines as ``file_name`` followed by string columns; ``headers_by_file`` maps
    each file to its column names. Spark's schema inference would run one job per file, try to infer
    dates, and miss repeated header lines. This uses a single aggregation over all files.
    """
    columns = df.columns[1:]
    profiles = df.groupBy("file_name").agg(
        count("*").alias("rows"),
        array(*[count(column) for column in columns]).alias("filled"),
        array(*[F.max(_type_index(col(column))) for column in columns]).alias("widest"),
    )
    headers = create_small_dataframe(
        df.sparkSession,
        list(headers_by_file.items()),
        "file_name string, names array<string>",
    ).select("file_name", posexplode("names").alias("position", "column_name"))
    inferred_type = get(lit(TYPES_BY_WIDTH), get("widest", "position"))
    return headers.join(profiles, "file_name", "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce(inferred_type, lit("string")).alias("inferred_type"),
        zeroifnull("rows").alias("row_count"),
        zeroifnull(col("rows") - get("filled", "position")).alias("null_count"),
    )


def _type_index(field: Column) -> Column:
    return (
        when(matches_fully(field, INTEGER_PATTERN), 0)
        .when(matches_fully(field, NUMBER_PATTERN), 1)
        .when(field.isNotNull(), 2)
    )
