"""Line parsers for the CSV observation files and the fixed-width station catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    when,
)

from isotherm.functions.numbers import to_double
from isotherm.functions.text import extract_fixed_width_field
from isotherm.schemas import OBSERVATION_COLUMNS, STATION_FIELDS

# Accidentally concatenated lines can exceed the default column limit (20,480) and fail the parser.
CSV_OPTIONS = {"maxColumns": "1000000"}

# Read obs_value as a string too, because the CSV parser's numeric parsing is too lenient.
CSV_SCHEMA = ", ".join(f"{name} string" for name in OBSERVATION_COLUMNS)


def cast_obs_value(df: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Cast ``obs_value`` to double. Non-numeric text becomes null, or raises under ``FAILFAST``."""
    raw_value = col("obs_value")
    value = to_double("obs_value")
    if mode.upper() == "FAILFAST":
        parse_error = raise_error(concat(lit("Not a decimal number: "), raw_value))
        value = coalesce(value, when(raw_value.isNotNull(), parse_error))
    return df.withColumn("obs_value", value)


def parse_lines(
    lines: DataFrame, line_col: str = "raw_line", mode: str = "PERMISSIVE"
) -> DataFrame:
    """Replace the CSV column ``line_col`` with the eight typed fields of a yearly file."""
    parsed = lines.withColumn(
        line_col, from_csv(line_col, CSV_SCHEMA, CSV_OPTIONS | {"mode": mode})
    )
    return cast_obs_value(parsed.select("*", f"{line_col}.*").drop(line_col), mode)


def parse_station_fields(line: Column | str = "raw_line") -> list[Column]:
    """Parse a catalogue line into ten trimmed string fields; a blank field is ``''``, not null."""
    return [
        extract_fixed_width_field(line, start, end).alias(name)
        for name, _, start, end in STATION_FIELDS
    ]
