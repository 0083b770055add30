"""Line-level validation of downloaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, nullif, size, split, when

from isotherm.functions.dates import parse_date
from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.functions.lines import parse_station_fields
from isotherm.functions.numbers import COORDINATE_TYPE, to_decimal
from isotherm.functions.text import STATION_ID_PATTERN, is_blank, matches_fully, strip
from isotherm.operators.stations import has_valid_coordinates
from isotherm.schemas import OBSERVATION_COLUMNS, UNKNOWN_ELEVATION

ELEMENT_PATTERN = "[A-Z0-9]{4}"
VALUE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
TIME_PATTERN = "(?:[0-9]{4})?"


def validate_reading_lines(lines: DataFrame) -> DataFrame:
    """Add each data line's eight typed fields and ``reason``, its first error (null if valid).

    Lines are split on every comma, with no trimming or quote handling.
    """
    reason = (
        when(is_blank("raw_line"), "blank")
        .when(size("fields") != len(OBSERVATION_COLUMNS), "field_count")
        .when(~matches_fully(col("station_id"), STATION_ID_PATTERN), "station")
        .when(parse_date().isNull(), "date")
        .when(~matches_fully(col("element"), ELEMENT_PATTERN), "element")
        .when(~matches_fully(col("obs_value"), VALUE_PATTERN), "value")
        .when(~matches_fully(col("obs_time"), TIME_PATTERN), "time")
    )
    return (
        lines.withColumn("fields", split("raw_line", ","))
        .withColumns(
            {name: get("fields", i) for i, name in enumerate(OBSERVATION_COLUMNS)}
        )
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumns({name: nullif(name, lit("")) for name in OBSERVATION_COLUMNS})
        .withColumn("obs_value", col("obs_value").try_cast("double"))
        .drop("fields")
    )


def validate_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Add each catalogue line's ten fields and its validation status, ``verdict``.

    The status is ``blank``, ``bad_id``, ``bad_position``, ``superseded`` (by a later valid line for
    the same station) or ``ok``. Position and elevation are decimals, and null unless ``ok``.
    """
    error = (
        when(strip("raw_line") == "", "blank")
        .when(~matches_fully(col("station_id"), STATION_ID_PATTERN), "bad_id")
        .when(
            ~has_valid_coordinates(to_decimal("lat"), to_decimal("lon")), "bad_position"
        )
    )
    parsed = lines.select("*", *parse_station_fields()).withColumn("fault", error)
    # Join back on line_id rather than station_id to avoid skew from ids with very many lines.
    latest_valid = (
        parsed.filter("fault IS NULL")
        .groupBy("station_id")
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", lit("ok").alias("won"))
    )
    is_latest = col("won").isNotNull()
    unknown_elevation = lit(UNKNOWN_ELEVATION).cast(COORDINATE_TYPE)
    output_columns = {
        "verdict": coalesce("fault", "won", lit("superseded")),
        "lat": when(is_latest, to_decimal("lat")),
        "lon": when(is_latest, to_decimal("lon")),
        "elevation": when(
            is_latest, nullif(to_decimal("elevation"), unknown_elevation)
        ),
    }
    return (
        parsed.join(latest_valid, "line_id", "left")
        .withColumns(output_columns)
        .drop("fault", "won")
    )
