"""Readers for the source's fixed-width station catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from isotherm.errors import MissingInputError
from isotherm.filesystem import exists
from isotherm.functions.lines import parse_station_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, including blank ones, from a text file or a folder of part files.

    ``line_id`` sorts by file name, then position in the file. It is a struct, not a line number,
    because numbering lines would take another pass over the file.
    """
    if not exists(spark, path):
        raise MissingInputError(f"No station catalogue at {path}")
    line_id = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), col("value").alias("raw_line")
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Parse each catalogue line into a row, without validation, casting or deduplication."""
    return read_lines(spark, path).select(parse_station_fields())
