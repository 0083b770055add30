"""Archive downloaded files as tables of lines, and restore files from those tables.

An archive has one row per line: ``line_id`` gives the order and ``raw_line`` the text. The archive
of the yearly files also has ``file_name``. Files are restored as folders of part files so that
they can be written and read in parallel.
"""

import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    substring,
    when,
)

from isotherm.concurrency import map_concurrently
from isotherm.functions.lines import parse_lines
from isotherm.functions.text import is_blank
from isotherm.sources.year_files import year_file_name, parse_file_year
from isotherm.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def archive_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gzip files in ``folder`` into a line archive.

    Each gzip file is read sequentially by one task, so IDs increase in line order. The IDs are not
    stable across recomputation, so the archive is materialized before it is returned.
    """
    lines_df = spark.read.text(folder, pathGlobFilter="*.gz").select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("raw_line"),
    )
    return materialize(lines_df)


def list_files(lines_df: DataFrame) -> list[Row]:
    """Return one row per archived file with ``file_name``, ``line_count`` and ``first_id``."""
    files_df = lines_df.groupBy("file_name").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_id")
    )
    return files_df.collect()


def drop_headers(lines_df: DataFrame, files: Iterable[Row]) -> DataFrame:
    """Drop the first line of each file in ``files``, as returned by :func:`list_files`."""
    return lines_df.filter(~col("line_id").isin([file.first_id for file in files]))


def read_archived_years(lines_df: DataFrame) -> tuple[list[int], DataFrame]:
    """Return the archived years and their typed observations, including ``file_year``."""
    files = [
        file
        for file in list_files(lines_df)
        if parse_file_year(file.file_name) is not None
    ]
    data_lines_df = (
        drop_headers(lines_df, files)
        .filter(
            col("file_name").isin([file.file_name for file in files])
            & ~is_blank("raw_line")
        )
        .select(
            "raw_line", substring("file_name", 1, 4).try_cast("int").alias("file_year")
        )
    )
    return [parse_file_year(file.file_name) for file in files], parse_lines(
        data_lines_df
    )


def restore_year_files(
    lines_df: DataFrame,
    folder: str,
    years: Iterable[int] | None = None,
    repeat_header: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Write archived files to ``folder`` as gzip part files, optionally filtered by ``years``.

    With ``repeat_header``, every part starts with the file's header, as CSV readers expect when
    reading a folder. Otherwise each line is written exactly once. ``mode`` is the Spark save mode.
    """
    if years is not None:
        lines_df = lines_df.filter(
            col("file_name").isin([year_file_name(year) for year in years])
        )
    header_ids = [file.first_id for file in list_files(lines_df)]

    def restore_file(header_row: Row) -> None:
        line_col = _prepend_header(header_row) if repeat_header else col("raw_line")
        (
            lines_df.filter(col("file_name") == header_row.file_name)
            .select(line_col)
            .write.mode(mode)
            .option("maxRecordsPerFile", 0)
            .text(
                f"{folder}/{_escape_folder_name(header_row.file_name)}",
                compression="gzip",
            )
        )

    map_concurrently(
        lines_df.sparkSession,
        restore_file,
        lines_df.filter(col("line_id").isin(header_ids)).collect(),
    )


def restore_catalogue(lines_df: DataFrame, path: str) -> None:
    """Write an archived catalogue to ``path`` as part files whose names sort in line order."""
    lines_df.orderBy("line_id").select("raw_line").write.text(path)


def _prepend_header(header_row: Row) -> Column:
    # The CSV reader would skip a blank first line and treat the next one as the header.
    header = header_row.raw_line if header_row.raw_line.strip() else '""'
    data_line = when(col("line_id") != header_row.line_id, col("raw_line"))
    is_partition_start = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) == 0
    return concat_ws("\n", when(is_partition_start, header), data_line)


def _escape_folder_name(file_name: str) -> str:
    """Percent-encode an untrusted file name to prevent path traversal and hidden paths."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(file_name, safe="")
    )
