"""Ingestion of downloaded files into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from isotherm.concurrency import map_concurrently
from isotherm.frames import create_small_dataframe
from isotherm.operators.validation import (
    validate_catalogue_lines,
    validate_reading_lines,
)
from isotherm.schemas import STATION_COLUMNS, STATION_NAMES
from isotherm.sources.catalogue import read_catalogue
from isotherm.sources.exports import write_export
from isotherm.sources.lake import Lake, to_lake_layout
from isotherm.sources.line_archive import list_files, drop_headers
from isotherm.sources.warehouse import Warehouse
from isotherm.sources.year_files import YearFiles, parse_file_year
from isotherm.workspace import materialize, release

STATION_TABLE = "stations"
TYPED_STATION_TABLE = "stations_typed"
STATION_QUARANTINE_TABLE = "station_quarantine"
LINE_QUARANTINE_TABLE = "line_quarantine"
INGEST_COUNTS_TABLE = "ingest_counts"

STATION_ROWS_PER_FILE = 500_000


def ingest_year(files: YearFiles, lake: Lake, year: int) -> None:
    """Overwrite a year in the lake from its file; a missing or corrupt file changes nothing.

    Decompression is the only step that cannot be parallelized, so the file is parsed once into
    scratch space, then counted and partitioned from there. A new year split into part files needs
    no staging: there are no existing rows to lose, and a lightweight scan of the parts both counts
    rows and detects corruption.
    """
    if files.is_in_parts(year) and year not in lake.years():
        return lake.replace_year(year, files.read(year), like=files.skim(year))
    readings = materialize(files.read(year))
    lake.replace_year(year, readings)
    release(readings)


def convert_year(files: YearFiles, year: int, path: str) -> None:
    """Overwrite ``path`` with a year as unpartitioned Parquet, with country as a regular column."""
    write_export(to_lake_layout(files.read(year)), path, "parquet")


def load_stations(
    catalogue: str, lake: Lake, warehouse: Warehouse, replace: bool = False
) -> None:
    """Load the catalogue file: overwrite the lake's copy and append to the station table.

    Appending a second download duplicates most stations, which causes fan-out in downstream
    joins. Pass ``replace``, or use ``maintenance.upsert_stations``, to avoid that.
    """
    lake.replace_stations(read_catalogue(lake.spark, catalogue))
    stations = STATION_NAMES.to_stored(lake.stations())
    if replace:
        warehouse.replace(STATION_TABLE, stations)
    else:
        warehouse.append(STATION_TABLE, stations, STATION_ROWS_PER_FILE)


def ingest_with_quarantine(lines: DataFrame, lake: Lake, warehouse: Warehouse) -> None:
    """Load the valid lines of an archived download and quarantine the rest with a reason.

    Each file overwrites its year in the lake, its quarantined lines and its counts. Files without
    a year in their name share the null year partition.
    """
    files = list_files(lines)
    is_valid = col("reason").isNull()
    # Validation is the expensive step, so run it once; only rejected lines need their raw text.
    validated = materialize(
        validate_reading_lines(drop_headers(lines, files)).withColumn(
            "raw_line", when(~is_valid, col("raw_line"))
        )
    )

    def load_year(year: int | None) -> None:
        file_names = [
            file.file_name for file in files if parse_file_year(file.file_name) == year
        ]
        lake.replace_year(
            year, validated.filter(col("file_name").isin(file_names) & is_valid)
        )

    map_concurrently(
        lake.spark, load_year, {parse_file_year(file.file_name) for file in files}
    )
    line_counts = create_small_dataframe(
        lake.spark,
        [(file.file_name, file.line_count - 1) for file in files],
        "file_name string, checked bigint",
    )
    batch_files = line_counts.select("file_name")
    rejected = validated.filter(~is_valid).select(
        "line_id", "file_name", "reason", "raw_line"
    )
    quarantine = warehouse.replace_matching(
        LINE_QUARANTINE_TABLE, rejected, batch_files
    )
    rejected_count = zeroifnull("count")
    counts = line_counts.join(
        quarantine.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        (col("checked") - rejected_count).alias("accepted"),
        rejected_count.alias("refused"),
    )
    warehouse.replace_matching(INGEST_COUNTS_TABLE, counts, batch_files)


def validate_catalogue(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one typed row per station, quarantine the rest, and return all validation results."""
    validated = materialize(validate_catalogue_lines(lines))
    is_accepted = col("verdict") == "ok"
    warehouse.replace(
        TYPED_STATION_TABLE, validated.filter(is_accepted).select(STATION_COLUMNS)
    )
    warehouse.replace(
        STATION_QUARANTINE_TABLE,
        validated.filter(~is_accepted).select("line_id", "verdict", "raw_line"),
    )
    return validated
