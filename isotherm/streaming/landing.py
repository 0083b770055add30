"""Incrementally ingest yearly files and their part files from a landing folder into a lake."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract, substring
from pyspark.sql.streaming import StreamingQuery

from isotherm.filesystem import make_folder
from isotherm.functions.lines import CSV_OPTIONS, CSV_SCHEMA, cast_obs_value
from isotherm.schemas import OBSERVATION_FIELDS
from isotherm.sources.lake import PARTITION_COLUMNS, Lake, to_lake_layout
from isotherm.sources.year_files import YEAR_FILE_PATTERN
from isotherm.streaming.runner import with_trigger

YEAR_FILE_GLOB = "[0-9][0-9][0-9][0-9].csv.gz"
_, HEADER_START, _ = OBSERVATION_FIELDS[0]


def start_loading(
    landing_folder: str,
    lake: Lake,
    interval: str | None = None,
    files_per_batch: int = 1000,
    num_salts: int = 32,
) -> StreamingQuery:
    """Append each new ``YEAR.csv.gz`` file, or part file in a folder of that name, to the lake.

    Header lines are optional in every file, so they are detected by their first field.
    Spark's file sink logs committed files, giving exactly-once output across restarts. Readers see
    only the files in that log, so use a dedicated lake for this stream.

    Each country-year partition is salted across up to ``num_salts`` tasks. A station-month is
    co-located only per input file, so that duplicates of one observation are distributed too.
    """
    make_folder(lake.spark, landing_folder)
    year = regexp_extract("_metadata.file_path", f"/{YEAR_FILE_PATTERN}(?:/[^/]+)?$", 1)
    salt_hash = F.hash("_metadata.file_path", "station_id", substring("date_str", 1, 6))
    raw_df = (
        lake.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # Ingest files of any age; by default Spark skips those over a week older than the newest.
        .option("maxFileAge", "36500d")
        .csv(f"{landing_folder}/{YEAR_FILE_GLOB}", schema=CSV_SCHEMA, **CSV_OPTIONS)
        .withColumns(
            {"file_year": year.try_cast("int"), "salt": pmod(salt_hash, lit(num_salts))}
        )
        .filter(~col("station_id").eqNullSafe(HEADER_START))
    )
    writer = (
        to_lake_layout(cast_obs_value(raw_df), "file_year", "salt")
        .hint("rebalance", *PARTITION_COLUMNS, "salt")
        .drop("salt")
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", f"{lake.root}/checkpoint")
    )
    return with_trigger(writer, interval).start(lake.observations_path)
