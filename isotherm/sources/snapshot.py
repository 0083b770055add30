"""A snapshot of the network's data: seven Parquet tables, ``NAME.parquet``, in one folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from isotherm.filesystem import stamp
from isotherm.functions.text import extract_country_code, in_country
from isotherm.schemas import OBSERVATION_FIELDS, STATION_COLUMNS

_READING = ", ".join(
    f"{name} {dtype.simpleString()}" for name, _, dtype in OBSERVATION_FIELDS
)

TABLE_SCHEMAS = {
    "observations": f"{_READING}, file_year int",
    "observation_lines": "line_id bigint, file_name string, raw_line string",
    "observation_changes": (
        f"change_id bigint, received_at timestamp, change_type string, {_READING}"
    ),
    "stations": ", ".join(f"{name} string" for name in STATION_COLUMNS),
    "station_lines": "line_id bigint, raw_line string",
    "element_types": (
        "element string, meaning string, unit_name string, "
        "divisor int, min_value int, max_value int"
    ),
    "terrain": "cell_id bigint, lat double, lon double, elevation double",
}

MICRO_BATCH_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class Snapshot:
    """Reader for snapshot tables, each stored as a single file or a folder of part files."""

    spark: SparkSession
    folder: str

    def observations(
        self, years: Iterable[int] | None = None, country: str | None = None
    ) -> DataFrame:
        """Read typed, uncleaned observations. Both filters are pushed down to the Parquet scan."""
        df = self._read("observations").filter(in_country(country))
        if years is not None:
            df = df.filter(col("file_year").isin(list(years)))
        return df.withColumn("country_code", extract_country_code())

    def years(self) -> list[int]:
        """Return the sorted file years that have observations."""
        return sorted(
            self._read("observations").agg(collect_set("file_year")).first()[0]
        )

    def stamp(self, year: int | None, country: str | None = None) -> str:
        """Return the fingerprint of the observation files, which all years and countries share."""
        return stamp(self.spark, self._path("observations"))

    def stations_stamp(self) -> str:
        return stamp(self.spark, self._path("stations"))

    def stations(self, country: str | None = None) -> DataFrame:
        """Read the station table as string columns. Station IDs may be duplicated."""
        return self._read("stations").filter(in_country(country))

    def observation_lines(self) -> DataFrame:
        """Read the archived yearly files, one row per line."""
        return self._read("observation_lines")

    def station_lines(self) -> DataFrame:
        """Read the archived station catalogue, one row per line."""
        return self._read("station_lines")

    def changes(self) -> DataFrame:
        """Read the change feed of inserts, updates and deletes, which may contain duplicates."""
        return self._read("observation_changes")

    def element_types(self) -> DataFrame:
        """Read the unit, divisor and plausible range of each known element."""
        return self._read("element_types")

    def terrain(self) -> DataFrame:
        """Read the centre and elevation of each one-degree land grid cell."""
        return self._read("terrain")

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, scaling micro-batch size with cluster parallelism."""
        max_bytes = (
            MICRO_BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_bytes).parquet(path_glob)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
