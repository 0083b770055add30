"""The Parquet lake: ``observations/fileYear=YYYY/countryCode=XX/`` and ``stations/``."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from isotherm.errors import MissingInputError
from isotherm.filesystem import exists, stamp
from isotherm.frames import create_small_dataframe
from isotherm.functions.text import extract_country_code, in_country
from isotherm.schemas import (
    OBSERVATION_COLUMNS,
    OBSERVATION_NAMES,
    OBSERVATION_SCHEMA,
    STATION_NAMES,
)
from isotherm.sources.journal import JsonJournal
from isotherm.sources.layout import repartition_for_write
from isotherm.sources.table_files import NULL_PARTITION, list_partitions

PARTITION_COLUMNS = ["fileYear", "countryCode"]
Partition = tuple[int | None, str | None]

# Use an explicit schema, because inference would read the country code 01 as the number 1.
LAKE_SCHEMA = StructType(
    [
        StructField(OBSERVATION_NAMES.names[f.name], f.dataType)
        for f in OBSERVATION_SCHEMA
    ]
    + [StructField("fileYear", IntegerType()), StructField("countryCode", StringType())]
)


class LakeReader(Protocol):
    """Read interface for reporting jobs, implemented by :class:`Lake` and ``Snapshot``."""

    def observations(
        self, years: Iterable[int] | None = None, country: str | None = None
    ) -> DataFrame:
        """Read observations for the given years and country, with their partition columns."""

    def years(self) -> list[int | None]:
        """List the file years that have been loaded."""

    def stamp(self, year: int | None, country: str | None = None) -> str:
        """Return a fingerprint that detects possible changes to a year, or one country in it."""

    def stations_stamp(self) -> str:
        """Return a fingerprint that detects possible changes to the station catalogue."""

    def stations(self, country: str | None = None) -> DataFrame:
        """Read the station catalogue, optionally filtered by country."""


def to_lake_layout(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the eight source fields, ``extra_columns`` and country code, using stored names."""
    country = extract_country_code().alias("country_code")
    return OBSERVATION_NAMES.to_stored(
        observations.select(*OBSERVATION_COLUMNS, *extra_columns, country)
    )


@dataclass(frozen=True)
class Lake:
    """A lake under ``root``, which may be any Hadoop-compatible URI."""

    spark: SparkSession
    root: str

    @property
    def observations_path(self) -> str:
        return f"{self.root}/observations"

    @property
    def stations_path(self) -> str:
        return f"{self.root}/stations"

    @property
    def compactions(self) -> JsonJournal:
        """The compaction journal. Its latest record is empty unless files are being replaced."""
        return JsonJournal(self.spark, f"{self.root}/_compactions")

    def folder(self, year: int | None, country: str | None = None) -> str:
        """Return the partition path for a year, or for one country in it."""
        path = f"{self.observations_path}/fileYear={NULL_PARTITION if year is None else year}"
        return path if country is None else f"{path}/countryCode={country}"

    def require(self, year: int, country: str) -> None:
        """Raise if the partition is missing; a plain read would silently return no rows."""
        if not exists(self.spark, self.folder(year, country)):
            raise MissingInputError(
                f"The lake at {self.root} has no rows of {country} for {year}"
            )

    def require_batch_fed(self) -> None:
        if self._is_fed_by_stream():
            raise ValueError(
                f"A stream feeds {self.root}; its readers would miss a batch write"
            )

    def observations(
        self, years: Iterable[int] | None = None, country: str | None = None
    ) -> DataFrame:
        """Read observations for the given years and country without listing other years' files."""
        years = None if years is None else set(years)
        if years is None or self._is_fed_by_stream():
            folders = [self.observations_path]
        else:
            folders = [self.folder(year, country) for year in years]
        folders = [folder for folder in folders if exists(self.spark, folder)]
        if folders:
            reader = self.spark.read.schema(LAKE_SCHEMA).option(
                "basePath", self.observations_path
            )
            df = reader.parquet(*folders)
        else:
            df = create_small_dataframe(self.spark, [], LAKE_SCHEMA)
        if years is not None:
            year = col("fileYear")
            df = df.filter(
                year.isin(years - {None}) | (year.isNull() & (None in years))
            )
        if country is not None:
            df = df.filter(col("countryCode") == country)
        return OBSERVATION_NAMES.from_stored(df)

    def years(self) -> list[int | None]:
        partitions = list_partitions(
            self.spark, self.observations_path, [LAKE_SCHEMA["fileYear"]]
        )
        return [year for (year,) in partitions]

    def partitions(self) -> list[Partition]:
        """List the (file year, country code) partitions without opening any files."""
        fields = [LAKE_SCHEMA[name] for name in PARTITION_COLUMNS]
        return list(list_partitions(self.spark, self.observations_path, fields))

    def stamp(self, year: int | None, country: str | None = None) -> str:
        return stamp(self.spark, self.folder(year, country))

    def stations_stamp(self) -> str:
        return stamp(self.spark, self.stations_path)

    def replace_year(
        self, year: int | None, observations: DataFrame, like: DataFrame | None = None
    ) -> None:
        """Overwrite a whole year partition, removing countries absent from the new data.

        Rows are counted before the write. If ``observations`` is expensive to compute, pass a
        similar but cheaper DataFrame as ``like`` to be counted instead.
        """
        df = to_lake_layout(observations)
        like = None if like is None else to_lake_layout(like)
        self._write(df, self.folder(year), ["countryCode"], "overwrite", like)

    def create_from(self, observations: DataFrame) -> None:
        """Populate a new lake in one pass, partitioning by ``file_year`` and country."""
        df = to_lake_layout(observations, "file_year")
        self._write(df, self.observations_path, PARTITION_COLUMNS, "errorifexists")

    def append(self, observations: DataFrame) -> None:
        """Append observations for any years. Each call adds files; see ``compaction.compact``."""
        df = to_lake_layout(observations, "file_year")
        self._write(df, self.observations_path, PARTITION_COLUMNS, "append")

    def stations(self, country: str | None = None) -> DataFrame:
        schema = ", ".join(f"{name} string" for name in STATION_NAMES.names.values())
        df = self.spark.read.schema(schema).parquet(self.stations_path)
        return STATION_NAMES.from_stored(df).filter(in_country(country))

    def replace_stations(self, stations: DataFrame) -> None:
        STATION_NAMES.to_stored(stations).write.mode("overwrite").parquet(
            self.stations_path
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_by: list[str],
        mode: str,
        like: DataFrame | None = None,
    ) -> None:
        self.require_batch_fed()
        if self.compactions.latest():
            raise ValueError(
                f"A compaction of {self.root} is unfinished; run it again first"
            )
        (
            repartition_for_write(df, partition_by, like)
            .write.partitionBy(*partition_by)
            .option("partitionOverwriteMode", "static")
            .mode(mode)
            .parquet(path)
        )

    def _is_fed_by_stream(self) -> bool:
        """Check for a streaming sink's commit log at the root; readers see only files it lists."""
        return exists(self.spark, f"{self.observations_path}/_spark_metadata")
