"""A temporary lake, warehouse and download folder, populated from a snapshot."""

import atexit
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import SparkSession

from isotherm.plans.ingest import STATION_TABLE
from isotherm.schemas import STATION_NAMES
from isotherm.sources.lake import Lake
from isotherm.sources.line_archive import restore_catalogue, restore_year_files
from isotherm.sources.snapshot import Snapshot
from isotherm.sources.warehouse import Warehouse
from isotherm.sources.year_files import YearFiles
from isotherm.workspace import scratch_folder

# Default query parameters.
COUNTRY = "VM"
YEAR = 2022
YEARS = (2020, 2021, 2022, 2023)
LATEST_YEAR = YEARS[-1]


class Sandbox:
    """Empty output locations in the cluster's shared scratch space, kept until Spark exits."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, data_dir)
        self.folder = scratch_folder(spark)
        self.lake = Lake(spark, f"{self.folder}/lake")

    @cached_property
    def warehouse(self) -> Warehouse:
        return self.open_warehouse()

    def open_warehouse(self) -> Warehouse:
        """Open the sandbox warehouse under a new database name to simulate a new process."""
        database = f"sandbox_{uuid.uuid4().hex}"
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._forget, database)
        return Warehouse(self.spark, database, f"{self.folder}/warehouse")

    def restore_year_files(
        self, years: Iterable[int] | None = None, repeat_header: bool = True
    ) -> YearFiles:
        """Restore the snapshot's archived yearly files as gzip CSV."""
        folder = f"{self.folder}/downloads"
        restore_year_files(
            self.snapshot.observation_lines(), folder, years, repeat_header
        )
        return YearFiles(self.spark, folder)

    def restore_catalogue(self) -> str:
        """Restore the snapshot's archived catalogue as fixed-width text and return its path."""
        path = f"{self.folder}/stations.txt"
        restore_catalogue(self.snapshot.station_lines(), path)
        return path

    def stock_station_table(self) -> None:
        """Append the snapshot's stations to the warehouse station table."""
        self.warehouse.append(
            STATION_TABLE, STATION_NAMES.to_stored(self.snapshot.stations())
        )

    def _forget(self, database: str) -> None:
        """Drop the sandbox database from a persistent catalog, unless Spark has been stopped."""
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
