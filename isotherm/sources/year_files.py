"""Read the source's yearly CSV files of observations, named ``YEAR.csv.gz``.

Gzip is not splittable, so one task decompresses each file, though parsing runs in parallel. A year
too large for one task can be delivered as a folder of the same name containing part files, each
with its own header line, as in Spark's CSV output.
"""

import csv
import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
)

from isotherm.errors import MissingInputError
from isotherm.filesystem import (
    digest,
    exists,
    is_folder,
    read_trailing_long,
    list_files,
    list_names,
)
from isotherm.frames import create_small_dataframe
from isotherm.functions.lines import (
    CSV_OPTIONS,
    CSV_SCHEMA,
    parse_lines,
    cast_obs_value,
)
from isotherm.functions.text import is_blank
from isotherm.schemas import OBSERVATION_COLUMNS

YEAR_FILE_PATTERN = r"([0-9]{4})\.csv\.gz"

LINES_PER_BLOCK = 4096


def year_file_name(year: int) -> str:
    return f"{year:04d}.csv.gz"


def parse_file_year(file_name: str) -> int | None:
    """Return the year from a ``YEAR.csv.gz`` file name, or None if the name does not match."""
    match = re.fullmatch(YEAR_FILE_PATTERN, file_name)
    return int(match[1]) if match else None


@dataclass(frozen=True)
class YearFiles:
    """A folder of downloaded yearly files. ``header`` indicates whether they have a header row."""

    spark: SparkSession
    folder: str
    header: bool = True

    def locate(self, year: int) -> str:
        """Return the path of a year's file, raising ``MissingInputError`` if it does not exist."""
        path = f"{self.folder}/{year_file_name(year)}"
        if not exists(self.spark, path):
            raise MissingInputError(f"No file for {year}: {path}")
        return path

    def is_in_parts(self, year: int) -> bool:
        return is_folder(self.spark, self.locate(year))

    def stamps(self, year: int) -> tuple[str, str]:
        """Return a year's content and file metadata fingerprints, without decompressing it.

        The content fingerprint uses the gzip trailer checksum, so it detects changes even if size
        and modification time are the same. It misses changes only in concatenated gzip files.
        """
        parts = list_files(self.spark, self.locate(year))
        trailers = sorted(
            (part.size, read_trailing_long(self.spark, part)) for part in parts
        )
        return digest([self.header, trailers]), digest(parts)

    def read(self, year: int, mode: str = "PERMISSIVE") -> DataFrame:
        """Read a year's observations, applying the schema by position.

        Blank lines are skipped and text is not trimmed. Empty and missing fields become null, as do
        values that are not finite decimals; extra fields are dropped. With ``mode="FAILFAST"``
        a malformed line fails the job instead.
        """
        path = self.locate(year)
        if self.is_in_parts(year):
            reader = self.spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS)
            return cast_obs_value(reader.csv(path, header=self.header, mode=mode), mode)
        lines_df = self._dealt_out(path).filter(~is_blank("value"))
        return parse_lines(lines_df.select("value"), "value", mode)

    def skim(self, year: int) -> DataFrame:
        """Split a year's lines on commas without full CSV parsing, for estimating row counts."""
        unquoted_line = replace("value", lit('"'))
        return self.spark.read.text(self.locate(year)).select(
            [
                substring_index(
                    substring_index(unquoted_line, ",", pos), ",", -1
                ).alias(name)
                for pos, name in enumerate(OBSERVATION_COLUMNS, start=1)
            ]
        )

    def read_untyped(
        self, width: int = len(OBSERVATION_COLUMNS), skip_header: bool = False
    ) -> DataFrame:
        """Read each file's first ``width`` columns as strings (``_c0``, ...), plus ``file_name``.

        The column count is explicit because Spark would infer it from the first line it reads.
        """
        schema_ddl = ", ".join(f"_c{position} string" for position in range(width))
        reader = self.spark.read.schema(schema_ddl).options(
            **CSV_OPTIONS, header=skip_header
        )
        dfs = [
            reader.csv(path).select(lit(name).alias("file_name"), "*")
            for name, path in self._paths().items()
        ]
        if not dfs:
            return create_small_dataframe(
                self.spark, [], f"file_name string, {schema_ddl}"
            )
        return reduce(DataFrame.union, dfs)

    def column_names(self) -> dict[str, list[str]]:
        """Return the column names from the first line of each file."""
        first_lines = {
            name: self.spark.read.text(path).head()
            for name, path in self._paths().items()
        }
        return {
            name: next(csv.reader([line.value]))
            for name, line in first_lines.items()
            if line
        }

    def _dealt_out(self, path: str) -> DataFrame:
        """Read a gzip file's data lines and repartition them in blocks across all cores."""
        line_number = col("number")
        return (
            self.spark.read.text(path)
            .withColumn("number", monotonically_increasing_id())
            .filter(line_number >= int(self.header))
            .repartitionById(
                self.spark.sparkContext.defaultParallelism,
                (line_number / LINES_PER_BLOCK).cast("int"),
            )
        )

    def _paths(self) -> dict[str, str]:
        names = list_names(self.spark, self.folder)
        return {unquote(name): f"{self.folder}/{name}" for name in names}
