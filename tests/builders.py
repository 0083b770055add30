"""Builders for small test inputs. All stations and readings built with them are synthetic."""

import gzip
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.frames import create_small_dataframe
from isotherm.sources.snapshot import TABLE_SCHEMAS

HEADER = "StationId,DateStr,Element,Value,M-Flag,Q-Flag,S-Flag,Obs-Time"
FEED_START = datetime(2024, 1, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def format_date(day: date | str | None) -> str | None:
    return day.isoformat().replace("-", "") if isinstance(day, date) else day


def make_date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def make_observation(
    station,
    day,
    value,
    element="TAVG",
    q_flag=None,
    s_flag=None,
    obs_time=None,
    file_year=None,
) -> tuple:
    """Build an ``observations`` row.

    ``file_year`` defaults to the year of ``day`` if it is a date, and to 2022 otherwise.
    """
    file_year = file_year or (day.year if isinstance(day, date) else 2022)
    value = None if value is None else float(value)
    return (
        station,
        format_date(day),
        element,
        value,
        None,
        q_flag,
        s_flag,
        obs_time,
        file_year,
    )


def make_change(
    change_id, change_type, station, day, value=None, element="TAVG", minute=0.0
) -> tuple:
    """Build an ``observation_changes`` row that arrives ``minute`` minutes after ``FEED_START``."""
    arrival_time = FEED_START + timedelta(minutes=minute)
    return (
        change_id,
        arrival_time,
        change_type,
        *make_observation(station, day, value, element)[:-1],
    )


def listing(station, name="", lat="21.0000", lon="105.8000", elevation="6.0") -> tuple:
    """Build a ``stations`` row."""
    return (
        station,
        station[:2],
        str(lat),
        str(lon),
        str(elevation),
        "",
        name,
        "",
        "",
        "",
    )


def make_station_line(
    station, name="", lat="21.0000", lon="105.8000", elevation="6.0"
) -> str:
    return f"{station:<11} {lat:>8} {lon:>9} {elevation:>6}    {name:<30} GSN     00001"


def make_table_df(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given snapshot table."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[table])


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_snapshot(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a snapshot to ``folder``. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, compressed if its name ends in ``.gz``."""
    data = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    files = Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


class Stop(Exception):
    """Raised to simulate a crash in the middle of a job."""
