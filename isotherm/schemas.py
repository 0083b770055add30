"""Observation and station schemas, and their column name mappings for storage.

Operators work with snake-case names (``station_id``, ``obs_value``). The lake and the warehouse
keep the names that dashboards and ad hoc SQL rely on (``StationId``, ``Value``). Sources map
between the two, so nothing else has to.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The eight positional fields of a yearly file: internal name, CSV header name, data type.
OBSERVATION_FIELDS = (
    ("station_id", "StationId", StringType()),
    ("date_str", "DateStr", StringType()),
    ("element", "Element", StringType()),
    ("obs_value", "Value", DoubleType()),
    ("m_flag", "M-Flag", StringType()),
    ("q_flag", "Q-Flag", StringType()),
    ("s_flag", "S-Flag", StringType()),
    ("obs_time", "Obs-Time", StringType()),
)

# Fixed-width station catalogue: internal name, stored name, start and end (1-based, inclusive).
STATION_FIELDS = (
    ("station_id", "stationId", 1, 11),
    ("country_code", "countryCode", 1, 2),
    ("lat", "lat", 13, 20),
    ("lon", "long", 22, 30),
    ("elevation", "elevation", 32, 37),
    ("state_code", "state", 39, 40),
    ("station_name", "name", 42, 71),
    ("gsn", "gsn", 73, 75),
    ("hcn_crn", "hcnCrn", 77, 79),
    ("wmo_id", "wmoId", 81, 85),
)

OBSERVATION_COLUMNS = [name for name, _, _ in OBSERVATION_FIELDS]
OBSERVATION_SCHEMA = StructType(
    [StructField(name, dtype) for name, _, dtype in OBSERVATION_FIELDS]
)
STATION_COLUMNS = [name for name, _, _, _ in STATION_FIELDS]

# Natural key of a reading. It is not enforced: tables contain duplicates and conflicting values.
READING_KEY = ["station_id", "date_str", "element"]

# Sentinel values that the source uses for missing data.
MISSING_VALUE = -9999
UNKNOWN_ELEVATION = -999.9

TEMPERATURE_ELEMENTS = ("TAVG", "TMAX", "TMIN")


def sanitize_column_name(name: str) -> str:
    """Sanitize a column name so it needs no quoting in SQL: ``M-Flag`` becomes ``M_Flag``."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


@dataclass(frozen=True)
class ColumnNameMapping:
    """Maps between internal and stored column names; unmapped columns are unchanged."""

    names: dict[str, str]

    def to_stored(self, df: DataFrame) -> DataFrame:
        return df.toDF(*[self.names.get(name, name) for name in df.columns])

    def from_stored(self, df: DataFrame) -> DataFrame:
        internal_names = {stored: name for name, stored in self.names.items()}
        return df.toDF(*[internal_names.get(name, name) for name in df.columns])


OBSERVATION_NAMES = ColumnNameMapping(
    {name: sanitize_column_name(header) for name, header, _ in OBSERVATION_FIELDS}
    | {"file_year": "fileYear", "country_code": "countryCode"}
)
STATION_NAMES = ColumnNameMapping(
    {name: stored for name, stored, _, _ in STATION_FIELDS}
)
