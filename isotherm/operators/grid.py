"""Spatial grids (lat/lon cells and 3D cubes) for expressing proximity joins as equi-joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, least, lit, sequence, struct

from isotherm.functions.geo import AXES


@dataclass(frozen=True)
class MapGrid:
    """A regular lat/lon grid, with rows indexed from latitude -90 and columns from longitude -180."""

    degrees: float = 5

    def __post_init__(self):
        if self.degrees <= 0 or not math.isclose(self.rows * self.degrees, 180):
            raise ValueError(
                f"The cell size must divide 180 degrees, unlike {self.degrees}"
            )

    @property
    def rows(self) -> int:
        return round(180 / self.degrees)

    @property
    def columns(self) -> int:
        return 2 * self.rows

    def row_of(self, lat: str) -> Column:
        return least(floor((col(lat) + 90) / self.degrees), lit(self.rows - 1))

    def column_of(self, lon: str) -> Column:
        return least(floor((col(lon) + 180) / self.degrees), lit(self.columns - 1))

    def south_edge(self, row: Column) -> Column:
        return row * float(self.degrees) - 90

    def west_edge(self, column: Column) -> Column:
        return column * float(self.degrees) - 180


def explode_cubes(
    df: DataFrame, low: Sequence[Column], high: Sequence[Column]
) -> DataFrame:
    """Explode each row into one row per ``cube`` from ``low`` to ``high`` inclusive on each axis."""
    for axis, start, stop in zip(AXES, low, high):
        df = df.withColumn(f"_{axis}", explode(sequence(start, stop)))
    cube = struct(*[col(f"_{axis}").alias(axis) for axis in AXES])
    return df.withColumn("cube", cube).drop(*[f"_{axis}" for axis in AXES])
