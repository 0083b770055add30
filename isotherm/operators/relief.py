"""Monthly ground-level temperature, interpolated between stations and adjusted for elevation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regr_sxx, regr_sxy, when, zeroifnull

from isotherm.functions.geo import cell_edge
from isotherm.functions.numbers import is_finite
from isotherm.operators.grid import MapGrid
from isotherm.operators.kriging import temperature_map
from isotherm.operators.stations import (
    has_valid_coordinates,
    station_elevations,
    station_positions,
)
from isotherm.schemas import UNKNOWN_ELEVATION
from isotherm.workspace import materialize

# Standard-atmosphere lapse rate in degrees per metre, used as a prior. It has the weight of one
# station pair with the elevation difference below, so it only dominates when data is insufficient.
STANDARD_LAPSE_RATE = -0.0065
STANDARD_PAIR_METRES = 500

REGION_DEGREES = 5


def lapse_rate(station_means: DataFrame) -> float:
    """Estimate the change in ``mean_tmp`` per metre of ``elevation`` within a region and month."""
    region = [cell_edge(axis, REGION_DEGREES) for axis in ("lat", "lon")]
    moments = station_means.groupBy("month_start", *region).agg(
        regr_sxy("mean_tmp", "elevation").alias("products"),
        regr_sxx("mean_tmp", "elevation").alias("squares"),
    )
    sum_xy, sum_xx = (
        moments.agg(F.sum("products"), F.sum("squares")).fillna(0.0).first()
    )
    prior_weight = STANDARD_PAIR_METRES**2 / 2
    return (sum_xy + prior_weight * STANDARD_LAPSE_RATE) / (sum_xx + prior_weight)


def ground_temperature(
    means: DataFrame,
    stations: DataFrame,
    terrain: DataFrame,
    grid: MapGrid = MapGrid(1),
) -> DataFrame:
    """Estimate ``ground_tmp`` for each ``terrain`` cell in every month that has a mean.

    Station means are reduced to sea level using the lapse rate, kriged, and adjusted to each cell's
    elevation. Stations of unknown elevation are excluded; cells of unknown elevation get the
    sea-level value, with ``height_known`` false. ``stddev_tmp`` covers only the kriging error.
    """
    sites = station_positions(stations).join(
        station_elevations(stations).dropna(), "station_id"
    )
    station_means = materialize(means.join(sites, "station_id"))
    rate = lapse_rate(station_means)
    elevation = col("elevation")
    sea_level_mean = (col("mean_tmp") - rate * elevation).alias("mean_tmp")
    cells = terrain.filter(has_valid_coordinates(col("lat"), col("lon"))).withColumn(
        "elevation",
        when(is_finite(elevation) & (elevation != UNKNOWN_ELEVATION), elevation),
    )
    kriged = temperature_map(
        station_means.select("station_id", "month_start", sea_level_mean),
        sites,
        grid,
        cells,
    )
    cell_keys = {
        "cell_lat": grid.south_edge(grid.row_of("lat")),
        "cell_lon": grid.west_edge(grid.column_of("lon")),
    }
    return kriged.join(cells.withColumns(cell_keys), list(cell_keys)).select(
        "cell_id",
        "month_start",
        (col("kriged_tmp") + rate * zeroifnull(elevation)).alias("ground_tmp"),
        col("kriged_tmp").alias("sea_level_tmp"),
        "stddev_tmp",
        elevation.isNotNull().alias("height_known"),
        "station_count",
    )
