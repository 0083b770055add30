"""Gap-free monthly temperature maps using regression kriging.

A trend on latitude and season explains most of a monthly mean. The residuals are averaged per grid
cell, which is the last step whose cost scales with the input. Cell means are weighted by station
count and interpolated using a covariance model fitted to the empirical variogram. Far from any
station, the estimate reverts to the trend and its uncertainty is highest.
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    cos,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    month,
    pmod,
    radians,
    sin,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    zeroifnull,
)

from isotherm.functions.geo import AXES, EARTH_RADIUS_KM, chord_distance, to_point
from isotherm.operators.grid import MapGrid
from isotherm.operators.map_tiles import TILE_SIDE, Tiling, krige
from isotherm.operators.regression import fit_plane
from isotherm.partitioning import estimate_task_count
from isotherm.workspace import materialize

# Variogram lags in grid steps, limited to LAG_REACH_DEGREES.
LAG_STEPS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
LAG_REACH_DEGREES = 40

CANDIDATE_RANGES_KM = np.geomspace(100, 5000, 40)
DEFAULT_RANGE_KM = 1000.0
MIN_VARIANCE = 0.01

# Regularizes the trend fit when all stations are at nearly the same latitude.
TREND_RIDGE = 1e-4

CELL_KEY = ["month_start", "row", "column"]
KRIGED_COLUMNS = [*CELL_KEY, "residual", "variance"]


@dataclass(frozen=True)
class Trend:
    """Linear model of temperature based on latitude and season."""

    intercept: float
    warmth: float
    seasonality: float

    def at(self, lat: Column) -> Column:
        latitude_term, seasonal_term = _trend_terms(lat)
        return (
            self.intercept
            + self.warmth * latitude_term
            + self.seasonality * seasonal_term
        )


@dataclass(frozen=True)
class Variogram:
    """Exponential variogram of the residuals, with variances in degrees squared.

    The covariance between cells is ``sill * exp(-distance / range_km)``. ``nugget`` is the
    uncorrelated variance of a cell, and ``station_noise`` is the variance of a single station due
    to its elevation and surroundings.
    """

    station_noise: float
    nugget: float
    sill: float
    range_km: float


def temperature_map(
    means: DataFrame,
    positions: DataFrame,
    grid: MapGrid = MapGrid(),
    locations: DataFrame | None = None,
    num_neighbours: int = 12,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Estimate the temperature of each grid cell for every month in ``means``.

    If ``locations`` is given, only the cells containing its ``lat`` and ``lon`` are returned.
    ``cell_lat`` and ``cell_lon`` are the cell's south-west corner. ``kriged_tmp`` is the estimate
    at its centre from the ``num_neighbours`` nearest occupied cells, and ``stddev_tmp`` is its
    standard error. ``station_stddev_tmp`` also includes the noise of a single station. The map is
    computed in tiles of ``tile_side`` cells per side; the tile size does not affect the result.
    """
    located_means = materialize(means.join(positions, "station_id").drop("station_id"))
    trend = fit_trend(located_means)
    cells = materialize(cell_residuals(located_means, trend, grid))
    variogram = fit_variogram(cells, grid)
    south = grid.south_edge(col("row"))
    targets = _build_target_cells(cells, grid, locations)
    tiling = Tiling(grid.degrees, tile_side)
    return _interpolate(cells, targets, tiling, variogram, num_neighbours).select(
        "month_start",
        south.alias("cell_lat"),
        grid.west_edge(col("column")).alias("cell_lon"),
        (trend.at(south + grid.degrees / 2) + col("residual")).alias("kriged_tmp"),
        sqrt("variance").alias("stddev_tmp"),
        sqrt(col("variance") + variogram.station_noise).alias("station_stddev_tmp"),
        "station_count",
    )


def _trend_terms(lat: Column) -> tuple[Column, Column]:
    northern_summer = cos((month("month_start") - 7) * (2 * math.pi / 12))
    return cos(radians(lat)), sin(radians(lat)) * northern_summer


def fit_trend(means: DataFrame) -> Trend:
    fit = fit_plane(
        means, [], col("mean_tmp"), *_trend_terms(col("lat")), ridge=TREND_RIDGE
    )
    coefficients = fit.fillna(0.0).first()
    return Trend(
        coefficients.intercept, coefficients.first_slope, coefficients.second_slope
    )


def cell_residuals(means: DataFrame, trend: Trend, grid: MapGrid) -> DataFrame:
    """Compute station centroid, mean ``residual`` and variance (``scatter``) per month and cell."""
    row = grid.row_of("lat")
    column = grid.column_of("lon")
    return (
        means.withColumn("residual", col("mean_tmp") - trend.at(col("lat")))
        .groupBy("month_start", row.alias("row"), column.alias("column"))
        .agg(
            F.count("*").alias("station_count"),
            to_point(avg("lat"), avg("lon")).alias("point"),
            avg("residual").alias("residual"),
            var_samp("residual").alias("scatter"),
        )
    )


def fit_variogram(cells: DataFrame, grid: MapGrid) -> Variogram:
    """Estimate station noise within cells, then fit an exponential covariance between cells."""
    count = col("station_count")
    noise = zeroifnull(
        try_divide(F.sum(col("scatter") * (count - 1)), F.sum(count - 1))
    )
    cell_variance = zeroifnull(avg(F.pow("residual", 2)) - noise * avg(1 / count))
    noise, variance = cells.agg(
        noise, greatest(cell_variance, lit(2 * MIN_VARIANCE))
    ).first()
    bands = semivariances(cells, grid, noise).toPandas()
    if bands.empty:
        return Variogram(noise, variance / 2, variance / 2, DEFAULT_RANGE_KM)

    covariance = variance - bands.semivariance.to_numpy()
    # Upweight short distances, which have few pairs but matter most for interpolation.
    weights = (bands.pairs / (bands.distance_km + DEFAULT_RANGE_KM) ** 2).to_numpy()
    decay = np.exp(-bands.distance_km.to_numpy() / CANDIDATE_RANGES_KM[:, None])
    sills = ((decay * covariance) @ weights / (decay**2 @ weights)).clip(
        0, variance - MIN_VARIANCE
    )
    best = np.argmin((sills[:, None] * decay - covariance) ** 2 @ weights)
    sill = float(sills[best])
    return Variogram(noise, variance - sill, sill, float(CANDIDATE_RANGES_KM[best]))


def semivariances(cells: DataFrame, grid: MapGrid, station_noise: float) -> DataFrame:
    """Compute the noise-corrected semivariance of same-month cell pairs per distance band.

    Cells are paired only at a fixed set of offsets, so the pair count is linear in the cell count.
    Row offsets are applied to one side of the join and column offsets to the other, so a cell is
    replicated once per step rather than once per offset.
    """
    steps = [
        step
        for step in LAG_STEPS
        if step == 1 or step * grid.degrees <= LAG_REACH_DEGREES
    ]
    north, east = col("north"), col("east")
    cells = cells.withColumn("noise", station_noise / col("station_count"))
    col_shifted = cells.withColumn(
        "east", explode(lit([*(-step for step in steps), 0, *steps]))
    )
    col_shifted = col_shifted.withColumn(
        "column", pmod(col("column") - east, lit(grid.columns))
    )
    row_shifted = cells.withColumn("north", explode(lit([0, *steps]))).select(
        "month_start",
        (col("row") + north).alias("row"),
        "column",
        "north",
        col("point").alias("other_point"),
        col("residual").alias("other_residual"),
        col("noise").alias("other_noise"),
    )
    corrected_sq_diff = expr("pow(residual - other_residual, 2) - noise - other_noise")
    distance = chord_distance(col("point"), col("other_point"))
    num_partitions = estimate_task_count(
        cells.sparkSession, cells.count() * (3 * len(steps) + 2)
    )
    row_shifted, col_shifted = (
        df.repartition(num_partitions, *CELL_KEY) for df in (row_shifted, col_shifted)
    )
    return (
        # Force a sort-merge join: size estimates ignore the explode and would trigger a broadcast.
        row_shifted.join(col_shifted.hint("merge"), CELL_KEY)
        .where((north > 0) | (east > 0))
        .groupBy(floor(2 * log2(distance + 1)).alias("band"))
        .agg(
            F.count("*").alias("pairs"),
            avg(distance).alias("distance_km"),
            avg(corrected_sq_diff / 2).alias("semivariance"),
        )
    )


def _build_target_cells(
    cells: DataFrame, grid: MapGrid, locations: DataFrame | None
) -> DataFrame:
    if locations is not None:
        return locations.select(grid.row_of("lat"), grid.column_of("lon")).toDF(
            "row", "column"
        )
    cell_ids = cells.sparkSession.range(grid.rows * grid.columns)
    return cell_ids.selectExpr(
        f"id div {grid.columns} AS row", f"id % {grid.columns} AS column"
    )


def _tile_id(tiling: Tiling) -> Column:
    return expr(f"row div {tiling.side} * {tiling.across} + column div {tiling.side}")


def find_source_tiles(
    cells: DataFrame, tiling: Tiling, num_neighbours: int
) -> DataFrame:
    """Map each ``tile`` to the ``source`` tiles it needs per month, using only cell counts."""
    counts = cells.groupBy("month_start", _tile_id(tiling).alias("source")).count()
    return counts.groupBy("month_start").applyInArrow(
        lambda cell_counts: tiling.suppliers(cell_counts, num_neighbours),
        "month_start date, tile long, source long",
    )


def _interpolate(
    cells: DataFrame,
    targets: DataFrame,
    tiling: Tiling,
    variogram: Variogram,
    num_neighbours: int,
) -> DataFrame:
    """Interpolate targets from nearby cells by simple kriging, one UDF call per tile and month."""
    station_noise, nugget, sill, range_km = astuple(variogram)

    def krige_tile(target_tile: pa.Table, source_cells: pa.Table) -> pa.Table:
        rows, columns = target_tile["targets"][0].values.flatten()
        source_cells = source_cells.sort_by(
            [("row", "ascending"), ("column", "ascending")]
        )
        residual, explained = krige(
            tiling.centres(rows.to_numpy(), columns.to_numpy()),
            np.column_stack([source_cells[axis].to_numpy() for axis in AXES])
            / EARTH_RADIUS_KM,
            source_cells["residual"].to_numpy(),
            nugget + station_noise / source_cells["station_count"].to_numpy(),
            sill,
            range_km / EARTH_RADIUS_KM,
            num_neighbours,
        )
        months = pa.repeat(target_tile["month_start"][0], len(rows))
        return pa.table(
            [months, rows, columns, residual, nugget + sill - explained], KRIGED_COLUMNS
        )

    target_list = sort_array(collect_set(struct("row", "column"))).alias("targets")
    tiles = targets.groupBy(_tile_id(tiling).alias("tile")).agg(target_list)
    tile_sources = materialize(
        find_source_tiles(cells, tiling, num_neighbours).join(
            tiles, "tile", "left_semi"
        )
    )
    source = _tile_id(tiling).alias("source")
    tiled_cells = cells.select(
        *CELL_KEY, "station_count", "residual", "point.*", source
    )
    group_keys = ["month_start", "tile"]
    # Cost scales with the output, so the partition count must not be derived from the small input.
    num_partitions = 2 * cells.sparkSession.sparkContext.defaultParallelism
    target_groups, source_groups = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (
            materialize(tile_sources.select(group_keys).distinct()).join(tiles, "tile"),
            tiled_cells.join(tile_sources, ["month_start", "source"]),
        )
    )
    kriged = target_groups.cogroup(source_groups).applyInArrow(
        krige_tile,
        "month_start date, row long, column long, residual double, variance double",
    )
    with_counts = kriged.join(
        cells.select(*CELL_KEY, "station_count").hint("merge"), CELL_KEY, "left"
    )
    return with_counts.fillna(0, "station_count")
