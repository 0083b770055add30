from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64, year

from isotherm.frames import create_small_dataframe
from isotherm.operators import kriging
from isotherm.operators.map_tiles import Tiling
from isotherm.operators.readings import monthly_means
from isotherm.operators.relief import ground_temperature
from isotherm.operators.stations import station_positions
from isotherm.workspace import materialize
from tests.builders import make_table_df, listing

GRID = kriging.MapGrid(10)
MONTHS = [date(2021, month, 1) for month in range(1, 13)]
SILL, RANGE_KM, NOISE = 9.0, 2500.0, 0.25

MEAN_SCHEMA = "station_id string, month_start date, mean_tmp double"
POSITION_SCHEMA = "station_id string, lat double, lon double"
TRUTH_SCHEMA = "month_start date, cell_lat double, cell_lon double, truth double"


@pytest.fixture(scope="module")
def world(spark):
    """Simulate a field with known covariance, where half of the cells have two stations each."""
    rng = np.random.default_rng(0)
    centres = np.array(
        [(lat, lon) for lat in range(-55, 60, 10) for lon in range(-175, 180, 10)]
    )
    lat, lon = np.radians(centres).T
    points = (
        6371 * np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    covariance = SILL * np.exp(
        -np.linalg.norm(points - points[:, None], axis=2) / RANGE_KM
    )
    anomalies = np.linalg.cholesky(covariance) @ rng.normal(
        size=(len(centres), len(MONTHS))
    )
    truth = 40 * np.cos(lat)[:, None] - 15 + anomalies
    is_observed = rng.random(len(centres)) < 0.5
    stations = [
        (f"{cell}{suffix}", cell)
        for cell in np.flatnonzero(is_observed)
        for suffix in "ab"
    ]
    mean_rows = [
        (station, month, truth[cell, i] + rng.normal(0, NOISE**0.5))
        for station, cell in stations
        for i, month in enumerate(MONTHS)
    ]
    position_rows = [
        (station, *map(float, centres[cell])) for station, cell in stations
    ]
    truth_rows = [
        (month, *map(float, centres[cell] - 5), truth[cell, i])
        for cell in range(len(centres))
        for i, month in enumerate(MONTHS)
    ]
    return (
        create_small_dataframe(spark, mean_rows, MEAN_SCHEMA),
        create_small_dataframe(spark, position_rows, POSITION_SCHEMA),
        create_small_dataframe(spark, truth_rows, TRUTH_SCHEMA),
    )


def test_fit_variogram_recovers_true_parameters(world):
    means_df, positions_df, _ = world
    joined_df = means_df.join(positions_df, "station_id")
    cells_df = kriging.cell_residuals(joined_df, kriging.fit_trend(joined_df), GRID)
    variogram = kriging.fit_variogram(cells_df, GRID)
    assert (
        variogram.station_noise,
        variogram.sill,
        variogram.range_km,
    ) == pytest.approx((NOISE, SILL, RANGE_KM), rel=0.25)


def test_cells_are_paired_at_every_offset_without_broadcast(world, capsys):
    means_df, positions_df, _ = world
    joined_df = means_df.where(col("month_start") == MONTHS[0]).join(
        positions_df, "station_id"
    )
    cells_df = materialize(
        kriging.cell_residuals(joined_df, kriging.Trend(0.0, 0.0, 0.0), GRID)
    )
    residuals = {(cell.row, cell.column): cell.residual for cell in cells_df.collect()}
    expected_semivariances = [
        (residual - residuals[neighbour]) ** 2 / 2
        for (row, column), residual in residuals.items()
        for dy in range(4)
        for dx in range(-3, 4)
        if (dy, dx) > (0, 0)
        and (neighbour := (row + dy, (column + dx) % 36)) in residuals
    ]
    lag_bins_df = kriging.semivariances(cells_df, GRID, 0.0)
    lag_bins_pdf = lag_bins_df.toPandas()
    assert lag_bins_pdf.pairs.sum() == len(expected_semivariances)
    assert lag_bins_pdf.pairs @ lag_bins_pdf.semivariance == pytest.approx(
        sum(expected_semivariances)
    )
    lag_bins_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_map_is_complete_and_accurate_with_calibrated_uncertainty(world):
    means_df, positions_df, truth_df = world
    join_keys = ["month_start", "cell_lat", "cell_lon"]
    cells_pdf = (
        kriging.temperature_map(means_df, positions_df, GRID)
        .join(truth_df, join_keys, "left")
        .toPandas()
    )
    assert (
        len(cells_pdf)
        == len(cells_pdf.drop_duplicates(join_keys))
        == len(MONTHS) * 18 * 36
    )

    cells_pdf["error"] = cells_pdf.kriged_tmp - cells_pdf.truth
    observed_pdf = cells_pdf[cells_pdf.station_count == 2]
    held_out_pdf = cells_pdf[(cells_pdf.station_count == 0) & cells_pdf.truth.notna()]
    polar_pdf = cells_pdf[cells_pdf.cell_lat == 80]
    assert observed_pdf.error.std() < NOISE**0.5
    assert held_out_pdf.error.std() < 0.7 * SILL**0.5
    assert (held_out_pdf.error / held_out_pdf.stddev_tmp).std() == pytest.approx(
        1, abs=0.1
    )
    assert (
        observed_pdf.stddev_tmp.mean()
        < held_out_pdf.stddev_tmp.mean()
        < polar_pdf.stddev_tmp.mean()
    )


def test_held_out_sample_stations_fall_within_prediction_interval(sample):
    means_df = monthly_means(sample.observations())
    positions_df = station_positions(sample.stations())
    is_held_out = pmod(xxhash64("station_id"), lit(5)) == 0
    means_df = means_df.where(year("month_start") == 2022)
    cells_df = kriging.temperature_map(
        means_df.where(~is_held_out), positions_df, kriging.MapGrid(2)
    )
    corner_cols = {
        f"cell_{axis}": floor(col(axis) / 2) * 2.0 for axis in ("lat", "lon")
    }
    held_out_df = (
        means_df.where(is_held_out)
        .join(positions_df, "station_id")
        .withColumns(corner_cols)
    )
    result_pdf = held_out_df.join(cells_df, ["month_start", *corner_cols]).toPandas()
    error = result_pdf.kriged_tmp - result_pdf.mean_tmp
    assert len(result_pdf) == held_out_df.count() > 50
    assert np.sqrt((error**2).mean()) < 0.3 * result_pdf.mean_tmp.std()
    assert (error.abs() < 2 * result_pdf.station_stddev_tmp).mean() > 0.85


def test_single_station_at_grid_corner_fills_all_cells(spark):
    means_df = create_small_dataframe(spark, [("A", MONTHS[0], -30.0)], MEAN_SCHEMA)
    positions_df = create_small_dataframe(spark, [("A", 90.0, 180.0)], POSITION_SCHEMA)
    cells_pdf = kriging.temperature_map(
        means_df, positions_df, kriging.MapGrid(90)
    ).toPandas()
    assert cells_pdf.kriged_tmp.tolist() == pytest.approx([-30] * 8)
    assert cells_pdf.station_count.sum() == 1


def test_multi_tile_map_matches_single_tile_map(spark):
    rng = np.random.default_rng(1)
    cluster_centres = np.array([(48, 8), (-17, 179), (-86, 0), (20, -100)])
    coordinates = np.repeat(cluster_centres, 40, axis=0) + rng.normal(
        0, (6, 20), (160, 2)
    )
    position_rows = [
        (str(i), max(y, -90), (x + 180) % 360 - 180)
        for i, (y, x) in enumerate(coordinates)
    ]
    positions_df = create_small_dataframe(spark, position_rows, POSITION_SCHEMA)
    mean_rows = [
        (station, MONTHS[0], np.sin(lon / 20) * 5 + rng.normal())
        for station, _, lon in position_rows
    ]
    means_df = create_small_dataframe(spark, mean_rows, MEAN_SCHEMA)
    multi_tile_pdf, single_tile_pdf = (
        kriging.temperature_map(
            means_df, positions_df, kriging.MapGrid(3), tile_side=side
        )
        .drop("month_start")
        .toPandas()
        .sort_values(["cell_lat", "cell_lon"])
        for side in (7, 120)
    )
    assert np.allclose(multi_tile_pdf, single_tile_pdf, atol=1e-6)


def test_fine_grid_tiles_use_only_nearby_source_tiles(spark):
    cells_df = spark.range(0, 720 * 1440, 37).selectExpr(
        "DATE '2021-01-01' AS month_start", "id div 1440 AS row", "id % 1440 AS column"
    )
    tiling = Tiling(0.25)
    source_tile_counts = (
        kriging.find_source_tiles(cells_df, tiling, 12).toPandas().tile.value_counts()
    )
    assert len(source_tile_counts) == tiling.count
    assert (
        source_tile_counts.median() < 0.03 * tiling.count
        and source_tile_counts.max() < 0.2 * tiling.count
    )


def test_ground_temperature_applies_lapse_rate_fitted_from_stations(spark):
    elevations = np.random.default_rng(2).uniform(0, 3000, 60).round()
    station_rows = [
        listing(f"S{i}", "", 46 + i % 3, 6 + i % 4, elevations[i]) for i in range(60)
    ]
    station_rows.append(listing("UNKNOWN", "", 46, 6, "-999.9"))
    mean_rows = [
        (f"S{i}", MONTHS[0], 15 - 0.009 * elevation)
        for i, elevation in enumerate(elevations)
    ]
    means_df = create_small_dataframe(
        spark, [*mean_rows, ("UNKNOWN", MONTHS[0], -40.0)], MEAN_SCHEMA
    )
    terrain_rows = [
        (1, 46.5, 7.5, 2000.0),
        (2, 47.5, 8.5, -100.0),
        (3, 44.5, 6.5, -999.9),
    ]
    terrain_df = make_table_df(spark, "terrain", terrain_rows)
    ground_df = ground_temperature(
        means_df, make_table_df(spark, "stations", station_rows), terrain_df
    )
    cells_pdf = ground_df.orderBy("cell_id").toPandas()
    assert cells_pdf.ground_tmp.tolist() == pytest.approx([-3, 15.9, 15], abs=0.05)
    assert cells_pdf.height_known.tolist() == [True, True, False]


def test_grid_rejects_cell_size_that_does_not_evenly_divide_globe():
    with pytest.raises(ValueError):
        kriging.MapGrid(7)
