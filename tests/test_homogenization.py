from datetime import date

import numpy as np
import pytest

from isotherm.errors import ConvergenceError
from isotherm.frames import create_small_dataframe
from isotherm.operators import homogenization
from isotherm.operators.homogenization import homogenize
from tests.builders import make_table_df, listing

MONTHS = [date(year, month, 1) for year in range(2016, 2024) for month in range(1, 13)]

# Synthetic station relocations: (station ID, index of the first shifted month, shift in degrees).
INJECTED_SHIFTS = [
    ("N00", 40, 2),
    ("N01", 25, -1.5),
    ("N01", 70, 2.5),
    ("N02", 41, -1.2),
    ("T0", 50, 2),
]


@pytest.fixture(scope="module")
def network(spark):
    """Build a dense station cluster, remote groups of three and two, and one short series.

    All share a warming trend and a one-degree step midway: real climate signal to be preserved.
    """
    rng = np.random.default_rng(0)
    month_indices = np.arange(len(MONTHS))
    climate = (
        rng.normal(0, 1.5, len(MONTHS)) + month_indices / 100 + (month_indices >= 48)
    )
    positions = {f"N{i:02}": (45 + rng.random(), 10 + rng.random()) for i in range(14)}
    positions |= {f"T{i}": (-30 + i / 10, 140) for i in range(3)}
    positions |= {"P0": (0, -100), "P1": (0.1, -100), "SHORT": (45.5, 10.5)}
    rows = []
    for station in positions:
        seasonality = rng.uniform(6, 10) * np.cos(month_indices * np.pi / 6)
        series = (
            rng.normal(10, 3) + seasonality + climate + rng.normal(0, 0.25, len(MONTHS))
        )
        for shifted_station, break_index, shift in [*INJECTED_SHIFTS, ("P0", 50, 3.0)]:
            series[break_index:] += shift * (shifted_station == station)
        observed_indices = (
            range(20)
            if station == "SHORT"
            else np.delete(month_indices, [5, rng.integers(80, 90)])
        )
        rows += [(station, MONTHS[i], series[i]) for i in observed_indices]
    means_df = create_small_dataframe(
        spark, rows, "station_id string, month_start date, mean_tmp double"
    )
    station_rows = [
        listing(station, "", lat, lon) for station, (lat, lon) in positions.items()
    ]
    return means_df, make_table_df(spark, "stations", station_rows)


@pytest.fixture(scope="module")
def result(network):
    return homogenize(*network)


@pytest.fixture(scope="module")
def months(result):
    return result.toPandas().set_index(["station_id", "month_start"]).sort_index()


def test_corrects_exactly_the_injected_shifts(months):
    assert set(months[months.is_break].index) == {
        (station, MONTHS[i]) for station, i, _ in INJECTED_SHIFTS
    }
    expected_adjustments = [
        sum(
            shift
            for shifted_station, i, shift in INJECTED_SHIFTS
            if shifted_station == station and month < MONTHS[i]
        )
        for station, month in months.index
    ]
    assert months.adjustment_tmp.tolist() == pytest.approx(
        expected_adjustments, abs=0.3
    )
    assert np.allclose(months.adjusted_tmp, months.mean_tmp + months.adjustment_tmp)


def test_stations_with_insufficient_data_are_returned_unchanged(network, months):
    assert len(months) == network[0].count()
    unchecked_pdf = months[~months.checked]
    assert set(unchecked_pdf.index.get_level_values("station_id")) == {
        "P0",
        "P1",
        "SHORT",
    }
    assert (unchecked_pdf.adjustment_tmp == 0).all()


def test_adjusted_series_have_no_breakpoints(network, result):
    adjusted_df = result.selectExpr(
        "station_id", "month_start", "adjusted_tmp AS mean_tmp"
    )
    assert homogenize(adjusted_df, network[1]).where("is_break").isEmpty()


def test_ineffective_corrections_raise_convergence_error(network, monkeypatch):
    monkeypatch.setattr(homogenization, "CIRCLING", 1)
    monkeypatch.setattr(
        homogenization, "_without", lambda breaks, differences: differences
    )
    with pytest.raises(ConvergenceError):
        homogenize(*network)


def test_detects_shift_when_nearest_stations_have_no_overlapping_years(spark):
    rng = np.random.default_rng(1)
    station_specs = {"MOVED": (0, range(48, 96))}
    station_specs |= {f"CLOSED{i}": ((i + 1) / 100, range(48)) for i in range(80)}
    station_specs |= {f"FAR{i}": (3 + i, range(48, 96)) for i in range(3)}
    rows = [
        (station, MONTHS[i], rng.normal(0, 0.2) + 2 * (station == "MOVED" and i >= 72))
        for station, (_, month_indices) in station_specs.items()
        for i in month_indices
    ]
    means_df = create_small_dataframe(
        spark, rows, "station_id string, month_start date, mean_tmp double"
    )
    station_rows = [
        listing(station, "", 45, 10 + lon_offset)
        for station, (lon_offset, _) in station_specs.items()
    ]
    breaks_df = homogenize(
        means_df, make_table_df(spark, "stations", station_rows)
    ).where("is_break")
    assert breaks_df.select("station_id", "month_start").collect() == [
        ("MOVED", MONTHS[72])
    ]
