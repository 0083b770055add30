"""Compare neighbour search and site grouping with brute force on dense and edge-case layouts."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, rand, substring, when

from isotherm.frames import create_small_dataframe
from isotherm.operators import components
from isotherm.operators.neighbours import (
    nearest_neighbours,
    nearest_eligible_neighbours,
)
from isotherm.operators.sites import group_sites
from tests.builders import to_multiset

KM_PER_DEGREE = np.radians(6371.0)


def generate_points_around(rng, count, lat, lon, std_degrees):
    lats = np.clip(lat + rng.normal(0, std_degrees, count), -90, 90)
    return np.column_stack(
        [lats, (lon + rng.normal(0, std_degrees, count) + 180) % 360 - 180]
    )


def mixed_densities(rng):
    return np.vstack(
        [
            generate_points_around(rng, 150, 10, 20, 1e-4),
            generate_points_around(rng, 100, 10, 20, 0.03),
            generate_points_around(rng, 100, 10, 20, 2),
            np.tile([10.01, 20.01], (200, 1)),
        ]
    )


def seams(rng):
    polar = np.column_stack(
        [90 - np.abs(rng.normal(0, 0.05, 150)), rng.uniform(-180, 180, 150)]
    )
    return np.vstack(
        [polar, -polar[:50], generate_points_around(rng, 200, -17, 180, 0.04)]
    )


def lattice(_):
    """Return a grid with many tied distances, where each row forms a separate site."""
    return np.array(
        [(row * 0.0095, col * 0.008) for row in range(-5, 6) for col in range(25)]
    )


def near_misses(rng):
    """Return dense clusters separated by gaps a few metres above or below the 1 km threshold."""
    gaps = 1.05 + rng.uniform(-0.012, 0.004, 12)
    clusters = [
        rng.uniform(0, [0.05, 0.3], (40, 2)) + [north_km, 0]
        for north_km in np.cumsum(gaps)
    ]
    return np.vstack(clusters) / KM_PER_DEGREE + [30, 60]


@pytest.fixture(params=[mixed_densities, seams, lattice, near_misses])
def layout(request, spark):
    """Return shuffled station positions, their IDs and the pairwise distance matrix in km."""
    rng = np.random.default_rng(0)
    points = rng.permutation(request.param(rng))
    ids = [f"S{i:04}" for i in range(len(points))]
    lat, lon = np.radians(points).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    rows = [(station, *point) for station, point in zip(ids, points.tolist())]
    positions_df = create_small_dataframe(
        spark, rows, "station_id string, lat double, lon double"
    )
    return positions_df, ids, 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def test_nearest_neighbours_match_brute_force(layout):
    positions_df, ids, distances_km = layout
    np.fill_diagonal(distances_km, np.inf)
    expected = {
        (ids[i], rank, ids[j]): pytest.approx(distances_km[i, j], abs=1e-9)
        for i in range(len(ids))
        for rank, j in enumerate(
            np.argsort(distances_km[i].round(9), kind="stable")[:5], start=1
        )
        if distances_km[i, j] <= 100
    }
    actual = nearest_neighbours(positions_df).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.distance_km for row in actual} == expected


def test_group_sites_matches_brute_force(layout):
    positions_df, ids, distances_km = layout
    previous_labels, labels = None, np.arange(len(ids))
    while not np.array_equal(previous_labels, labels):
        previous_labels, labels = labels, np.where(
            distances_km <= 1, labels, len(ids)
        ).min(axis=1)
    site_sizes = np.bincount(labels)
    assert 1 < np.count_nonzero(site_sizes) < len(ids)
    expected = [
        (station, ids[root], site_sizes[root]) for station, root in zip(ids, labels)
    ]
    assert to_multiset(group_sites(positions_df)) == to_multiset(expected)


def test_handles_dense_cluster_too_large_for_cross_join(spark):
    """A cross join of these stations, half of them co-located, would produce ten billion pairs."""
    offsets = [
        when(F.col("id") % 2 == 0, rand(seed) / 100).otherwise(0.0) for seed in (1, 2)
    ]
    positions_df = spark.range(100_000).select(
        format_string("S%06d", "id").alias("station_id"),
        (21 + offsets[0]).alias("lat"),
        (105 + offsets[1]).alias("lon"),
    )
    assert nearest_neighbours(positions_df).count() == 500_000
    sites_df = group_sites(positions_df).groupBy("site_id", "site_size").count()
    assert sites_df.collect() == [("S000000", 100_000, 100_000)]


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    nodes = np.random.default_rng(0).permutation(500).tolist()
    edges = [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (902, 902)]
    roots_df = components.connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert to_multiset(roots_df) == to_multiset(
        [*((node, 0) for node in range(1, 500)), (901, 900)]
    )
    assert materialize_spy.call_count <= 10


def test_nearest_eligible_neighbour_distances_match_brute_force(layout):
    positions_df, ids, distances_km = layout
    kinds = np.arange(len(ids)) % 7
    distances_km = np.where(
        (kinds == kinds[:, None]) & ~np.eye(len(ids), dtype=bool), distances_km, np.inf
    )
    expected = {
        (station, rank): pytest.approx(distance, abs=1e-9)
        for station, nearest_distances in zip(ids, np.sort(distances_km)[:, :3])
        for rank, distance in enumerate(nearest_distances, start=1)
        if distance <= 100
    }
    positions_df = positions_df.withColumn(
        "kind", substring("station_id", 2, 4).cast("int") % 7
    )
    actual = nearest_eligible_neighbours(
        positions_df, lambda other: other.kind == F.col("kind"), 3, 100
    ).collect()
    assert {row[:2]: row.distance_km for row in actual} == expected
    assert all(
        (int(row.station_id[1:]) - int(row.neighbour_id[1:])) % 7 == 0 for row in actual
    )
