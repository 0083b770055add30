"""Single-linkage clustering of stations by distance, without comparing all nearby pairs.

Space is divided into cubes small enough that all stations in a cube are linked, so each cube is a
single graph node regardless of its station count. Nearby cubes are compared by their stations'
bounding boxes: they are linked if the maximum distance is in range, and pruned if the minimum
distance is not. Only unresolved pairs are subdivided and compared again, down to single points.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, greatest, lit, struct

from isotherm.functions.geo import AXES, arc_to_chord, grid_cube_index, norm, to_point
from isotherm.operators.components import connected_components
from isotherm.operators.grid import explode_cubes
from isotherm.workspace import materialize

# Each refinement divides a cube's side by this factor; a power of two keeps the grids nested.
REFINEMENT_FACTOR = 4

# Pairs still unresolved at micrometre resolution lie on the distance threshold and count as linked.
FINEST_SIDE_KM = 1e-9


def group_sites(positions: DataFrame, link_km: float = 1) -> DataFrame:
    """Assign each station a ``site_id`` (the smallest id in its cluster) and a ``site_size``.

    ``positions`` has one row per ``station_id`` with ``lat`` and ``lon``.
    """
    radius = arc_to_chord(link_km)
    side = radius / math.sqrt(3)
    points = positions.select(
        "station_id", to_point(col("lat"), col("lon")).alias("point")
    )
    points = materialize(points.withColumn("cube", grid_cube_index(col("point"), side)))
    nodes = materialize(
        points.groupBy("cube").agg(
            F.min("station_id").alias("node"),
            count("*").alias("stations"),
            _bounding_box().alias("box"),
        )
    )
    components = connected_components(_find_edges(points, nodes, side, radius))
    sites = nodes.join(components, "node", "left").withColumn(
        "site_id", coalesce("root", "node")
    )
    # Rebalance so the join can split a skewed site that holds a large share of the nodes.
    site_sizes = (
        sites.groupBy("site_id")
        .agg(F.sum("stations").alias("site_size"))
        .hint("rebalance")
    )
    cubes = sites.join(site_sizes, "site_id")
    return points.join(cubes, "cube").select("station_id", "site_id", "site_size")


def _bounding_box() -> Column:
    """Aggregate points into the ``low`` and ``high`` corners of their bounding box."""
    return struct(
        struct(*[F.min(f"point.{axis}").alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(f"point.{axis}").alias(axis) for axis in AXES]).alias("high"),
    )


def _find_edges(
    points: DataFrame, nodes: DataFrame, side: float, radius: float
) -> DataFrame:
    """Find the node pairs whose closest stations are within ``radius`` of each other."""
    edge_keys = ["a_node", "b_node"]
    pairs = _find_candidate_pairs(nodes, side, radius)
    edges = []
    while True:
        pairs = materialize(
            _prune_by_distance_bounds(pairs, radius, settle=side < FINEST_SIDE_KM)
        )
        edges.append(pairs.filter("linked").select(*edge_keys))
        unresolved = pairs.filter("NOT linked").join(edges[-1], edge_keys, "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        pairs = _subdivide_pairs(unresolved, points, side)
        side /= REFINEMENT_FACTOR


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([col(name).alias(f"{prefix}_{name}") for name in df.columns])


def _find_candidate_pairs(nodes: DataFrame, side: float, radius: float) -> DataFrame:
    """Find candidate pairs by joining on blocks of cubes, each holding at most 64 nodes."""
    block_side = side * REFINEMENT_FACTOR
    nodes = nodes.select("node", "cube", "box")
    sources = explode_cubes(
        _prefix_columns(nodes, "a"),
        low=[floor((col(f"a_box.low.{axis}") - radius) / block_side) for axis in AXES],
        high=[
            floor((col(f"a_box.high.{axis}") + radius) / block_side) for axis in AXES
        ],
    )
    targets = _prefix_columns(nodes, "b").withColumn(
        "cube", grid_cube_index(col("b_box.low"), block_side)
    )
    return sources.join(targets, "cube").filter("a_node < b_node")


def _prune_by_distance_bounds(
    pairs: DataFrame, radius: float, settle: bool
) -> DataFrame:
    """Drop box pairs entirely out of range, and mark those entirely in range as ``linked``."""
    a, b = col("a_box"), col("b_box")
    gaps = [
        greatest(a.low[x] - b.high[x], b.low[x] - a.high[x], lit(0.0)) for x in AXES
    ]
    spans = [greatest(a.high[x] - b.low[x], b.high[x] - a.low[x]) for x in AXES]
    is_linked = lit(settle) | (norm(spans) <= radius)
    candidates = pairs.filter(norm(gaps) <= radius)
    return candidates.select(
        "a_node", "a_cube", "b_node", "b_cube", is_linked.alias("linked")
    )


def _subdivide_pairs(pairs: DataFrame, points: DataFrame, side: float) -> DataFrame:
    """Replace each pair of cubes of size ``side`` with all pairs of their non-empty subcubes."""
    point = col("point")
    subcubes = points.groupBy(
        grid_cube_index(point, side).alias("parent"),
        grid_cube_index(point, side / REFINEMENT_FACTOR).alias("cube"),
    ).agg(_bounding_box().alias("box"))
    for prefix in "ab":
        pairs = pairs.withColumnRenamed(f"{prefix}_cube", f"{prefix}_parent")
        pairs = pairs.join(_prefix_columns(subcubes, prefix), f"{prefix}_parent")
    return pairs
