"""Exact k-nearest-neighbour search on the globe, at a cost independent of station density.

A grid as coarse as the search radius would cross join all stations in a dense area. Instead, each
station first computes an upper bound on its k-th neighbour distance from adjacent stations on a
Z-order curve. It then searches a grid with cubes of about that size: fine in dense areas, coarse in
sparse ones. The bound is a distance to actual stations, so no neighbour is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    rint,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from isotherm.functions.geo import (
    AXES,
    chord_to_arc,
    chord_distance,
    arc_to_chord,
    grid_cube_index,
    to_point,
    z_order,
)
from isotherm.operators.grid import explode_cubes
from isotherm.operators.ranking import top_per_group
from isotherm.operators.stations import station_positions
from isotherm.workspace import materialize

# Distances that agree to a micrometre are ties; the search radius is padded by slightly more.
TIE_TOLERANCE_KM = 1e-9
MARGIN_KM = 1e-7

# Oversample candidates for the bound when some may be ineligible. If too few are eligible, the
# bound falls back to the full search radius.
CANDIDATES_PER_NEIGHBOUR = 4


def nearest_neighbours(
    positions: DataFrame, k: int = 5, radius_km: float = 100
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_km``; ties go to the smaller id.

    ``positions`` has one row per ``station_id`` with ``lat`` and ``lon``. Returns ``station_id``,
    the rank as ``place``, ``neighbour_id`` and the great-circle ``distance_km``.
    """
    candidates = _with_curve_neighbours(positions.select("station_id", "lat", "lon"), k)
    queries = materialize(_with_search_radius(candidates, k, radius_km).drop("beside"))
    # Among co-located stations, only the first k + 1 by id can be selected as neighbours.
    targets = top_per_group(queries, ["point"], ["station_id"], k + 1)
    return _select_nearest(
        _join_within_radius(queries, targets.select("station_id", "point")),
        k,
        radius_km,
    )


def nearest_eligible_neighbours(
    positions: DataFrame,
    is_eligible: Callable[[Column], Column],
    k: int,
    radius_km: float,
) -> DataFrame:
    """Like :func:`nearest_neighbours`, but restricted to candidates that satisfy a predicate.

    ``is_eligible`` receives the candidate as a struct of the other columns of ``positions``, and
    may reference the query station's columns by name. If many candidates share the query station's
    exact location, any of them may be selected.
    """
    target_cols = [name for name in positions.columns if name not in ("lat", "lon")] + [
        "point"
    ]
    candidates = _with_curve_neighbours(positions, CANDIDATES_PER_NEIGHBOUR * k)
    bounded = _with_search_radius(
        candidates.withColumn("beside", F.filter("beside", is_eligible)), k, radius_km
    )
    # Skip the search for stations with enough co-located neighbours to avoid a quadratic join.
    has_k_colocated = col("reach") < MARGIN_KM + TIE_TOLERANCE_KM / 2
    queries = materialize(
        bounded.withColumn("beside", when(has_k_colocated, col("beside")))
    )
    pairs = _join_within_radius(
        queries.filter(~has_k_colocated).drop("beside"), queries.select(target_cols)
    )
    eligible_pairs = pairs.filter(is_eligible(col("other"))).select(
        "station_id", "point", "other"
    )
    colocated_pairs = queries.select(
        "station_id", "point", explode("beside").alias("other")
    )
    return _select_nearest(eligible_pairs.union(colocated_pairs), k, radius_km)


def nearest_reporting_neighbours(
    stations: DataFrame, reporting: DataFrame, k: int = 5, radius_km: float = 100
) -> DataFrame:
    """Run :func:`nearest_neighbours` on the catalogue stations that appear in ``reporting``."""
    active_ids = reporting.select("station_id").distinct()
    positions = station_positions(stations).join(active_ids, "station_id")
    return nearest_neighbours(positions, k, radius_km)


def join_neighbour_months(pairs: DataFrame, months: DataFrame) -> DataFrame:
    """Join each station-neighbour pair to the neighbour's months, with ``days`` as ``theirs``."""
    neighbour_months = months.select(
        col("station_id").alias("neighbour_id"),
        "month_start",
        col("days").alias("theirs"),
    )
    return pairs.select("station_id", "neighbour_id").join(
        neighbour_months, "neighbour_id"
    )


def _with_curve_neighbours(positions: DataFrame, max_offset: int) -> DataFrame:
    """Add ``point``, and collect the stations within ``max_offset`` Z-order rows as ``beside``."""
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    points = positions.withColumn("point", to_point(col("lat"), col("lon"))).drop(
        "lat", "lon"
    )
    partitioned = (
        points.withColumn("curve", z_order(col("point")))
        .repartitionByRange("curve", "station_id")
        .withColumn("stretch", spark_partition_id())
        .repartitionById(num_partitions, "stretch")
    )
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "station_id")
        .rowsBetween(-max_offset, max_offset)
    )
    candidates = collect_list(struct(*points.columns)).over(window)
    without_self = F.filter(
        "beside", lambda other: other.station_id != col("station_id")
    )
    return partitioned.select(*points.columns, candidates.alias("beside")).withColumn(
        "beside", without_self
    )


def _with_search_radius(stations: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Add ``reach``, an upper bound on neighbour distance, and the grid ``level`` to search.

    The cube side ``2 ** level`` is at least twice ``reach``, so a search spans at most eight cubes.
    """
    distances = sort_array(
        transform("beside", lambda other: chord_distance(col("point"), other.point))
    )
    search_radius = (
        least(get(distances, k - 1), lit(arc_to_chord(radius_km))) + MARGIN_KM
    )
    level = ceil(log2(2 * col("reach")))
    return stations.withColumn("reach", search_radius).withColumn("level", level)


def _join_within_radius(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each query station to every ``other`` target station within its search radius."""
    point = col("point")
    radius = col("reach")
    side = F.pow(2, "level")
    # Safe to collect: there are fewer than 40 powers of two between the margin and the radius.
    levels = queries.agg(collect_set("level")).first()[0]
    query_cubes = explode_cubes(
        queries,
        low=[floor((point[axis] - radius) / side) for axis in AXES],
        high=[floor((point[axis] + radius) / side) for axis in AXES],
    )
    target_cubes = targets.withColumn(
        "level", explode(lit(levels).cast("array<long>"))
    ).select(
        "level",
        grid_cube_index(point, side).alias("cube"),
        struct(*targets.columns).alias("other"),
    )
    other = col("other")
    return query_cubes.join(target_cubes.hint("merge"), ["level", "cube"]).filter(
        (col("station_id") != other.station_id)
        & (chord_distance(point, other.point) <= radius)
    )


def _select_nearest(pairs: DataFrame, k: int, radius_km: float) -> DataFrame:
    within_radius = pairs.select(
        "station_id",
        col("other.station_id").alias("neighbour_id"),
        chord_to_arc(chord_distance(col("point"), col("other.point"))).alias(
            "distance_km"
        ),
    ).filter(col("distance_km") <= radius_km)
    order_by = [rint(col("distance_km") / TIE_TOLERANCE_KM), "neighbour_id"]
    nearest = top_per_group(within_radius, ["station_id"], order_by, k)
    return nearest.select("station_id", "place", "neighbour_id", "distance_km")
