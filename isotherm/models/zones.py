"""Cluster stations into climate zones by their twelve monthly mean temperatures."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from isotherm.frames import create_small_dataframe
from isotherm.functions.numbers import array_sum
from isotherm.operators.readings import month_totals, pooled_mean
from isotherm.workspace import materialize

MONTHS = 12
MIN_DAYS_PER_CALENDAR_MONTH = 10

# Spark's k-means requires an iteration limit; this one effectively lets it run to convergence.
MAX_KMEANS_ITERATIONS = 2**31 - 1

# Distances below this, in degrees, are treated as floating-point noise.
DISTANCE_TOLERANCE = 1e-9

CENTRE_SCHEMA = "zone int, station_count bigint, mean_tmp double, profile array<double>"


def build_station_profiles(observations: DataFrame) -> DataFrame:
    """Return a ``profile`` of January to December means for each station that has all twelve."""
    return (
        month_totals(observations)
        .repartition("station_id")
        .groupBy("station_id", F.month("month_start").alias("month"))
        .agg(pooled_mean().alias("mean"), F.sum("day_count").alias("day_count"))
        .filter(col("day_count") >= MIN_DAYS_PER_CALENDAR_MONTH)
        .groupBy("station_id")
        .agg(sort_array(collect_list(struct("month", "mean")))["mean"].alias("profile"))
        .filter(size("profile") == MONTHS)
    )


def cluster(
    profiles: DataFrame, num_zones: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster profiles with k-means and return the station assignments and zone centres.

    Zones are numbered from 1, coldest first. Each centre is the mean of its members, and each
    station is assigned to its nearest centre. There are fewer than ``num_zones`` zones only if
    there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    # Spark's k-means fails if initialisation finds fewer than k distinct points.
    k = profiles.select("profile").distinct().limit(num_zones).count()
    if k < 2:
        members = profiles.withColumn("cluster", lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=k, initSteps=k, maxIter=MAX_KMEANS_ITERATIONS, seed=seed)
        members = (
            kmeans.setPredictionCol("cluster")
            .fit(points)
            .transform(points)
            .drop("features")
        )
    members, centres = refine_clusters(members, k)

    zone_rows = [
        (zone, centre.station_count, sum(centre.profile) / MONTHS, centre.profile)
        for zone, centre in enumerate(centres, start=1)
    ]
    stations = _assign_zones(members, centres).select(
        "station_id",
        (array_sum("profile") / MONTHS).alias("mean_tmp"),
        "zone",
        "distance",
    )
    return stations, create_small_dataframe(
        profiles.sparkSession, zone_rows, CENTRE_SCHEMA
    )


def refine_clusters(
    members: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Fill empty clusters and reassign members to their nearest centre until convergence.

    Every reassignment lowers the sum of squared distances, so the loop terminates.
    """
    profiles = members.drop("cluster")
    while True:
        members, centres = fill_empty_clusters(members, num_clusters)
        if len(centres) < 2:
            return members, centres
        nearest = _find_nearest_centre(centres)
        has_closer_centre = nearest.away + DISTANCE_TOLERANCE < col("distance")
        if _assign_zones(members, centres).filter(has_closer_centre).isEmpty():
            return members, centres
        members = profiles.withColumn("cluster", nearest.cluster)


def fill_empty_clusters(
    members: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Reseed each empty cluster with the profile farthest from its assigned centre.

    Returns the members and the centres, with centres sorted coldest first.
    """
    centres = _compute_centres(members)
    while 0 < len(centres) < num_clusters:
        farthest = (
            _assign_zones(members, centres)
            .orderBy(desc("distance"), "station_id")
            .first()
        )
        if farthest.distance < DISTANCE_TOLERANCE:
            break
        new_id = max(centre.cluster for centre in centres) + 1
        is_seed = col("profile") == lit(farthest.profile)
        members = members.withColumn(
            "cluster", when(is_seed, new_id).otherwise(col("cluster"))
        )
        centres = _compute_centres(members)
    return members, centres


def _compute_centres(members: DataFrame) -> list[Row]:
    mean_profile = array(*[avg(col("profile")[month]) for month in range(MONTHS)])
    centres = members.groupBy("cluster").agg(
        mean_profile.alias("profile"), count("*").alias("station_count")
    )
    return sorted(
        centres.collect(), key=lambda centre: (sum(centre.profile), centre.profile)
    )


def _assign_zones(members: DataFrame, centres: Sequence[Row]) -> DataFrame:
    """Add each member's ``zone`` and its ``distance`` from that zone's centre."""
    lookup = create_small_dataframe(
        members.sparkSession,
        [
            (centre.cluster, zone, centre.profile)
            for zone, centre in enumerate(centres, start=1)
        ],
        "cluster int, zone int, centre array<double>",
    )
    return members.join(broadcast(lookup), "cluster").withColumn(
        "distance", _distance_to_centre("centre")
    )


def _find_nearest_centre(centres: Sequence[Row]) -> Column:
    """Return a struct of the distance to the nearest centre (``away``) and its ``cluster`` id."""
    candidates = [
        struct(
            _distance_to_centre(lit(profile)).alias("away"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, profile, _ in centres
    ]
    return least(*candidates)


def _distance_to_centre(centre: Column | str) -> Column:
    return sqrt(array_sum(zip_with("profile", centre, lambda a, b: (a - b) * (a - b))))
