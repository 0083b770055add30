"""Views of the station table, which may contain duplicate ids and has only string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from isotherm.functions.numbers import to_double
from isotherm.schemas import UNKNOWN_ELEVATION


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are present and in range. The result is never null."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def station_names(stations: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``station_id`` and ``station_name``."""
    return stations.select("station_id", "station_name").distinct()


def deduplicate_listings(stations: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per station id, ordered by ``order_by`` and then the remaining columns."""
    tiebreakers = [
        name for name in stations.columns if name not in ("station_id", *order_by)
    ]
    first_rows = stations.groupBy("station_id").agg(
        F.min(struct(*order_by, *tiebreakers)).alias("first")
    )
    return first_rows.select("station_id", "first.*")


def station_positions(stations: DataFrame) -> DataFrame:
    """Return each station's smallest valid (``lat``, ``lon``) pair; drop stations with none."""
    coordinates = stations.select(
        "station_id", to_double("lat").alias("lat"), to_double("lon").alias("lon")
    )
    return deduplicate_listings(
        coordinates.filter(has_valid_coordinates(col("lat"), col("lon"))),
        ["lat", "lon"],
    )


def station_elevations(stations: DataFrame) -> DataFrame:
    """Return each station's lowest known ``elevation`` in metres, or null if none is known."""
    known_elevation = nullif(to_double("elevation"), lit(UNKNOWN_ELEVATION))
    return stations.groupBy("station_id").agg(F.min(known_elevation).alias("elevation"))
