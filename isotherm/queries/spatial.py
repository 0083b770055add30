"""Spatial queries: station proximity and interpolated temperature maps."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.grid import MapGrid
from isotherm.operators.infill import site_series
from isotherm.operators.kriging import temperature_map
from isotherm.operators.neighbours import nearest_neighbours
from isotherm.operators.readings import monthly_means
from isotherm.operators.relief import ground_temperature
from isotherm.operators.sites import group_sites
from isotherm.operators.stations import station_positions
from isotherm.queries import shared_sql as sql
from isotherm.sources.snapshot import Snapshot

_SITES = f"""{sql.POSITIONS_CTE}, {sql.build_nearby_pairs_cte("positions", 1)},
reachable AS (
    SELECT station_id, station_id AS reached FROM positions
    UNION
    SELECT reachable.station_id, neighbour_id
    FROM reachable JOIN pairs ON pairs.station_id = reached
),
sites AS (
    SELECT station_id, min(reached) AS site_id, count(*) AS site_size FROM reachable GROUP BY ALL
)"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 100 km."""
    return nearest_neighbours(station_positions(Snapshot(spark, data_dir).stations()))


NEAREST_STATIONS_SQL = f"""
WITH {sql.POSITIONS_CTE}, {sql.build_nearby_pairs_cte("positions", 100)}
SELECT station_id, place, neighbour_id, distance_km FROM pairs WHERE place <= 5
"""


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into sites: connected components of station pairs at most 1 km apart."""
    return group_sites(station_positions(Snapshot(spark, data_dir).stations()))


COLOCATED_STATION_GROUPS_SQL = f"WITH RECURSIVE {_SITES} SELECT * FROM sites"


def site_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings from co-located stations into one daily temperature series per site."""
    snapshot = Snapshot(spark, data_dir)
    return site_series(snapshot.observations(), snapshot.stations())


SITE_DAILY_TEMPERATURE_SQL = f"""
WITH RECURSIVE {_SITES}, {sql.DAYS_CTE}
SELECT site_id, obs_date, first(tmp ORDER BY length DESC, station_id) AS tmp,
       first(station_id ORDER BY length DESC, station_id) AS source_station,
       count(*) AS station_count, max(tmp) - min(tmp) AS spread_tmp
FROM (SELECT *, count(*) OVER (PARTITION BY station_id) AS length FROM days)
JOIN sites USING (station_id)
GROUP BY ALL
"""


def kriged_temperature_map(
    spark: SparkSession, data_dir: str, degrees: float = 5
) -> DataFrame:
    """Interpolate monthly means onto a full global grid by kriging, with per-cell uncertainty."""
    snapshot = Snapshot(spark, data_dir)
    positions = station_positions(snapshot.stations())
    return temperature_map(
        monthly_means(snapshot.observations()), positions, MapGrid(degrees)
    )


def terrain_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elevation-adjusted monthly surface temperature of every land cell."""
    snapshot = Snapshot(spark, data_dir)
    means = monthly_means(snapshot.observations())
    return ground_temperature(means, snapshot.stations(), snapshot.terrain())
