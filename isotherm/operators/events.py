"""Detection and tracking of regional heat events across space and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    pmod,
    struct,
    unix_date,
)

from isotherm.functions.numbers import from_tenths
from isotherm.operators.components import connected_components
from isotherm.operators.extremes import HOT_DAY_DEGREES
from isotherm.operators.grid import MapGrid
from isotherm.operators.readings import explode_days, station_months
from isotherm.operators.stations import station_positions
from isotherm.workspace import materialize

# (day, row, column) offsets to adjacent cell-days. Forward only, so each pair is generated once.
NEIGHBOUR_OFFSETS = [
    [day, row, column]
    for day in (0, 1)
    for row in (-1, 0, 1)
    for column in (-1, 0, 1)
    if (day, row, column) > (0, 0, 0)
]


def heat_events(
    observations: DataFrame,
    stations: DataFrame,
    grid: MapGrid = MapGrid(2),
    threshold: float = HOT_DAY_DEGREES,
    min_days: int = 3,
) -> DataFrame:
    """Return one row per connected component of hot cell-days lasting at least ``min_days``.

    A cell is hot on a day if any of its stations has a high of at least ``threshold`` degrees.
    Readings are aggregated to cell-days before edges are built, so the graph size depends only on
    the grid and the date range. An event is identified by its start date and that day's
    south-westernmost cell.
    """
    station_cells = station_positions(stations).select(
        "station_id",
        grid.row_of("lat").alias("row"),
        grid.column_of("lon").alias("column"),
    )
    hot_readings = observations.filter(col("obs_value") >= threshold * 10)
    hot_cell_days = materialize(
        explode_days(
            station_months(hot_readings, ["TMAX"]).join(station_cells, "station_id")
        )
        .groupBy("obs_date", "row", "column")
        .agg(count("*").alias("stations"), F.max("tenths").alias("peak"))
    )

    def encode_node_id(
        day: Column | int = 0, row: Column | int = 0, column: Column | int = 0
    ) -> Column:
        """Encode the cell-day at the given offsets as an id that sorts by date, row and column.

        A padding row beyond each pole prevents out-of-bounds offsets from colliding with the ids
        of another day.
        """
        row_index = (
            (unix_date("obs_date").cast("long") + day) * (grid.rows + 2)
            + col("row")
            + row
        )
        return row_index * grid.columns + pmod(
            col("column") + column, lit(grid.columns)
        )

    offset = col("step")
    edges = (
        hot_cell_days.withColumn("step", explode(lit(NEIGHBOUR_OFFSETS)))
        .select(
            encode_node_id().alias("origin"),
            encode_node_id(offset[0], offset[1], offset[2]).alias("node"),
        )
        .join(hot_cell_days.select(encode_node_id().alias("node")), "node")
    )
    first_cell = F.min(struct("obs_date", "row", "column"))
    return (
        hot_cell_days.withColumn("node", encode_node_id())
        .join(connected_components(edges), "node", "left")
        .groupBy(coalesce("root", "node").alias("event"))
        .agg(
            F.min("obs_date").alias("start_date"),
            grid.south_edge(first_cell["row"]).alias("start_lat"),
            grid.west_edge(first_cell["column"]).alias("start_lon"),
            F.max("obs_date").alias("end_date"),
            count_distinct("row", "column").alias("cell_count"),
            count("*").alias("cell_days"),
            F.sum("stations").alias("station_days"),
            from_tenths(F.max("peak")).alias("peak_tmp"),
        )
        .filter(datediff("end_date", "start_date") + 1 >= min_days)
        .drop("event")
    )
