"""Table maintenance jobs: change feed merges, deduplication and station catalogue upserts.

These jobs rewrite tables from their own contents. They write new files alongside the old ones and
then repoint the catalog, so an interrupted job never loses rows. Every job is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, substring

from isotherm.functions.lines import parse_station_fields
from isotherm.operators import changes as feed
from isotherm.operators.readings import dated
from isotherm.operators.reports import (
    METRIC_COLUMNS,
    aggregate_station_years,
    with_city,
)
from isotherm.plans.ingest import STATION_TABLE
from isotherm.plans.observation_store import OBSERVATION_VIEW, ObservationStore
from isotherm.schemas import STATION_NAMES
from isotherm.sources.catalogue import read_lines
from isotherm.sources.lake import Lake
from isotherm.sources.warehouse import Warehouse
from isotherm.workspace import materialize

REPAIRED_TABLE = "observations_repaired"
KEYLESS_TABLE = "observations_without_key"
HISTORY_TABLE = "revision_history"
CURRENT_REPORT_TABLE = "current_avg_tmp"
UPSERT_LOG_TABLE = "station_upserts"
IGNORED_LINES_TABLE = "ignored_station_lines"


def store_observations(observations: DataFrame, warehouse: Warehouse) -> None:
    """Create or fully reload the observation store that :func:`merge_changes` maintains."""
    ObservationStore(warehouse).load(observations)


def merge_changes(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge any batch of the change feed into the observation store and return the result."""
    ObservationStore(warehouse).merge(changes)
    return warehouse.table(OBSERVATION_VIEW)


def _current_report(observations: DataFrame, stations: DataFrame) -> DataFrame:
    report = with_city(aggregate_station_years(observations), stations)
    return report.select("Station_id", "Year", "City", *METRIC_COLUMNS)


def store_current_report(
    observations: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> None:
    """Fully rebuild the report that :func:`refresh_current_report` maintains incrementally."""
    report = _current_report(observations, stations)
    warehouse.replace(CURRENT_REPORT_TABLE, report.hint("rebalance", "Year"), ["Year"])


def refresh_current_report(
    observations: DataFrame,
    changes: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Recompute the station-years affected by ``changes`` and return the full stored report.

    A minimum or maximum cannot be updated from the changes alone, so those years are reaggregated.
    ``observations`` must reflect all earlier changes, and may or may not include this batch.
    """
    latest_changes = materialize(
        dated(feed.get_latest_changes(changes.filter(col("element") == "TAVG")))
    )
    join_keys = ["station_id", "Year"]
    affected_keys = materialize(
        latest_changes.select("station_id", F.year("obs_date").alias("Year")).distinct()
    )
    years = affected_keys.agg(collect_set("Year")).first()[0]
    affected_rows = (
        observations.withColumn("Year", substring("date_str", 1, 4).try_cast("int"))
        .filter(col("Year").isin(years))
        .join(affected_keys, join_keys, "left_semi")
    )
    recomputed = _current_report(
        feed.apply_changes(affected_rows, latest_changes), stations
    )
    stale_keys = affected_keys.toDF("Station_id", "Year")
    existing = warehouse.table(CURRENT_REPORT_TABLE).filter(col("Year").isin(years))
    unchanged = existing.join(stale_keys, stale_keys.columns, "left_anti")
    rows = recomputed.unionByName(unchanged).hint("rebalance", "Year")
    return warehouse.replace_partitions(
        CURRENT_REPORT_TABLE, rows, ["Year"], lambda year: year not in years
    ).select(recomputed.columns)


def deduplicate(observations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the best row per reading key, quarantining rows without a key."""
    warehouse.replace(KEYLESS_TABLE, observations.filter(~feed.has_reading_key()))
    return warehouse.replace(REPAIRED_TABLE, feed.deduplicate_readings(observations))


def record_revisions(
    changes: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the change feed's revision history, given the pre-change observations."""
    return warehouse.replace(
        HISTORY_TABLE, feed.build_revision_history(changes, observations)
    )


def upsert_stations(catalogue_path: str, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Upsert a catalogue file into the station table and the lake, leaving one row per id.

    Lines without a well-formed id or a name are quarantined. Returns each station with the
    ``outcome`` of this upsert.
    """
    lines = read_lines(warehouse.spark, catalogue_path).select(
        "*", *parse_station_fields()
    )
    is_valid = feed.is_valid_listing()
    warehouse.replace(
        IGNORED_LINES_TABLE, lines.filter(~is_valid).select("line_id", "raw_line")
    )
    existing = STATION_NAMES.from_stored(warehouse.table(STATION_TABLE))
    upsert_log = warehouse.replace(
        UPSERT_LOG_TABLE, feed.upsert_listings(existing, lines.filter(is_valid))
    )
    warehouse.replace(
        STATION_TABLE, STATION_NAMES.to_stored(upsert_log.drop("outcome"))
    )
    lake.replace_stations(upsert_log.drop("outcome"))
    return upsert_log
