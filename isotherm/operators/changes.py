"""Updates to stored rows: change data capture (CDC), deduplication and catalogue upserts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnan,
    lag,
    lead,
    max_by,
    struct,
    substring,
    when,
)

from isotherm import partitioning
from isotherm.functions.text import matches_fully
from isotherm.operators.joins import bloom_prefilter
from isotherm.operators.stations import deduplicate_listings
from isotherm.schemas import OBSERVATION_COLUMNS, READING_KEY, STATION_COLUMNS

CHANGE_TYPES = ("insert", "update", "delete")

# Columns compared to detect a changed listing. Their order is the sort order for deduplication.
LISTING_DETAILS = ["station_name", "lat", "lon", "elevation"]


def has_reading_key() -> Column:
    """Return whether all reading key columns (station, date and element) are non-null."""
    has_station, has_date, has_element = (col(name).isNotNull() for name in READING_KEY)
    return has_station & has_date & has_element


def is_valid_change() -> Column:
    """Return whether a change has a complete reading key and a known type. Never null."""
    change_type = col("change_type")
    return has_reading_key() & change_type.isNotNull() & change_type.isin(*CHANGE_TYPES)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` per reading. Supports streaming."""
    value_columns = [name for name in changes.columns if name not in READING_KEY]
    return (
        changes.filter(is_valid_change())
        .groupBy(*READING_KEY)
        .agg(max_by(struct(*value_columns), "change_id").alias("last"))
        .select(*READING_KEY, "last.*")
    )


def apply_changes(observations: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Remove all rows for each changed reading, then add one row per insert or update.

    Materialize ``net_changes`` first so that adaptive query execution can split skewed keys.
    """
    unchanged = observations.join(
        net_changes.select(*READING_KEY), READING_KEY, "left_anti"
    )
    upserts = net_changes.filter(col("change_type") != "delete")
    return unchanged.select(*OBSERVATION_COLUMNS).union(
        upserts.select(*OBSERVATION_COLUMNS)
    )


def deduplicate_readings(observations: DataFrame) -> DataFrame:
    """Return one row per reading key, with the original row count in ``copies``.

    Prefers non-null values, then unflagged rows, then the latest file, then the largest value.
    Flags and observation time break remaining ties, so the result is independent of row order.

    Most readings have no duplicates, so partial aggregation would sort them twice without reducing
    the shuffle. Rows are counted first, and only station-months too large for one task are
    aggregated before the shuffle.
    """
    month_hash = F.hash("station_id", substring("date_str", 1, 6))
    df = observations.filter(has_reading_key()).withColumn("_month", month_hash)
    count = col("count")
    skewed_keys_agg = collect_list(
        when(count > partitioning.ROWS_PER_TASK, col("_month"))
    )
    total_rows, skewed_keys = (
        df.groupBy("_month").count().agg(F.sum(count), skewed_keys_agg).first()
    )
    num_partitions = partitioning.estimate_task_count(df.sparkSession, total_rows or 0)
    if not skewed_keys:
        return _select_preferred_rows(df.repartition(num_partitions, "_month"))
    is_skewed = col("_month").isin(skewed_keys)
    non_skewed = df.filter(~is_skewed).repartition(num_partitions, "_month")
    return _select_preferred_rows(non_skewed).union(
        _select_preferred_rows(df.filter(is_skewed))
    )


def _select_preferred_rows(df: DataFrame) -> DataFrame:
    value = col("obs_value")
    sort_key = struct(
        value.isNull(),
        col("q_flag").isNotNull(),
        -col("file_year").cast("long"),
        ~isnan(value),
        -value,
        *["s_flag", "obs_time", "m_flag", "q_flag", "obs_value", "file_year"],
    )
    value_columns = [f"best.{name}" for name in (*OBSERVATION_COLUMNS[3:], "file_year")]
    return (
        df.groupBy("_month", *READING_KEY)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("copies"))
        .select(*READING_KEY, *value_columns, "copies")
    )


def build_revision_history(changes: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each valid change with its ``version_no``, ``previous_value`` and ``replaced_by``.

    The feed can be heavily skewed towards one reading, so a reading's changes are not sorted in a
    single task. They are numbered within blocks of change ids, and a second window runs over one
    summary row per block. The block size is the square root of the id range, which bounds the
    partition size of both windows.
    """
    columns = ["change_id", *READING_KEY, "change_type", "obs_value", "received_at"]
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    block_size = math.isqrt(max_id - min_id) + 1 if min_id is not None else 1
    block_key = [*READING_KEY, "block"]
    block_window = Window.partitionBy(*block_key).orderBy("change_id")
    value_after = when(col("change_type") != "delete", col("obs_value"))
    versions = (
        changes.filter(is_valid_change())
        .select(*columns)
        .distinct()
        .withColumns(
            {"block": expr(f"change_id div {block_size}"), "value_after": value_after}
        )
    )

    reading_window = Window.partitionBy(*READING_KEY).orderBy("block")
    version_offset = F.sum("size").over(reading_window) - col("size")
    initial_value = when(
        version_offset > 0, lag("last_value").over(reading_window)
    ).otherwise(col("stored"))
    block_summaries = (
        versions.groupBy(*block_key)
        .agg(
            F.count("*").alias("size"),
            F.min("change_id").alias("first_id"),
            max_by("value_after", "change_id").alias("last_value"),
        )
        .join(_get_stored_values(observations, changes), READING_KEY, "left")
        .select(
            *block_key,
            version_offset.alias("earlier"),
            initial_value.alias("carried"),
            lead("first_id").over(reading_window).alias("next_id"),
        )
    )

    row_number = F.row_number().over(block_window)
    previous_value = when(
        row_number > 1, lag("value_after").over(block_window)
    ).otherwise(col("carried"))
    return versions.join(block_summaries, block_key).select(
        *columns,
        (col("earlier") + row_number).cast("int").alias("version_no"),
        previous_value.alias("previous_value"),
        coalesce(lead("change_id").over(block_window), "next_id").alias("replaced_by"),
    )


def _get_stored_values(observations: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the maximum ``stored`` value per changed reading, plus Bloom filter false positives."""
    candidates = bloom_prefilter(observations, changes, READING_KEY)
    return candidates.groupBy(*READING_KEY).agg(F.max("obs_value").alias("stored"))


def is_valid_listing() -> Column:
    """Return whether a parsed catalogue line has a well-formed id and a non-empty name."""
    return matches_fully(col("station_id"), "[A-Z0-9]{11}") & (
        col("station_name") != ""
    )


def upsert_listings(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the station catalogue, returning one row per station id.

    Uses the station's last line in ``updates``, falling back to its first stored listing.
    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or ``retained``.
    """
    value_columns = [name for name in STATION_COLUMNS if name != "station_id"]
    existing = deduplicate_listings(stations, LISTING_DETAILS).select(
        "station_id", struct(*value_columns).alias("old")
    )
    incoming = updates.groupBy("station_id").agg(
        max_by(struct(*value_columns), "line_id").alias("new")
    )
    old, new = col("old"), col("new")
    tracked_values = [
        array(*[listing[name] for name in LISTING_DETAILS]) for listing in (old, new)
    ]
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(tracked_values[0] == tracked_values[1], "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, "station_id", "full")
        .select(
            "station_id", coalesce(new, old).alias("listing"), outcome.alias("outcome")
        )
        .select("station_id", "listing.*", "outcome")
    )
