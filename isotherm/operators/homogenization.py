"""Pairwise homogenization: remove non-climatic shifts from monthly station series.

Nearby stations share weather and climate signals, which cancel out in their difference series;
station relocations and instrument changes do not. Each iteration finds the most likely change point
in every station's weighted mean difference series. The break is attributed to the station only if
most individual neighbours confirm it, and earlier months are then adjusted to the later level.
Adjusted stations are better references, so iteration continues until no breaks are detected. The
approach follows Menne and Williams, "Homogenization of Temperature Series via Pairwise
Comparisons" (2009).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_intersect,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    month,
    months_between,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from isotherm.errors import ConvergenceError
from isotherm.frames import create_small_dataframe
from isotherm.operators.neighbours import nearest_eligible_neighbours
from isotherm.operators.stations import station_positions
from isotherm.operators.trends import find_change_point
from isotherm.workspace import materialize, release

PAIR = ["station_id", "neighbour_id"]
BREAK_SCHEMA = "station_id string, break_month date, shift double"

# One neighbour can reveal a shift, but a second is needed to attribute it to a station.
MIN_NEIGHBOURS = 2

# Twelve calendar-month means and the shift are fitted to each difference series.
FITTED_PARAMETERS = 13

# Variance floor for monthly differences, in degrees squared. Prevents a neighbour that duplicates
# the station's data from dominating the weighted mean.
MIN_VARIANCE = 0.04

# A break may be detected again after its neighbours are adjusted. This many detections of the same
# break indicate oscillation.
CIRCLING = 5


@dataclass(frozen=True)
class HomogenizationSettings:
    """Settings for neighbour selection and break detection."""

    neighbours: int = 8
    radius_km: float = 2000
    min_months: int = 36
    min_side: int = 6
    min_shift: float = 0.3
    # F statistic threshold for the best split; independent noise exceeds it in < 0.1% of series.
    critical_value: float = 22


def homogenize(
    means: DataFrame,
    stations: DataFrame,
    settings: HomogenizationSettings = HomogenizationSettings(),
) -> DataFrame:
    """Return every monthly mean with its ``adjustment_tmp`` and ``adjusted_tmp``.

    ``is_break`` marks the first month after a shift. ``checked`` is false for stations with too few
    months or neighbours to compare; these are returned unadjusted. Checked stations have no
    remaining breaks. Raises ``ConvergenceError`` if the adjustments oscillate.
    """
    means = materialize(means)
    differences = materialize(
        _compute_pair_differences(
            means, _find_neighbour_pairs(means, stations, settings)
        )
    )
    breaks = _detect_all_breaks(differences, settings)
    has_min_months = count_distinct("month_start") >= settings.min_months
    check_status = differences.groupBy("station_id").agg(
        has_min_months.alias("checked")
    )
    return (
        means.join(_collect_breaks(breaks, "station_id", "own"), "station_id", "left")
        .join(check_status, "station_id", "left")
        .withColumn("adjustment_tmp", _cumulative_adjustment("own"))
        .select(
            "station_id",
            "month_start",
            "mean_tmp",
            "adjustment_tmp",
            (col("mean_tmp") + col("adjustment_tmp")).alias("adjusted_tmp"),
            array_contains("own.break_month", col("month_start")).alias("is_break"),
            "checked",
        )
        .fillna(False)
    )


def _find_neighbour_pairs(
    means: DataFrame, stations: DataFrame, settings: HomogenizationSettings
) -> DataFrame:
    """Find each station's nearest neighbours among those with enough overlapping months."""
    coverage = means.groupBy("station_id").agg(
        collect_set("month_start").alias("months")
    )
    eligible_stations = coverage.filter(size("months") >= settings.min_months)

    def has_min_overlap(neighbour: Column) -> Column:
        return size(array_intersect("months", neighbour.months)) >= settings.min_months

    positions = station_positions(stations).join(eligible_stations, "station_id")
    return nearest_eligible_neighbours(
        positions, has_min_overlap, settings.neighbours, settings.radius_km
    )


def _compute_pair_differences(means: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute station-minus-neighbour differences for months with enough neighbours."""
    neighbour_means = means.select(
        col("station_id").alias("neighbour_id"),
        "month_start",
        col("mean_tmp").alias("theirs"),
    )
    difference = col("mean_tmp") - col("theirs")
    return (
        pairs.join(neighbour_means, "neighbour_id")
        .join(means, ["station_id", "month_start"])
        .select(*PAIR, "month_start", difference.alias("difference"))
        .repartition("station_id")
        .withColumn(
            "others", count("*").over(Window.partitionBy("station_id", "month_start"))
        )
        .filter(col("others") >= MIN_NEIGHBOURS)
        .drop("others")
    )


def _detect_all_breaks(
    differences: DataFrame, settings: HomogenizationSettings
) -> DataFrame:
    """Iteratively detect and adjust for breaks until none remain, and return them.

    Only the breaks are materialized between iterations. Each iteration rechecks only the stations
    where the previous one detected a break, and those that have such a station as a neighbour.
    """
    breaks = create_small_dataframe(differences.sparkSession, [], BREAK_SCHEMA)
    correction_count = 0
    pairs = materialize(differences.select(PAIR).distinct())
    new_breaks = materialize(_find_breaks(_without(breaks, differences), settings))
    while not new_breaks.isEmpty():
        accepted = _keep_strongest_local_breaks(new_breaks, settings).select(
            breaks.columns
        )
        stale_dfs = [new_breaks, breaks]
        breaks = materialize(breaks.union(accepted))
        previous_count = correction_count
        correction_count = _count_corrections(breaks)
        if correction_count == previous_count:
            raise ConvergenceError(
                f"Corrections keep undoing each other, as at {new_breaks.first()}"
            )
        shifted_ids = new_breaks.select("station_id")
        affected_pairs = pairs.join(
            shifted_ids.toDF("neighbour_id"), "neighbour_id", "left_semi"
        )
        to_recheck = differences.join(
            shifted_ids.union(affected_pairs.select("station_id")),
            "station_id",
            "left_semi",
        )
        new_breaks = materialize(_find_breaks(_without(breaks, to_recheck), settings))
        release(*stale_dfs)
    return breaks


def _count_corrections(breaks: DataFrame) -> int:
    """Count corrections so far, capped at ``CIRCLING`` per station-month to bound the total."""
    break_counts = breaks.groupBy("station_id", "break_month").count()
    return break_counts.agg(F.sum(least("count", lit(CIRCLING)))).first()[0]


def _collect_breaks(breaks: DataFrame, key: str, name: str) -> DataFrame:
    """Collect each station's breaks (at most one per iteration) into a sorted array."""
    sorted_breaks = sort_array(collect_list(struct("break_month", "shift")))
    return breaks.groupBy(col("station_id").alias(key)).agg(sorted_breaks.alias(name))


def _cumulative_adjustment(breaks_column: str) -> Column:
    """Return the sum of all later shifts, which adjusts a month to its station's latest level."""

    def add_shift(acc: Column, change_point: Column) -> Column:
        return acc + when(
            change_point.break_month > col("month_start"), change_point.shift
        ).otherwise(0.0)

    return zeroifnull(aggregate(breaks_column, lit(0.0), add_shift))


def _without(breaks: DataFrame, differences: DataFrame) -> DataFrame:
    """Return the differences adjusted for both stations' breaks, partitioned by station."""
    neighbour_breaks = _collect_breaks(breaks, "neighbour_id", "theirs").hint(
        "rebalance"
    )
    return (
        differences.join(neighbour_breaks, "neighbour_id", "left")
        .repartition("station_id")
        .join(_collect_breaks(breaks, "station_id", "own"), "station_id", "left")
        .withColumn(
            "difference",
            col("difference")
            + _cumulative_adjustment("own")
            - _cumulative_adjustment("theirs"),
        )
        .drop("own", "theirs")
    )


def _find_breaks(differences: DataFrame, settings: HomogenizationSettings) -> DataFrame:
    """Return each station's most likely break, if significant and confirmed by most neighbours."""
    anomaly = col("anomaly")
    month_window = Window.partitionBy(*PAIR, month("month_start"))
    pair_window = Window.partitionBy(*PAIR)
    # Estimate each pair's noise variance from first differences, which are robust to level shifts.
    noise_variance = greatest(
        avg(F.pow("step", 2)).over(pair_window) / 2, lit(MIN_VARIANCE)
    )
    anomalies = (
        differences.withColumn(
            "anomaly", col("difference") - avg("difference").over(month_window)
        )
        .withColumn(
            "step", anomaly - lag(anomaly).over(pair_window.orderBy("month_start"))
        )
        .withColumn("weight", 1 / noise_variance)
    )
    composite = anomalies.groupBy("station_id", "month_start").agg(
        (F.sum(anomaly * col("weight")) / F.sum("weight")).alias("anomaly")
    )
    residual_variance = try_divide(
        col("total") - col("explained"), col("month_count") - FITTED_PARAMETERS
    )
    candidates = (
        find_change_point(composite, ["station_id"], "anomaly", settings.min_side)
        .withColumn(
            "strength",
            col("explained") / greatest(residual_variance, lit(MIN_VARIANCE)),
        )
        .filter(col("month_count") >= settings.min_months)
        .filter(col("strength") >= settings.critical_value)
        .filter(F.abs("shift") >= settings.min_shift)
        .select(
            "station_id", col("month_start").alias("break_month"), "shift", "strength"
        )
    )

    is_after_break = col("month_start") >= col("break_month")
    pair_shift = avg(when(is_after_break, anomaly)) - avg(
        when(~is_after_break, anomaly)
    )
    return (
        anomalies.join(candidates, "station_id")
        .groupBy(*candidates.columns, "neighbour_id")
        .agg(pair_shift.alias("seen"))
        .groupBy(*candidates.columns)
        .agg(
            count("seen").alias("voters"),
            count_if(try_divide("seen", "shift") >= 0.5).alias("votes"),
            collect_list("neighbour_id").alias("neighbours"),
        )
        .filter((col("votes") >= MIN_NEIGHBOURS) & (2 * col("votes") > col("voters")))
    )


def _keep_strongest_local_breaks(
    candidates: DataFrame, settings: HomogenizationSettings
) -> DataFrame:
    """Skip a break for this iteration if a neighbour has a stronger one at about the same time."""
    neighbour_pairs = candidates.withColumn(
        "neighbour_id", explode("neighbours")
    ).alias("own")
    months_apart = F.abs(months_between("own.break_month", "other.break_month"))
    weaker_breaks = (
        neighbour_pairs.join(
            candidates.alias("other"),
            col("own.neighbour_id") == col("other.station_id"),
        )
        .filter(months_apart < settings.min_side)
        .filter("(own.strength, own.station_id) < (other.strength, other.station_id)")
        .select("own.station_id")
    )
    return candidates.join(weaker_breaks, "station_id", "left_anti")
