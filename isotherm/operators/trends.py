"""Long-term change: station trends and change points, and national and global time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    cos,
    count,
    desc,
    flatten,
    lit,
    month,
    radians,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    year,
)

from isotherm.functions.geo import cell_edge
from isotherm.functions.numbers import TIE_DECIMALS, sorted_median
from isotherm.functions.text import extract_country_code
from isotherm.operators.climatology import monthly_anomalies
from isotherm.operators.joins import fits_broadcast
from isotherm.operators.ranking import top_per_group
from isotherm.operators.readings import monthly_means
from isotherm.operators.stations import station_positions
from isotherm.workspace import materialize


def warming_trends(observations: DataFrame, min_slopes: int = 24) -> DataFrame:
    """Compute each station's trend in degrees per decade with the seasonal Theil-Sen estimator.

    The trend is the median pairwise slope between means of the same calendar month in different
    years. Slopes are built in arrays whose size depends only on the number of years on record.
    """

    def pairwise_slopes(later: Column, index: Column) -> Column:
        return transform(
            F.slice("years", 1, index),
            lambda earlier: (later.mean_tmp - earlier.mean_tmp)
            / (later.year - earlier.year),
        )

    monthly_slopes = (
        monthly_means(observations)
        .withColumn("year", year("month_start"))
        .repartition("station_id")
        .groupBy("station_id", month("month_start"))
        .agg(sort_array(collect_list(struct("year", "mean_tmp"))).alias("years"))
        .filter(size("years") > 1)
        .withColumn("slopes", flatten(transform("years", pairwise_slopes)))
    )
    station_slopes = monthly_slopes.groupBy("station_id").agg(
        F.sum(size("slopes")).alias("slope_count"),
        F.min(array_min("years.year")).alias("first_year"),
        F.max(array_max("years.year")).alias("last_year"),
        sort_array(flatten(collect_list("slopes"))).alias("slopes"),
    )
    return (
        station_slopes.filter(col("slope_count") >= min_slopes)
        .withColumn("trend_per_decade", 10 * sorted_median("slopes"))
        .drop("slopes")
    )


def find_change_point(
    series: DataFrame, keys: Sequence[str], value_col: str, min_segment_size: int
) -> DataFrame:
    """Find the best mean-shift change point in each monthly series, taking the earliest on a tie.

    Returns the first row after the split, with the series' ``month_count``, the ``shift`` from the
    earlier to the later mean, and the ``explained`` and ``total`` sums of squares.
    """
    series_window = Window.partitionBy(*keys).orderBy("month_start")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = series.withColumns(
        {
            "month_count": count("*").over(series_window),
            "total": var_pop(value_col).over(series_window)
            * count("*").over(series_window),
            "_sum": F.sum(value_col).over(series_window),
            "_before": count("*").over(preceding_window),
            "_sum_before": F.sum(value_col).over(preceding_window),
        }
    )
    n_before = col("_before")
    n_after = col("month_count") - col("_before")
    shift = (col("_sum") - col("_sum_before")) / n_after - col("_sum_before") / n_before
    score = shift * shift * n_before * n_after
    splits = sums.filter(
        (n_before >= min_segment_size) & (n_after >= min_segment_size)
    ).withColumns({"shift": shift, "explained": score / col("month_count")})
    best_splits = top_per_group(
        splits, keys, [desc(F.round(score, TIE_DECIMALS)), "month_start"], 1
    )
    return best_splits.drop("_sum", "_before", "_sum_before", "place")


def break_points(
    observations: DataFrame, min_months: int = 24, min_segment_size: int = 6
) -> DataFrame:
    """Find the most likely level shift in each station's monthly anomalies."""
    return (
        find_change_point(
            monthly_anomalies(observations), ["station_id"], "anomaly", min_segment_size
        )
        .filter(col("month_count") >= min_months)
        .select(
            "station_id",
            "month_count",
            col("month_start").alias("break_month"),
            col("shift").alias("shift_tmp"),
        )
    )


def global_anomalies(
    observations: DataFrame, stations: DataFrame, degrees: int = 5
) -> DataFrame:
    """Compute the global monthly anomaly as the area-weighted mean of grid cell averages."""
    cells = (
        monthly_anomalies(observations)
        .join(station_positions(stations), "station_id")
        .groupBy(
            "month_start",
            cell_edge("lat", degrees).alias("south"),
            cell_edge("lon", degrees),
        )
        .agg(avg("anomaly").alias("anomaly"), count("*").alias("station_count"))
    )
    area_weight = F.abs(cos(radians(col("south") + degrees / 2)))
    return cells.groupBy("month_start").agg(
        (F.sum(col("anomaly") * area_weight) / F.sum(area_weight)).alias("anomaly_tmp"),
        count("*").alias("cell_count"),
        F.sum("station_count").alias("station_count"),
    )


def national_series(observations: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each country's monthly level, corrected for bias from stations opening and closing.

    A monthly mean is modelled as a country level plus a station offset, and the two are estimated
    alternately. The means stay partitioned by station, so a large country is spread over all tasks,
    and only the levels (one per country and month) are exchanged between iterations.
    """
    keys = ["country_code", "month_start"]
    means = materialize(
        monthly_means(observations).withColumn("country_code", extract_country_code())
    )
    by_station = means.repartition("station_id")

    def estimate_levels(df: DataFrame, offset: Column) -> DataFrame:
        return (
            df.withColumn("offset", offset)
            .groupBy(*keys)
            .agg(
                count("*").alias("station_count"),
                avg("mean_tmp").alias("plain_tmp"),
                avg(col("mean_tmp") - col("offset")).alias("level_tmp"),
            )
        )

    levels = estimate_levels(means, lit(0.0))
    join_strategy = "broadcast" if fits_broadcast(levels) else "merge"
    offset = avg(col("mean_tmp") - col("level_tmp")).over(
        Window.partitionBy("station_id")
    )
    for _ in range(iterations - 1):
        previous_levels = levels.select(*keys, "level_tmp").hint(join_strategy)
        levels = estimate_levels(by_station.join(previous_levels, keys), offset)
    return levels
