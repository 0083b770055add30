"""Station climate normals, and daily and monthly anomalies relative to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    bit_count,
    col,
    collect_list,
    cos,
    element_at,
    explode,
    expr,
    flatten,
    hypot,
    lit,
    month,
    sin,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from isotherm.functions.dates import day_of_leap_year, season_angle
from isotherm.functions.evaluation import bind_once, with_pushdown_barrier
from isotherm.functions.numbers import from_tenths
from isotherm.functions.windows import sliding_count, sliding_mean
from isotherm.operators.readings import (
    explode_days,
    monthly_means,
    station_days,
    station_months,
)
from isotherm.operators.regression import fit_plane

MIN_YEARS_FOR_NORMAL = 3
DAYS_IN_LEAP_YEAR = 366


def monthly_normals(
    observations: DataFrame, min_years: int = MIN_YEARS_FOR_NORMAL
) -> DataFrame:
    """Return the mean, stddev, min and max of monthly means per station and calendar month."""
    return (
        monthly_means(observations)
        .groupBy("station_id", month("month_start").alias("obs_month"))
        .agg(
            F.count("*").alias("year_count"),
            avg("mean_tmp").alias("normal_tmp"),
            stddev_samp("mean_tmp").alias("stddev_tmp"),
            F.min("mean_tmp").alias("coldest_tmp"),
            F.max("mean_tmp").alias("warmest_tmp"),
        )
        .filter(col("year_count") >= min_years)
    )


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Return monthly means with their ``anomaly`` (mean minus normal), partitioned by station."""
    month_window = Window.partitionBy("station_id", month("month_start"))
    return (
        monthly_means(observations)
        .repartition("station_id")
        .select(
            "*",
            F.count("*").over(month_window).alias("year_count"),
            (col("mean_tmp") - avg("mean_tmp").over(month_window)).alias("anomaly"),
        )
        .filter(col("year_count") >= MIN_YEARS_FOR_NORMAL)
    )


def daily_anomalies(
    observations: DataFrame, half_window: int = 7, min_peers: int = 30
) -> DataFrame:
    """Return each day's anomaly from the station's all-year mean within ``half_window`` days."""
    # Duplicate days near the year boundary at the opposite end so the window wraps around.
    day = col("day")
    window_positions = (
        when(day <= half_window, array(day, day + DAYS_IN_LEAP_YEAR))
        .when(
            day > DAYS_IN_LEAP_YEAR - half_window, array(day, day - DAYS_IN_LEAP_YEAR)
        )
        .otherwise(array(day))
    )
    window_args = (
        "tenths",
        Window.partitionBy("station_id").orderBy("place"),
        -half_window,
        half_window,
    )
    return (
        station_days(observations)
        .withColumn("day", day_of_leap_year("obs_date"))
        .withColumn("place", explode(window_positions))
        .withColumns(
            {
                "peer_count": sliding_count(*window_args),
                "normal": sliding_mean(*window_args),
            }
        )
        .filter((col("place") == day) & (col("peer_count") >= min_peers))
        .select(
            "station_id",
            "obs_date",
            from_tenths("tenths").alias("tmp"),
            "peer_count",
            from_tenths("normal").alias("normal_tmp"),
            from_tenths(col("tenths") - col("normal")).alias("anomaly_tmp"),
        )
    )


def clipped_climatology(
    observations: DataFrame, sigmas: float = 3, min_days: int = 20
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation per station and calendar month.

    Quality flags are ignored. Values beyond ``sigmas`` standard deviations are removed iteratively
    until convergence. Each group has at most 31 values per year of data, so it is clipped as an
    array in a single row. This takes one shuffle regardless of the number of iterations.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping closer than one standard deviation could discard every value"
        )
    sorted_values = sort_array(array_compact(flatten(collect_list("days"))))
    samples = (
        station_months(observations, keep_flagged=True)
        .groupBy("station_id", month("month_start").alias("obs_month"))
        .agg(sorted_values.alias("pool"))
        .filter(size("pool") >= min_days)
    )

    def clip_outliers(state: Column, _: Column) -> Column:
        inliers = F.filter(
            state["kept"], lambda value: _is_within_sigma_limit(value, state, sigmas)
        )
        next_state = bind_once(
            inliers, lambda values: _build_clipping_state(values, sigmas)
        )
        return when(state["settled"], state).otherwise(next_state)

    # Every iteration but the last removes a value, so the array length bounds the iteration count.
    final_state = aggregate(
        "pool", _build_clipping_state(col("pool"), sigmas), clip_outliers
    )
    inliers = col("end.kept")
    total = col("end.total")
    count = size(inliers).cast("long")
    variance = try_divide(col("end.squares") - total * total / count, count - 1)
    return samples.withColumn("end", with_pushdown_barrier(final_state)).select(
        "station_id",
        "obs_month",
        count.alias("kept_days"),
        (size("pool") - count).alias("discarded_days"),
        from_tenths(inliers[0] + total / count).alias("mean_tmp"),
        from_tenths(sqrt(variance)).alias("stddev_tmp"),
    )


def _build_clipping_state(values: Column, sigmas: float) -> Column:
    """Build a struct of the sorted values, sums relative to the first, and a convergence flag."""
    zero = lit(0.0)
    first = values[0]
    last = element_at(values, -1)
    total = aggregate(values, zero, lambda acc, x: acc + (x - first))
    sum_squares = aggregate(
        values, zero, lambda acc, x: acc + (x - first) * (x - first)
    )

    def add_convergence_flag(state: Column) -> Column:
        converged = _is_within_sigma_limit(
            first, state, sigmas
        ) & _is_within_sigma_limit(last, state, sigmas)
        return state.withField("settled", converged)

    state = struct(
        values.alias("kept"), total.alias("total"), sum_squares.alias("squares")
    )
    return bind_once(state, add_convergence_flag)


def _is_within_sigma_limit(value: Column, state: Column, sigmas: float) -> Column:
    """Check the sigma limit without division, so integer tenths exactly on the limit are kept."""
    count = size(state["kept"])
    total = state["total"]
    scaled_deviation = count * (value - state["kept"][0]) - total
    scaled_variance = count * (count * state["squares"] - total * total)
    return (
        scaled_deviation * scaled_deviation * (count - 1) <= sigmas**2 * scaled_variance
    )


def seasonal_cycle(observations: DataFrame) -> DataFrame:
    """Fit an annual harmonic by least squares for each station with data in all twelve months."""
    angle = season_angle("obs_date")
    distinct_months = bit_count(expr("bit_or(shiftleft(1, month(month_start)))"))
    fits = fit_plane(
        explode_days(station_months(observations)),
        ["station_id"],
        from_tenths("tenths"),
        cos(angle),
        sin(angle),
        also=[F.count("*").alias("day_count"), distinct_months.alias("months_seen")],
    )
    return fits.filter("months_seen = 12").select(
        "station_id",
        "day_count",
        col("intercept").alias("base_tmp"),
        col("first_slope").alias("cos_term"),
        col("second_slope").alias("sin_term"),
        hypot("first_slope", "second_slope").alias("amplitude"),
        "rmse",
    )
