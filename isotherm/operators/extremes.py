"""Heat waves, record highs, and annual temperature and precipitation indices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    flatten,
    inline,
    lag,
    month,
    size,
    sort_array,
    struct,
    when,
    year,
)

from isotherm.functions.numbers import from_tenths
from isotherm.operators.readings import (
    pivot_daily_elements,
    station_days,
    station_months,
)
from isotherm.operators.series import find_consecutive_runs

HOT_DAY_DEGREES = 35

# Thresholds of the standard climate indices, in tenths of a degree or millimetre.
SUMMER_DAY_TENTHS = 250
TROPICAL_NIGHT_TENTHS = 200
FREEZING_TENTHS = 0
WET_DAY_TENTHS = 10


def heat_waves(
    observations: DataFrame, threshold: float = HOT_DAY_DEGREES, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with highs >= ``threshold`` degrees."""
    hot_days = station_days(observations, ["TMAX"]).filter(
        from_tenths("tenths") >= threshold
    )
    peak_date = F.min(struct(-col("tenths"), "obs_date"))["obs_date"]
    peak = from_tenths(F.max("tenths"))
    runs = find_consecutive_runs(
        hot_days, ["station_id"], peak.alias("peak_tmp"), peak_date.alias("peak_date")
    )
    return runs.filter(col("day_count") >= min_days)


def record_highs(observations: DataFrame, min_history: int = 30) -> DataFrame:
    """Return days whose high exceeds the station's previous record for that calendar month."""
    history_window = (
        Window.partitionBy("station_id", "obs_month")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # After filtering to record-setting days, the preceding row holds the previous record.
    records = (
        station_days(observations, ["TMAX"])
        .withColumn("obs_month", month("month_start"))
        .withColumns(
            {
                "known": count("*").over(history_window),
                "old": F.max("tenths").over(history_window),
            }
        )
        .filter("old IS NULL OR tenths > old")
        .withColumn("old_record_date", F.max("obs_date").over(history_window))
    )
    return records.filter(col("known") >= min_history).select(
        "station_id",
        "obs_date",
        from_tenths("tenths").alias("tmp"),
        from_tenths("old").alias("old_record_tmp"),
        "old_record_date",
    )


def temperature_indices(observations: DataFrame) -> DataFrame:
    """Return threshold day counts, extremes and the mean diurnal range per station and year."""
    tmax, tmin = col("tmax"), col("tmin")
    return (
        pivot_daily_elements(observations, ["TMAX", "TMIN"])
        .groupBy("station_id", year("obs_date").alias("obs_year"))
        .agg(
            count_if(tmax > SUMMER_DAY_TENTHS).alias("summer_days"),
            count_if(tmax < FREEZING_TENTHS).alias("ice_days"),
            count_if(tmin > TROPICAL_NIGHT_TENTHS).alias("tropical_nights"),
            count_if(tmin < FREEZING_TENTHS).alias("frost_days"),
            from_tenths(F.max(tmax)).alias("highest_tmax"),
            from_tenths(F.min(tmin)).alias("lowest_tmin"),
            from_tenths(avg(when(tmax >= tmin, tmax - tmin))).alias("mean_range"),
        )
    )


def rainfall_indices(observations: DataFrame) -> DataFrame:
    """Return total rainfall, 1- and 5-day maxima and longest wet/dry spells per station-year."""
    year_window = Window.partitionBy("station_id", "obs_year").orderBy("obs_date")
    is_wet = col("tenths") >= WET_DAY_TENTHS

    def is_consecutive(lag_days: int) -> Column:
        return (
            datediff("obs_date", lag("obs_date", lag_days).over(year_window))
            == lag_days
        )

    def get_longest_spell(condition: Column) -> Column:
        length = datediff("obs_date", "spell_start") + 1
        return F.max(when(condition, length).otherwise(0)).cast("long")

    five_day_total = when(
        is_consecutive(4), F.sum("tenths").over(year_window.rowsBetween(-4, 0))
    )
    continues_spell = is_consecutive(1) & (lag(is_wet).over(year_window) == is_wet)
    new_spell_date = when(continues_spell, None).otherwise(col("obs_date"))
    return (
        station_days(observations, ["PRCP"])
        .withColumn("obs_year", year("month_start"))
        .withColumns({"five_days": five_day_total, "opens_spell": new_spell_date})
        .withColumn("spell_start", F.max("opens_spell").over(year_window))
        .groupBy("station_id", "obs_year")
        .agg(
            count("*").alias("day_count"),
            count_if(is_wet).alias("wet_days"),
            from_tenths(F.sum("tenths")).alias("total_mm"),
            from_tenths(F.max("tenths")).alias("max_1day_mm"),
            from_tenths(F.max("five_days")).alias("max_5day_mm"),
            get_longest_spell(~is_wet).alias("longest_dry_spell"),
            get_longest_spell(is_wet).alias("longest_wet_spell"),
        )
    )


def warm_and_cold_days(observations: DataFrame, min_sample_size: int = 60) -> DataFrame:
    """Count days per station-year outside their calendar month's exact 10th-90th percentiles."""
    samples = (
        station_months(observations)
        .withColumns({"days": array_compact("days"), "obs_year": year("month_start")})
        .repartition("station_id")
        .groupBy("station_id", month("month_start"))
        .agg(collect_list(struct("obs_year", "days")).alias("years"))
        .withColumn("pool", sort_array(flatten("years.days")))
        .filter(size("pool") >= min_sample_size)
    )

    def get_decile(n: int) -> Column:
        return element_at("pool", ceil(size("pool") * n / 10).cast("int"))

    return (
        samples.withColumns({"low": get_decile(1), "high": get_decile(9)})
        .select("station_id", "low", "high", inline("years"))
        .withColumn("tenths", explode("days"))
        .groupBy("station_id", "obs_year")
        .agg(
            count("*").alias("day_count"),
            count_if(col("tenths") > col("high")).alias("warm_days"),
            count_if(col("tenths") < col("low")).alias("cold_days"),
        )
    )
