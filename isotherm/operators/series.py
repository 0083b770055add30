"""Operations on each station's daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    make_date,
    nvl2,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)

from isotherm.functions.numbers import from_tenths
from isotherm.functions.windows import sliding_count, sliding_mean
from isotherm.operators.readings import explode_days, months_by_station, station_days
from isotherm.operators.stations import station_positions


def find_consecutive_runs(
    days: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive dates that share ``keys``."""
    # Gaps and islands: the date minus the row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return (
        days.withColumn("run", unix_date("obs_date") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("day_count"),
            *aggregates,
        )
        .drop("run")
    )


def rolling_means(
    observations: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return daily temperatures with a trailing mean for each window size, in calendar days."""
    window = Window.partitionBy("station_id").orderBy("day")
    columns = []
    for size in window_sizes:
        window_args = ("tenths", window, 1 - size, 0)
        columns.append(from_tenths(sliding_mean(*window_args)).alias(f"mean_{size}d"))
        columns.append(sliding_count(*window_args).alias(f"days_{size}d"))
    days = station_days(observations).withColumn("day", unix_date("obs_date"))
    return days.select(
        "station_id", "obs_date", from_tenths("tenths").alias("tmp"), *columns
    )


def fill_gaps(observations: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return daily temperatures, linearly interpolating gaps of up to ``max_gap`` days."""
    window = Window.partitionBy("station_id").orderBy("obs_date")
    days_to_next = datediff(lead("obs_date").over(window), "obs_date")
    delta = zeroifnull(lead("tenths").over(window) - col("tenths"))
    step, steps = col("step"), col("steps")
    return (
        station_days(observations)
        .withColumns(
            {
                "steps": when(days_to_next <= max_gap + 1, days_to_next).otherwise(1),
                "rise": delta,
            }
        )
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "station_id",
            date_add("obs_date", step).alias("obs_date"),
            from_tenths(col("tenths") + col("rise") * step / steps).alias("tmp"),
            (step > 0).alias("filled"),
        )
    )


def degree_days(observations: DataFrame, base: float = 18) -> DataFrame:
    """Compute monthly heating and cooling degree days, with year-to-date totals."""
    excess = col("tenths") - base * 10
    months = (
        station_days(observations)
        .groupBy("station_id", "month_start")
        .agg(
            count("*").alias("day_count"),
            F.sum(greatest(lit(0.0), -excess)).alias("below"),
            F.sum(greatest(lit(0.0), excess)).alias("above"),
        )
        .withColumn("year", year("month_start"))
    )
    ytd_window = Window.partitionBy("station_id", "year").orderBy("month_start")
    return months.select(
        "station_id",
        "month_start",
        "day_count",
        from_tenths("below").alias("heating"),
        from_tenths("above").alias("cooling"),
        from_tenths(F.sum("below").over(ytd_window)).alias("heating_to_date"),
        from_tenths(F.sum("above").over(ytd_window)).alias("cooling_to_date"),
    )


def growing_seasons(
    observations: DataFrame,
    stations: DataFrame,
    base: float = 5,
    spell_days: int = 6,
    min_days: int = 300,
) -> DataFrame:
    """Find each station's growing season for years with at least ``min_days`` daily means.

    The season starts with the first ``spell_days`` consecutive days above ``base`` degrees. It ends
    before the first such spell below ``base`` that begins after both the season start and mid-year,
    or otherwise at year end. If the data has neither that spell nor the year's last day, the end
    date and length are null. In the southern hemisphere the year runs from July to June and is
    labelled by its starting year.
    """
    first_month = when(col("lat") < 0, 7).otherwise(1)
    season_year = year(add_months("month_start", 1 - first_month))
    months = (
        months_by_station(observations)
        .join(station_positions(stations), "station_id")
        .withColumn("year_start", make_date(season_year, first_month, lit(1)))
    )
    year_window = Window.partitionBy("station_id", "year_start").orderBy("obs_date")
    spell_window = year_window.rowsBetween(0, spell_days - 1)
    day = col("obs_date")
    is_consecutive = (
        datediff(lead(day, spell_days - 1).over(year_window), day) == spell_days - 1
    )
    ends_season = (
        col("cold") & (day > col("opened")) & (day >= add_months("year_start", 6))
    )
    next_year = add_months("year_start", 12)
    year_end_fallback = when(date_add(F.max(day), 1) == next_year, next_year)
    season_end = coalesce(F.min(when(ends_season, day)), year_end_fallback)
    return (
        explode_days(months)
        .withColumn(
            "warm", is_consecutive & (F.min("tenths").over(spell_window) > base * 10)
        )
        .withColumn(
            "cold", is_consecutive & (F.max("tenths").over(spell_window) < base * 10)
        )
        .withColumn("opened", F.min(when(col("warm"), day)).over(year_window))
        .groupBy("station_id", "year_start")
        .agg(
            count("*").alias("day_count"),
            F.min("opened").alias("opened"),
            season_end.alias("closed"),
        )
        .filter(col("day_count") >= min_days)
        .select(
            "station_id",
            year("year_start").alias("season_year"),
            "day_count",
            col("opened").alias("first_date"),
            when(col("opened").isNotNull(), date_sub("closed", 1)).alias("last_date"),
            nvl2("opened", datediff("closed", "opened"), lit(0)).alias("season_days"),
        )
    )
