"""Data quality audits for readings that reports silently drop, duplicate or include unvalidated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    length,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from isotherm.functions.dates import days_in_month, parse_date
from isotherm.functions.text import extract_country_code
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import dated, group_by_month, month_totals, pooled_mean
from isotherm.operators.reports import aggregate_station_years
from isotherm.schemas import MISSING_VALUE, READING_KEY


def compute_control_totals(observations: DataFrame) -> DataFrame:
    """Compute control totals per file year and country, to compare before and after a load."""
    return observations.groupBy("file_year", "country_code").agg(
        count("*").alias("row_count"),
        count("obs_value").alias("value_count"),
        F.sum("obs_value").alias("value_sum"),
    )


def audit_dates(observations: DataFrame) -> DataFrame:
    """Count missing, invalid and earlier-, same- or later-year dates per file year and country."""
    year = col("year")
    file_year = col("file_year")
    return (
        observations.withColumn("year", F.year(parse_date()))
        .groupBy("file_year", extract_country_code().alias("country_code"))
        .agg(
            count_if(col("date_str").isNull()).alias("missing_dates"),
            count_if(col("date_str").isNotNull() & year.isNull()).alias(
                "invalid_dates"
            ),
            count_if(year < file_year).alias("earlier_year"),
            count_if(year == file_year).alias("same_year"),
            count_if(year > file_year).alias("later_year"),
        )
    )


def join_audit(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Report the station join's input row counts, output row count and match status per key."""
    observation_rows = col("observation_rows")
    catalogue_rows = col("catalogue_rows")
    status = (
        when(catalogue_rows == 0, "unlisted")
        .when(observation_rows == 0, "silent")
        .when(catalogue_rows > 1, "multiplied")
        .otherwise("matched")
    )
    return (
        observations.select("station_id", lit(1).alias("sent"), lit(0).alias("listed"))
        .union(stations.select("station_id", lit(0), lit(1)))
        .groupBy("station_id")
        .agg(
            F.sum("sent").alias("observation_rows"),
            F.sum("listed").alias("catalogue_rows"),
        )
        .withColumns(
            {"joined_rows": observation_rows * catalogue_rows, "status": status}
        )
    )


def audit_source_quality(observations: DataFrame) -> DataFrame:
    """Report flagged and missing counts and the most common flag by file year, source and element."""
    keys = ["file_year", "s_flag", "element"]
    is_missing = col("obs_value").isNull() | (col("obs_value") == MISSING_VALUE)
    counts_by_flag = observations.groupBy(*keys, "q_flag").agg(
        count("*").alias("rows"), count_if(is_missing).alias("missing")
    )
    is_flagged = col("q_flag").isNotNull()
    flagged_count = F.sum(when(is_flagged, col("rows")).otherwise(0))
    most_common_flag = F.min(when(is_flagged, struct(-col("rows"), "q_flag")))["q_flag"]
    return counts_by_flag.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        flagged_count.alias("flagged_count"),
        (flagged_count / F.sum("rows")).alias("flagged_share"),
        F.sum("missing").alias("missing_count"),
        most_common_flag.alias("commonest_flag"),
    )


def report_bias(observations: DataFrame) -> DataFrame:
    """Compare each station-year's published mean with the mean of its cleaned daily values.

    The reports include duplicate, flagged and -9999 values, and a single -9999 in a full year
    lowers the mean by almost three degrees. ``bias_tmp`` is null if either mean is missing.
    """
    reported_df = aggregate_station_years(
        observations.filter("station_id IS NOT NULL")
    ).select(
        "station_id",
        col("Year").alias("obs_year"),
        col("Readings").alias("reported_values"),
        col("Average_tmp").alias("reported_tmp"),
    )
    clean_df = (
        month_totals(observations)
        .groupBy("station_id", F.year("month_start").alias("obs_year"))
        .agg(F.sum("day_count").alias("clean_days"), pooled_mean().alias("clean_tmp"))
    )
    return reported_df.join(clean_df, ["station_id", "obs_year"], "left").withColumns(
        {
            "clean_days": zeroifnull("clean_days"),
            "bias_tmp": expr("reported_tmp - clean_tmp"),
        }
    )


def summarize_elements(observations: DataFrame, element_types: DataFrame) -> DataFrame:
    """Summarise in-range values in their physical unit per station, year and known element."""
    readings = observations.filter("station_id IS NOT NULL AND obs_value IS NOT NULL")
    matched_df = lookup_join(readings, element_types, ["element"], spread_by="date_str")
    value = col("obs_value")
    valid_value = when(value.between(col("min_value"), col("max_value")), value)
    divisor = first("divisor")
    return (
        dated(matched_df)
        .groupBy(
            "station_id", F.year("obs_date").alias("obs_year"), "element", "unit_name"
        )
        .agg(
            count(valid_value).alias("value_count"),
            (count("*") - count(valid_value)).alias("implausible_count"),
            try_divide(avg(valid_value), divisor).alias("mean_value"),
            try_divide(F.min(valid_value), divisor).alias("lowest_value"),
            try_divide(F.max(valid_value), divisor).alias("highest_value"),
        )
    )


def _build_reported_day_masks(observations: DataFrame) -> DataFrame:
    """Build a ``mask`` per station, element and month, with bit *d* set if day *d* has a value."""
    readings = observations.filter(
        col("station_id").isNotNull()
        & col("element").isNotNull()
        & (col("obs_value") != MISSING_VALUE)
    )
    monthly_df = group_by_month(
        readings, expr("bit_or(shiftleft(1L, least(day, 32))) AS mask")
    )
    return (
        monthly_df.withColumn("length", days_in_month("month_start"))
        .withColumn("mask", expr("mask & (shiftleft(2L, length) - 2)"))
        .filter("mask != 0")
    )


def station_inventory(observations: DataFrame) -> DataFrame:
    """Return the date range and completeness of the data for each station and element."""
    # The first day is the mask's trailing zero count; the last day follows from its bit length.
    first_date = date_add("month_start", expr("bit_count((mask & -mask) - 1) - 1"))
    last_date = date_add("month_start", length(F.bin("mask")) - 2)
    return (
        _build_reported_day_masks(observations)
        .repartition("station_id", "element")
        .groupBy("station_id", "element")
        .agg(
            F.min(first_date).alias("first_date"),
            F.max(last_date).alias("last_date"),
            F.sum(bit_count("mask")).alias("day_count"),
            count_distinct(F.year("month_start")).alias("year_count"),
        )
        .withColumn(
            "completeness", col("day_count") / (datediff("last_date", "first_date") + 1)
        )
    )


def reporting_gaps(observations: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days between values for each station and element."""
    # Only the first and last day of a run of consecutive days can be adjacent to a gap.
    is_run_start = bit_get(expr("mask & ~shiftleft(mask, 1)"), "day") == 1
    is_run_end = bit_get(expr("mask & ~shiftright(mask, 1)"), "day") == 1
    window = Window.partitionBy("station_id", "element").orderBy("obs_date")
    return (
        _build_reported_day_masks(observations)
        .withColumn("day", explode(sequence(lit(1), "length")))
        .filter(is_run_start | is_run_end)
        .withColumn("obs_date", date_add("month_start", col("day") - 1))
        .withColumn("before", lag("obs_date").over(window))
        .filter(is_run_start)
        .select(
            "station_id",
            "element",
            date_add("before", 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
            (datediff("obs_date", "before") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") >= min_days)
    )


def reconcile(download_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Reconcile downloaded readings against the lake, with counts per file year and station.

    Duplicate readings on each side resolve to their maximum value. Using a union and a single
    aggregation instead of a join lets duplicates be combined before the shuffle.
    """
    keys = ["file_year", *READING_KEY]
    combined_df = download_df.select(*keys, "obs_value", lit(True).alias("new")).union(
        lake_df.select(*keys, "obs_value", lit(False))
    )
    is_download = col("new")
    readings = (
        combined_df.dropna(subset=READING_KEY)
        .groupBy(*keys)
        .agg(
            bool_or(is_download).alias("in_file"),
            bool_or(~is_download).alias("in_lake"),
            F.max(when(is_download, col("obs_value"))).alias("file_value"),
            F.max(when(~is_download, col("obs_value"))).alias("lake_value"),
        )
    )
    in_both = col("in_file") & col("in_lake")
    values_match = col("file_value").eqNullSafe(col("lake_value"))
    return readings.groupBy("file_year", "station_id").agg(
        count_if(~col("in_lake")).alias("only_in_file"),
        count_if(~col("in_file")).alias("only_in_lake"),
        count_if(in_both & values_match).alias("same_value"),
        count_if(in_both & ~values_match).alias("other_value"),
    )
