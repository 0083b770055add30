"""Approximate aggregations using fixed-size sketches, which avoid a shuffle by station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    month,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from isotherm.functions.numbers import from_tenths
from isotherm.functions.text import extract_country_code
from isotherm.operators.readings import dated, filter_valid_readings

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def station_sketches(observations: DataFrame) -> DataFrame:
    """Compute ``row_count`` and a station id HyperLogLog ``sketch`` per element and file year."""
    return (
        observations.filter("station_id IS NOT NULL AND element IS NOT NULL")
        .groupBy("element", "file_year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("station_id"), HLL_PRECISION).alias("sketch"),
        )
    )


def active_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per element and year; the all-years rollup has a null year."""
    grouping_sets = [["element", "file_year"], ["element"]]
    return sketches.groupingSets(grouping_sets, "element", "file_year").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("station_estimate"),
    )


def temperature_quantiles(
    observations: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate quantiles of all valid ``TAVG`` readings per country and calendar month."""
    probabilities = [pct / 100 for pct in percentiles]
    return (
        dated(filter_valid_readings(observations))
        .groupBy(
            extract_country_code().alias("country_code"),
            month("obs_date").alias("obs_month"),
        )
        .agg(
            count("*").alias("value_count"),
            percentile_approx("obs_value", probabilities, QUANTILE_ACCURACY).alias(
                "tenths"
            ),
        )
        .withColumns(
            {
                f"p{pct:02d}": from_tenths(col("tenths")[i])
                for i, pct in enumerate(percentiles)
            }
        )
        .drop("tenths")
    )


def find_heavy_hitter_stations(
    observations: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the stations that account for more than ``min_share`` of the rows.

    A frequent-items pass returns at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts each candidate and combines all other stations into one group.
    """
    station_id = col("station_id")
    station_ids = observations.select(station_id).filter(station_id.isNotNull())
    candidates = station_ids.freqItems(["station_id"], min_share / 2).first()[0]
    counts = station_ids.groupBy(
        when(station_id.isin(candidates), station_id).alias("station_id")
    ).agg(count("*").alias("row_estimate"))
    return (
        counts.agg(
            collect_list(struct("station_id", "row_estimate")).alias("candidates"),
            F.sum("row_estimate").alias("total_rows"),
        )
        .select(inline("candidates"), "total_rows")
        .filter(
            station_id.isNotNull()
            & (col("row_estimate") > min_share * col("total_rows"))
        )
    )
