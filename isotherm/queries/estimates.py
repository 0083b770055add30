"""Sketch-based approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import sketches
from isotherm.plans.reporting import update_station_sketches
from isotherm.queries.sandbox import Sandbox
from isotherm.sources.snapshot import Snapshot


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly sketches and use them to estimate the distinct station count per element."""
    env = Sandbox(spark, data_dir)
    return sketches.active_stations(
        update_station_sketches(env.snapshot, env.warehouse)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily mean temperature per country and calendar month."""
    return sketches.temperature_quantiles(Snapshot(spark, data_dir).observations())


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations that account for a large share of the lake's rows."""
    return sketches.find_heavy_hitter_stations(Snapshot(spark, data_dir).observations())
