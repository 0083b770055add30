"""Spark session setup tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One station or country can hold a third of the rows; fixing that skew is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading takes under three bytes of Parquet, so Spark's smallest splits and shuffle
    # partitions would hold millions of rows and leave cores idle on a single year or country.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, parallel partition discovery is slower than listing directories on the driver.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = SETTINGS | (
        LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("isotherm").config(
        map=defaults | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
