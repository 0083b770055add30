"""Repartition and sort observations for a partitioned write."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, spark_partition_id, xxhash64

from isotherm import partitioning
from isotherm.frames import create_small_dataframe
from isotherm.functions.dates import parse_month_key

MIN_ROWS_PER_SPLIT = 50_000


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], sizing_df: DataFrame | None = None
) -> DataFrame:
    """Repartition observations (with storage column names) to balance tasks and avoid small files.

    A small partition is written as one file; a large one is salted into splits. The salt
    co-locates each station-month so that readers can pre-aggregate it before a shuffle. If a
    single station-month exceeds the split size, the input partition ID is added to the salt:
    duplicate rows compress so well that AQE, which detects skew by bytes, would not split them.

    Triggers a count. If ``df`` is expensive, pass a cheaper, similarly distributed ``sizing_df``.
    """
    # Add the month instead of hashing it to distribute a hot station's months round-robin.
    month = parse_month_key("DateStr").cast("long")
    keys = {"_folder": xxhash64(*partition_by), "_month": F.hash("StationId") + month}
    large_df = _find_large_partitions(
        (df if sizing_df is None else sizing_df).withColumns(keys)
    )
    skew_offset = spark_partition_id() * col("_swamped").cast("int")
    return (
        df.withColumns(keys)
        .join(broadcast(large_df), "_folder", "left")
        .select(
            *df.columns, pmod(col("_month") + skew_offset, "_pieces").alias("_salt")
        )
        .hint("rebalance", *partition_by, "_salt")
        .drop("_salt")
        # Sorting lets queries that filter on Element skip row groups.
        .sortWithinPartitions(*partition_by, "Element")
    )


def _find_large_partitions(keyed_df: DataFrame) -> DataFrame:
    """Count rows per partition and return the partitions that need more than one split.

    Collects at most one small row per year and country, regardless of the input size.
    """
    spark = keyed_df.sparkSession
    sizes = (
        keyed_df.groupBy("_folder", "_month")
        .count()
        .groupBy("_folder")
        .agg(F.sum("count").alias("rows"), F.max("count"))
        .collect()
    )
    target_rows = sum(size.rows for size in sizes) / (
        2 * spark.sparkContext.defaultParallelism
    )
    # AQE cannot split a single map task's output, so each split must be sortable in memory.
    rows_per_split = min(
        max(target_rows, MIN_ROWS_PER_SPLIT), partitioning.ROWS_PER_TASK
    )
    large_partitions = [
        (
            partition_hash,
            math.ceil(row_count / rows_per_split),
            max_month_rows > rows_per_split,
        )
        for partition_hash, row_count, max_month_rows in sizes
        if row_count > rows_per_split
    ]
    return create_small_dataframe(
        spark, large_partitions, "_folder bigint, _pieces int, _swamped boolean"
    )
