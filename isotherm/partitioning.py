"""Shuffle partition sizing based on the number of rows each task must sort.

Adaptive query execution sizes partitions by compressed bytes. Readings compress heavily in a
shuffle, and rows exploded afterwards count only once, so tasks would sort far more than fits in
memory.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 2_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
