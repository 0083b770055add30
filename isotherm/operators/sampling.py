"""Deterministic stratified sampling with a fixed sample size per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from isotherm.operators.joins import lookup_join
from isotherm.operators.ranking import top_per_group
from isotherm.workspace import materialize

MANTISSA_BITS = 52
BUCKETS = 4096


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding the group size as ``group_rows``.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected. Keys
    derive from a row hash, so partitioning and task retries do not change the sample. Duplicate
    rows still need independent keys, so they are counted and only their first ``size`` order
    statistics are generated: with *n* duplicates remaining, the gap to the next key has rate *n*.
    """
    hashed = df.withColumns(
        {"_group": _null_safe_hash(keys, 0), "_row": _null_safe_hash(df.columns, seed)}
    )
    duplicate_count = col("_copies")
    sort_key = aggregate(
        sequence(lit(0), col("_copy")),
        lit(0.0),
        lambda acc, i: acc + _exponential_variate(i) / (duplicate_count - i),
    )
    candidates = (
        _prefilter_candidates(hashed, size)
        .groupBy("_group", "_row", *df.columns, "group_rows")
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_copy", explode(sequence(lit(0), least(duplicate_count, lit(size)) - 1))
        )
        .withColumn("_finish", sort_key)
    )
    return top_per_group(candidates, ["_group"], ["_finish"], size).select(
        *df.columns, "group_rows"
    )


def _null_safe_hash(columns: Sequence[str], seed: int) -> Column:
    """Hash the columns together with their null indicators, since ``xxhash64`` skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _exponential_variate(index: Column) -> Column:
    """Derive the ``index``-th exponential variate from the row hash."""
    bits = shiftrightunsigned(xxhash64("_row", index.cast("long")), 64 - MANTISSA_BITS)
    return -log((bits + 0.5) / 2.0**MANTISSA_BITS)


def _prefilter_candidates(hashed: DataFrame, size: int) -> DataFrame:
    """Reduce the shuffle by dropping rows whose sort keys are far too large to be sampled.

    A row's duplicate count is at most the size of its group's largest hash bucket, which gives a
    lower bound on its key. The probability that too few rows pass the threshold is below 1e-20.
    """
    group_stats = materialize(
        hashed.groupBy("_group", pmod("_row", lit(BUCKETS)))
        .count()
        .groupBy("_group")
        .agg(F.sum("count").alias("group_rows"), F.max("count").alias("_most_copies"))
    )
    oversample_size = size + 10 * math.sqrt(size) + 50
    # For groups smaller than the oversample size, the logarithm is null and no threshold applies.
    threshold = -log1p(-oversample_size / col("group_rows"))
    is_candidate = threshold.isNull() | (
        _exponential_variate(lit(0)) / col("_most_copies") <= threshold
    )
    return lookup_join(hashed, group_stats, ["_group"], spread_by="_row").filter(
        is_candidate
    )
