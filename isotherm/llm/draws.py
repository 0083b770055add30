"""Deterministic hash-based sampling that is reproducible across reruns and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 64 - MANTISSA_BITS) / float(
        1 << MANTISSA_BITS
    )


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return all rows if there are at most ``limit``, else a uniform sample of nearly that many.

    Filtering before the limit makes tasks emit about ``limit`` rows in total rather than per task.
    """
    sample_key = uniform(lit("sample"), *keys)
    return (
        df.filter(sample_key < limit / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
