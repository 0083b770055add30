"""Exact Hamming-radius matching of fingerprints, using buckets of bounded size.

If the bits are partitioned into ``radius + 1`` bands, two fingerprints within the radius match on
at least one band. Fingerprints are first bucketed by each band of all 64 bits. Oversized buckets,
such as those caused by near-duplicates, are split recursively on the bits that vary within them.
Each split fixes more bits, so the process terminates after a few levels without missing any pair.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    lit,
    xxhash64,
)

from isotherm.llm.bit_slices import WORD_BITS, find_spanning_edges
from isotherm.operators.joins import lookup_join
from isotherm.workspace import materialize

MAX_BUCKET_ROWS = 8192


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect fingerprints within the Hamming radius.

    The edges have the same connected components as the graph of all pairs within ``radius``.
    ``fingerprints`` must have distinct, non-null longs in the ``fingerprint`` column.
    """
    if radius < 0 or 2**radius > bucket_rows:
        raise ValueError(
            f"The radius must be from 0 to log2 of {bucket_rows} rows, not {radius}"
        )
    root_bucket = {"bucket": lit(0).cast("long"), "parts": _initial_band_masks(radius)}
    df = _split_buckets(fingerprints.select("fingerprint").withColumns(root_bucket))
    small_bucket_dfs = []
    while not (
        oversized_df := materialize(_find_oversized_buckets(df, radius, bucket_rows))
    ).isEmpty():
        joined_df = lookup_join(df, oversized_df, ["bucket"], "fingerprint", "left")
        small_bucket_dfs.append(joined_df.filter("parts IS NULL").select(df.columns))
        df = _split_buckets(materialize(joined_df.filter("parts IS NOT NULL")))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, members in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                list(find_spanning_edges(members, buckets, radius)), ["one", "other"]
            )

    bucketed_df = reduce(DataFrame.union, small_bucket_dfs, df).repartition("bucket")
    return bucketed_df.sortWithinPartitions("bucket", "fingerprint").mapInArrow(
        find_partition_edges, "one long, other long"
    )


def _initial_band_masks(radius: int) -> Column:
    num_bands = radius + 1
    masks = [
        sum(1 << bit for bit in range(band, WORD_BITS, num_bands))
        for band in range(num_bands)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64).tolist())


def _split_buckets(df: DataFrame) -> DataFrame:
    """Assign each row to one sub-bucket per band. Hash collisions only cause extra comparisons."""
    bands_df = df.select("bucket", "fingerprint", explode("parts").alias("part"))
    bucket_id = xxhash64("bucket", "part", col("fingerprint").bitwiseAND(col("part")))
    return bands_df.select(bucket_id.alias("bucket"), "fingerprint")


def _find_oversized_buckets(df: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return the buckets to split, with band masks over their varying bits in ``parts``."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bit_masks = lit(
        (np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)).view(np.int64).tolist()
    )
    varying_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(
            varying_bits, lambda _, index: index % (radius + 1) == band
        )
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return (
        df.groupBy("bucket")
        .agg(count("*").alias("rows"), varying_mask.alias("varying"))
        .filter(col("rows") > bucket_rows)
        .select(
            "bucket", array(*map(build_band_mask, range(radius + 1))).alias("parts")
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted buckets and fingerprints so that no bucket spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        if last_bucket_start:
            yield rows[:, :last_bucket_start]
        pending = rows[:, last_bucket_start:]
    if pending.size:
        yield pending
