"""Skew-safe joins and row replication for keys with too many rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
)

# Once this many hot keys are excluded, no remaining key can account for over 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_CHUNK = 100_000


def skew_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join skewed ``facts`` to a lookup with unique keys and per-key fact counts in ``rows``.

    A bounded number of hot keys is broadcast, so their rows are never shuffled. The full lookup
    grows with the fact table, so it is never broadcast, however small its estimated size.
    """
    top_keys = lookup.filter("rows > 1").orderBy(desc("rows"), key).limit(MAX_HOT_KEYS)
    hot_keys = broadcast(top_keys.drop("rows"))
    cold_rows = facts.join(hot_keys, key, "left_anti").join(
        lookup.drop("rows").hint("merge"), key
    )
    return facts.join(hot_keys, key).unionByName(cold_rows)


def replicate_rows(df: DataFrame, piece_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """Replicate each row ``rows`` times, splitting large counts into chunks across tasks."""
    row = struct(*df.drop("rows").columns).alias("row")
    count = col("rows")
    chunk_starts = explode(sequence(lit(1), count, lit(piece_rows))).alias("first")
    chunks = (
        df.filter(count > 1)
        .select(row, count, chunk_starts)
        .repartition("row", "first")
    )
    replica_ids = explode(
        sequence("first", least(count, col("first") + piece_rows - 1))
    )
    replicated = chunks.select("row", replica_ids).select("row.*")
    return df.filter(count == 1).drop("rows").union(replicated)
