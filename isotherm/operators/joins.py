"""Joins between a large, possibly skewed table and a smaller one that may not fit a broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from isotherm.workspace import materialize, release

MAX_BROADCAST_BYTES = 64 << 20
BYTES_PER_FIELD = 16
PIECES_PER_PARTITION = 2
VARYING_TYPES = ("string", "binary", "array", "map", "struct")

# Maximum number of 64-bit words in a Bloom filter: 64 MB including the word indices.
FILTER_WORDS = 1 << 22

# A filter packed into arrays stores no word indices, so twice as many words fit in 64 MB.
WORDS_PER_BLOCK = 1024
MAX_FILTER_BLOCKS = 2 * FILTER_WORDS // WORDS_PER_BLOCK
KEYS_PER_WORD = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether it is small enough to broadcast.

    The optimizer's own estimate is based on compressed file sizes and ignores filters.
    """
    varlen_cols = [name for name, dtype in df.dtypes if dtype.startswith(VARYING_TYPES)]
    sizes = [zeroifnull(octet_length(col(name).cast("string"))) for name in varlen_cols]
    row_bytes = sum(sizes, lit(BYTES_PER_FIELD * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner or left equi-join.

    A small lookup is broadcast. Otherwise, facts are counted by key, skewed keys are salted in
    proportion to their row counts, and only the lookup rows for those keys are replicated. The
    salt is a hash of the ``spread_by`` column and the input partition id, so even duplicate rows
    are distributed, and task retries are deterministic.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    num_salts = _salt_count_by_key_share(facts, keys)
    salted = facts.withColumn(
        "_salt", pmod(F.hash(spread_by, spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _salt_count_by_key_share(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count: the power of two that splits its rows into bounded buckets.

    The target bucket size assumes two buckets per shuffle partition. The number of keys that
    exceed this size is therefore always below the number of buckets.
    """
    schema = facts.schema.toNullable()
    # Equal values only produce the same hash if they have the same type.
    key_hash = xxhash64(*(col(name).try_cast(schema[name].dataType) for name in keys))
    counts = materialize(facts.groupBy(key_hash.alias("key")).count())
    num_buckets = PIECES_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_size = max((counts.agg(F.sum("count")).first()[0] or 0) / num_buckets, 1)
    salt_exponent = ceil(log2(col("count") / bucket_size))
    skewed_keys = (
        counts.filter(col("count") > bucket_size)
        .groupBy(salt_exponent)
        .agg(collect_list("key"))
    )
    num_salts = lit(1)
    for exponent, hashes in skewed_keys.collect():
        num_salts = when(key_hash.isin(hashes), 1 << exponent).otherwise(num_salts)
    release(counts)
    return num_salts


def bloom_prefilter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep facts whose keys are in ``lookup``, plus some false positives, without shuffling facts.

    Each key sets three bits in one word of a broadcast Bloom filter capped at ``FILTER_WORDS``.
    The false positive rate is about 0.25% with 10 million keys and 30% with 100 million.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    word_index = pmod(shiftright("_hash", 18), lit(FILTER_WORDS))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(_hash >> {shift} & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return (
        facts.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_hash")
    )


def anti_join_sql(
    facts: str,
    lookup: str,
    keys: Sequence[str],
    columns: Sequence[str],
    lookup_row_count: int,
) -> str:
    """Build SQL selecting ``columns`` from an anti join against a lookup too large to broadcast.

    Facts that a Bloom filter proves absent from ``lookup`` skip the shuffle; only the rest go
    through the exact join. ``lookup_row_count`` sizes the filter and does not affect the result.
    The join keys must have the same types on both sides.
    """
    num_blocks = math.ceil(max(lookup_row_count, 1) / (KEYS_PER_WORD * WORDS_PER_BLOCK))
    num_words = min(num_blocks, MAX_FILTER_BLOCKS) * WORDS_PER_BLOCK
    key_list = ", ".join(keys)
    select_list = ", ".join(columns)
    # The generator stops the optimizer from recomputing the hash at every reference.
    key_hash = f"explode(array(xxhash64({key_list}))) AS _hash"
    word_index = f"pmod(shiftright(_hash, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    missing_bits = f"~_words[int({word_index} % {WORDS_PER_BLOCK})] & ({mask})"
    might_contain = (
        f"_block = {word_index} div {WORDS_PER_BLOCK} AND ({missing_bits}) = 0"
    )
    return f"""
WITH _marks AS (
    SELECT {word_index} AS word, {mask} AS bits FROM (SELECT {key_hash} FROM {lookup})
    UNION ALL
    SELECT id, 0L FROM range({num_words})
),
_filter AS (
    SELECT word div {WORDS_PER_BLOCK} AS _block,
           sort_array(collect_list(struct(word, bits))).bits AS _words
    FROM (SELECT word, bit_or(bits) AS bits FROM _marks GROUP BY word)
    GROUP BY word div {WORDS_PER_BLOCK}
),
_facts AS (SELECT {select_list}, {key_hash} FROM {facts})
SELECT /*+ BROADCAST(_filter) */ {select_list} FROM _facts LEFT ANTI JOIN _filter ON {might_contain}
UNION ALL
SELECT /*+ BROADCAST(_filter), MERGE(_others) */ {select_list}
FROM _facts LEFT SEMI JOIN _filter ON {might_contain} LEFT ANTI JOIN {lookup} AS _others USING ({key_list})
"""
