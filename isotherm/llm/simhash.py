"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once to compute fingerprints. Rows are then deduplicated by fingerprint before any
comparison, so the cost of a group depends only on its distinct fingerprints.
"""

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64
from xxhash import xxh64_digest

from isotherm.llm.batches import BEFORE_SPACE_PATTERN, with_batch_columns, pieces
from isotherm.llm.hamming import MAX_BUCKET_ROWS, find_hamming_edges
from isotherm.llm.repeats import skew_join
from isotherm.operators.components import connected_components
from isotherm.workspace import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. Each word shingle, including
    duplicates, is hashed with XXH64, and a fingerprint bit is set if more than half of the hashes
    have it set. Text shorter than a shingle counts as one shingle; text without words returns zero.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text, BEFORE_SPACE_PATTERN):
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        words = overlap + chunk.encode().lower().split()
        bit_counts += _count_set_bits(
            zip(*(words[start:] for start in range(shingle_words)))
        )
        num_shingles += max(len(words) - shingle_words + 1, 0)
    if words and not num_shingles:
        bit_counts = _count_set_bits([words])
        num_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def with_simhash(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, the full text's :func:`simhash`, treating null as empty."""

    def compute_fingerprints(texts):
        return ([simhash(text, shingle_words) for text in texts.to_pylist()],)

    return with_batch_columns(docs, text, compute_fingerprints, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum key).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved, ``component_id`` is null only if every key in the group is null, and empty input
    gives empty output. Other columns are ignored. ``bucket_rows`` bounds memory usage and does not
    affect the result.
    """
    rows = _materialize_fingerprints(docs, key, text, shingle_words)
    members = materialize(_assign_components(rows, max_distance, bucket_rows))
    labelled = materialize(
        skew_join(members, materialize(_select_representatives(members)), "root")
    )
    return skew_join(rows, labelled.drop("root", "first"), "fingerprint").select(
        col("identity.key").alias("doc_id"),
        "fingerprint",
        col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, preserving all columns.

    Groups are defined as in :func:`find_near_duplicate_groups`. Ties on the key are broken by a
    hash of the text; if both are equal, an arbitrary one of the tied rows is kept.
    """
    members = _assign_components(
        _materialize_fingerprints(docs, key, text, shingle_words),
        max_distance,
        MAX_BUCKET_ROWS,
    )
    representatives = _select_representatives(members).select("leader")
    # Identical key types let the join reuse the preceding shuffle, so texts are shuffled only once.
    row_key = (
        _build_row_key(key, text)
        .cast(representatives.schema["leader"].dataType)
        .alias("leader")
    )
    rows = docs.select(row_key, struct("*").alias("row")).dropDuplicates(["leader"])
    return rows.join(representatives.hint("merge"), "leader").select("row.*")


def _count_set_bits(shingles) -> np.ndarray:
    """Count how many shingle hashes have each bit set, most significant bit first."""
    digests = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return bits.sum(axis=0, dtype=np.int32)


def _build_row_key(key: str, text: str) -> Column:
    """Build a non-null composite key that sorts null keys last and breaks ties by text hash."""
    return struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("digest"),
    ).alias("identity")


def _materialize_fingerprints(
    docs: DataFrame, key: str, text: str, shingle_words: int
) -> DataFrame:
    rows = docs.select(_build_row_key(key, text), col(text).alias("text"))
    return materialize(with_simhash(rows, shingle_words=shingle_words).drop("text"))


def _assign_components(
    rows: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Assign each distinct fingerprint to a connected component, ``root``.

    The result also has the fingerprint's minimum row key, ``first``, and row count, ``rows``.
    """
    groups = rows.groupBy("fingerprint")
    distinct = materialize(
        groups.agg(F.min("identity").alias("first"), count("*").alias("rows"))
    )
    roots = connected_components(
        find_hamming_edges(distinct, max_distance, bucket_rows)
    )
    joined = distinct.join(
        roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(
        F.min("first").alias("leader"), count("*").alias("rows")
    )
