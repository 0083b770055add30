"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

A paragraph is a non-empty span between line feeds. SHAKE-128 hashes it to a vector of 32-bit
lanes, and a fingerprint is the sum of those vectors modulo 2^32 (Bellare and Micciancio, "A New
Paradigm for Collision-free Hashing", 1997). It ignores order but counts duplicates, and can be
updated incrementally by adding or subtracting a paragraph's vector, without the rest of the text.

The upper 16 bits of each lane are uniform, which makes equality checks reliable. The lower 16 bits
are +1 or -1, so the sum modulo 2^16 is an AMS (tug-of-war) sketch for estimating similarity.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from isotherm.llm.batches import (
    make_arrow_udf,
    rows_to_binary,
    to_byte_buffer,
    sanitize_text,
)

NUM_LANES = 128
LANE_DTYPE = np.dtype("<u4")
PARAGRAPHS_PER_STEP = 4096


def with_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a 512-byte ``fingerprint`` column that identifies the text's multiset of paragraphs.

    Null, empty or newline-only text has the zero fingerprint. Each row is hashed in full and
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, and an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", compute_fingerprint(text))


def compute_fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text expression, as described in :func:`with_fingerprint`."""
    return make_arrow_udf(
        lambda texts: rows_to_binary(_sum_paragraph_vectors(texts)), "binary"
    )(sanitize_text(text))


def insert_paragraphs(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Add the text in ``paragraphs`` to a fingerprint. Null inputs are treated as empty."""

    def add_vectors(fingerprints, texts):
        return rows_to_binary(
            _unpack_lanes(fingerprints) + _sum_paragraph_vectors(texts)
        )

    return make_arrow_udf(add_vectors, "binary")(
        _coalesce_to_zero(fingerprint), sanitize_text(paragraphs)
    )


def delete_paragraphs(fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Apply the inverse of :func:`insert_paragraphs`. The two operations commute."""

    def subtract_vectors(fingerprints, texts):
        return rows_to_binary(
            _unpack_lanes(fingerprints) - _sum_paragraph_vectors(texts)
        )

    return make_arrow_udf(subtract_vectors, "binary")(
        _coalesce_to_zero(fingerprint), sanitize_text(paragraphs)
    )


def estimate_cosine_similarity(
    left_col: Column | str, right_col: Column | str
) -> Column:
    """Estimate the cosine similarity of two documents' paragraph counts from their fingerprints.

    The result is exactly 1 for equal fingerprints and 0 if only one is zero or null. Otherwise, the
    standard error is below 0.09 unless a paragraph is repeated over 30,000 times.
    """

    def cosine_similarity(left, right):
        left, right = _unpack_lanes(left), _unpack_lanes(right)
        a, b = (lanes.astype(np.int16).astype(float) for lanes in (left, right))
        norm_products = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        estimate = np.clip((a * b).sum(axis=1) / np.maximum(norm_products, 1), 0, 1)
        return pa.array(np.where((left == right).all(axis=1), 1.0, estimate))

    return make_arrow_udf(cosine_similarity, "double")(
        _coalesce_to_zero(left_col), _coalesce_to_zero(right_col)
    )


def _coalesce_to_zero(fingerprint: Column | str) -> Column:
    return coalesce(fingerprint, lit(bytes(NUM_LANES * LANE_DTYPE.itemsize)))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    return to_byte_buffer(fingerprints)[0].view(LANE_DTYPE).reshape(-1, NUM_LANES)


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    is_non_empty = pc.greater(pc.binary_length(lines.flatten()), 0)
    paragraphs = lines.flatten().filter(is_non_empty)
    text_indices = pc.list_parent_indices(lines).filter(is_non_empty).to_numpy()
    sums = np.zeros((len(texts), NUM_LANES), LANE_DTYPE)
    for start in range(0, len(paragraphs), PARAGRAPHS_PER_STEP):
        chunk = slice(start, start + PARAGRAPHS_PER_STEP)
        rows, offsets = np.unique(text_indices[chunk], return_index=True)
        sums[rows] += np.add.reduceat(
            _hash_paragraphs(paragraphs[chunk].to_pylist()), offsets, dtype=LANE_DTYPE
        )
    return sums


def _hash_paragraphs(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        [shake_128(text).digest(NUM_LANES * LANE_DTYPE.itemsize) for text in paragraphs]
    )
    # Keep the upper 16 bits and bit 1, then subtract 1 to leave +1 or -1 in the lower 16 bits.
    return (np.frombuffer(digests, LANE_DTYPE).reshape(-1, NUM_LANES) & 0xFFFF0002) - 1
