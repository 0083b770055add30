import math
import struct
from collections import Counter
from hashlib import shake_128

import pytest

from isotherm.frames import create_small_dataframe
from isotherm.llm.fingerprints import (
    NUM_LANES,
    delete_paragraphs,
    insert_paragraphs,
    estimate_cosine_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, column, make_documents_df, prose


def brute_force_fingerprint(text: str | None) -> bytes:
    lane_sums = [0] * NUM_LANES
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        hash_words = struct.unpack(
            f"<{NUM_LANES}I", shake_128(paragraph.encode()).digest(4 * NUM_LANES)
        )
        for lane, word in enumerate(hash_words):
            lane_sums[lane] += count * ((word >> 16 << 16) + (1 if word & 2 else -1))
    return struct.pack(f"<{NUM_LANES}I", *(value % 2**32 for value in lane_sums))


def test_fingerprint_equals_sum_of_paragraph_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000), "again\n" * 70_000]
    actual = column(with_fingerprint(make_documents_df(spark, texts)), "fingerprint")
    assert actual == [brute_force_fingerprint(text) for text in texts]


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    docs = make_documents_df(
        spark, ["a\nb\nc", "c\n\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC"]
    )
    base, shuffled, repeated, changed = column(with_fingerprint(docs), "fingerprint")
    assert base == shuffled
    assert len({base, repeated, changed}) == 3


def test_incremental_update_matches_full_recomputation(spark):
    edits_df = create_small_dataframe(
        spark,
        [
            (0, brute_force_fingerprint("a\nb\nc"), "d\ne", "b"),
            (1, None, "a", None),
            (2, None, "a", "a"),
        ],
        "doc_id long, before binary, added string, removed string",
    )
    updated_fingerprint = insert_paragraphs(
        delete_paragraphs("before", "removed"), "added"
    )
    expected = [brute_force_fingerprint(text) for text in ["a\nc\nd\ne", "a", ""]]
    assert (
        column(edits_df.withColumn("after", updated_fingerprint), "after") == expected
    )


def test_cosine_similarity_estimates_paragraph_overlap(spark):
    lines = [f"line {number}" for number in range(200)]
    base_fingerprint = brute_force_fingerprint("\n".join(lines[:100]))
    variants = [lines[:100], lines[10:110], lines[50:150], lines[100:], lines[:50], []]
    pairs = [
        (i, base_fingerprint, brute_force_fingerprint("\n".join(variant)))
        for i, variant in enumerate(variants)
    ]
    pairs.append((6, None, brute_force_fingerprint("")))
    pairs_df = create_small_dataframe(spark, pairs, "doc_id long, a binary, b binary")
    similarities = column(
        pairs_df.withColumn("near", estimate_cosine_similarity("a", "b")), "near"
    )
    assert similarities == pytest.approx(
        [1, 0.9, 0.5, 0, math.sqrt(0.5), 0, 1], abs=0.2
    )
    assert (similarities[0], similarities[5], similarities[6]) == (1, 0, 1)
