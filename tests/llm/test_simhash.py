import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from isotherm.frames import create_small_dataframe
from isotherm.llm.bit_slices import find_spanning_edges
from isotherm.llm.hamming import find_hamming_edges
from isotherm.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


def brute_force_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return set(map(frozenset, components.values()))


def find_close_pairs(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints from three seeds by flipping a few bits of earlier values."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_simhash_matches_brute_force(size):
    for text in [*EDGE_CASE_TEXTS, prose(1, 20_000), "one" + " " * 200_000 + "two"]:
        assert simhash(text or "", size) % 2**64 == brute_force_simhash(text, size)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 8])
def test_bit_sliced_comparison_matches_brute_force_components_per_bucket(radius):
    fingerprints = np.array(make_clustered_fingerprints(700))
    buckets = np.searchsorted(
        [1, 2, 5, 64, 128, 131], np.arange(len(fingerprints)), side="right"
    )
    src, dst = find_spanning_edges(fingerprints, buckets, radius)
    pairs = [
        p
        for b in set(buckets)
        for p in find_close_pairs(fingerprints[buckets == b].tolist(), radius)
    ]
    assert find_connected_components(
        fingerprints, zip(src, dst)
    ) == find_connected_components(fingerprints, pairs)
    assert len(src) < len(fingerprints)


def test_splitting_large_buckets_preserves_connected_components(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    fingerprints = make_clustered_fingerprints(900)
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, radius=2, bucket_rows=8).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    originals = [prose(seed, 600) for seed in range(8)]
    texts = [*EDGE_CASE_TEXTS, *originals, *[originals[0]] * 40]
    texts += [
        f"{text} {prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in range(1, 9)
    ]
    fingerprints = [brute_force_simhash(text) for text in texts]
    groups = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    )
    component_ids = {
        value: min(map(fingerprints.index, group))
        for group in groups
        for value in group
    }
    assert max(map(len, groups)) > 2
    actual = find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [
        (doc_id, value, component_ids[value])
        for doc_id, value in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = (prose(seed) for seed in range(3))
    ids = [5, 5, 9, None, 5, None, None, 2, 1]
    texts = [a, a, a.upper(), a, b, c, c, None, " "]
    docs = make_documents_df(spark, texts, ids=ids).withColumn("identity", lit("mine"))
    deduplicated_rows = (
        drop_near_duplicates(docs).select("doc_id", "text", "identity").collect()
    )
    assert len(deduplicated_rows) == 4
    assert set(deduplicated_rows) == {
        (5, a, "mine"),
        (5, b, "mine"),
        (None, c, "mine"),
        (1, " ", "mine"),
    }


def test_deduplication_shuffles_text_column_once(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan_above_scan, _ = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FileScan", 1)
    )
    assert plan_above_scan.count("Exchange") == 1
