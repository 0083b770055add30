import numpy as np
import pytest

from isotherm.frames import create_small_dataframe
from isotherm.llm.bit_codes import Quantiser
from isotherm.llm.vector_search import build_index, measure_recall, search


def table(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id long, embedding array<float>"
    )


def test_estimates_are_unbiased_across_rotations_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.normal(3, 1, (500, 40)) * rng.uniform(0.1, 5, (500, 1))
    queries = rng.normal(0, 2, (20, 40))
    normalized_errors = []
    for seed in range(100):
        quantiser = Quantiser.around(np.median(vectors, axis=0), bits=128, seed=seed)
        codes = quantiser.encode(vectors)
        assert codes.bits.shape == (500, 16)
        estimates, errors = map(np.array, zip(*quantiser.estimate(queries, codes)))
        normalized_errors.append((estimates - queries @ vectors.T) / errors)
    assert np.abs(np.mean(normalized_errors, axis=0)).mean() < 0.1
    assert (np.abs(normalized_errors) > 2.5).mean() < 0.015


def test_recall_against_brute_force_over_many_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(0, 1, (3000, 48)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    df = table(spark, enumerate(vectors.tolist()))
    results = search(
        build_index(df), df.filter("vec_id % 20 = 0"), 10, tile_side_bytes=1 << 20
    )
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    results = results.collect()
    assert sorted((row.query_id, row.rank) for row in results) == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in results
    )
    top_k_cutoffs = np.sort(scores, axis=1)[:, -10]
    recall = np.mean(
        [
            scores[row.query_id, row.vec_id] >= top_k_cutoffs[row.query_id]
            for row in results
        ]
    )
    assert recall > 0.98


def test_measured_recall_drops_without_error_bounds(spark):
    vectors = np.random.default_rng(3).normal(0, 1, (2000, 64)).astype(np.float32)
    df = table(spark, enumerate(vectors.tolist()))
    index = build_index(df, bits=64)
    queries_df = df.filter("vec_id < 30")
    exact_top_k = np.argsort(-vectors[:30] @ vectors.T)[:, 1:11]
    results = search(index, queries_df, 10, confidence=0).collect()
    hits = [row.vec_id in exact_top_k[row.query_id] for row in results]
    assert measure_recall(index, queries_df, 10, confidence=0) == pytest.approx(
        np.mean(hits)
    )
    assert np.mean(hits) < 0.9 and measure_recall(index, queries_df, 10) > 0.98


@pytest.mark.parametrize(
    "copies", [(0,), (0, 1)], ids=["a third", "enough to be the centre"]
)
def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark, copies):
    vectors = np.random.default_rng(2).normal(0, 1, (900, 40))
    duplicate_ids = [vec_id for vec_id in range(900) if vec_id % 3 in copies]
    vectors[duplicate_ids] = 10 * vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    results_df = search(
        build_index(df), df.filter("vec_id = 0"), 4, tile_side_bytes=1 << 19
    )
    assert [row.vec_id for row in sorted(results_df.collect())] == duplicate_ids[1:5]


def test_invalid_rows_are_excluded_and_short_vectors_are_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (11, [3.0]),
        (12, [-1.0, 0.5, 2.0**100]),
    ]
    df = table(spark, [*enumerate(invalid_vectors), (None, [1.0]), *valid_rows])
    assert sorted(search(build_index(df), df, 5).collect()) == [
        (10, 1, 11, 3.0),
        (10, 2, 12, 0.0),
        (11, 1, 10, 3.0),
        (11, 2, 12, -3.0),
        (12, 1, 10, 0.0),
        (12, 2, 11, -3.0),
    ]


def test_search_returns_no_rows_for_empty_index_or_excluded_self_match(spark):
    single_vector_df = table(spark, [(0, [1.0])])
    assert search(build_index(table(spark, [])), single_vector_df, 3).collect() == []
    index = build_index(single_vector_df)
    assert search(index, single_vector_df, 3).collect() == []
    assert search(index, single_vector_df, 3, exclude_own=False).collect() == [
        (0, 1, 0, 1.0)
    ]
