import random
from collections import Counter, defaultdict

import pytest

from isotherm.frames import create_small_dataframe
from isotherm.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from tests.llm.corpus import column, make_documents_df, make_edge_case_and_long_texts


def make_sized_documents_df(spark, rows):
    indexed_rows = [(doc_id, *row, doc_id, 1) for doc_id, row in enumerate(rows)]
    schema = "doc_id long, source string, size long, digest long, rows long"
    return create_small_dataframe(spark, indexed_rows, schema)


def make_weights_df(spark, weights: dict):
    return create_small_dataframe(
        spark, list(weights.items()), "source string, weight double"
    )


def test_document_size_counts_words_split_on_ascii_whitespace(spark):
    texts = make_edge_case_and_long_texts()
    sizes = column(measure_documents(make_documents_df(spark, texts)), "size")
    assert sizes == [len((text or "").encode().split()) for text in texts]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["", "B", "a", "src10", "src2", "é", "\uffff", "😀", None]
    weights_df = assign_cyclic_weights(
        make_sized_documents_df(spark, [(source, 1) for source in sources * 2]),
        [1, 2, 3],
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3] * 3))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes_df = make_sized_documents_df(
        spark,
        [("a", 10), ("b", 100), ("c", 500), (None, 390), ("empty", 0), ("out", 0)],
    )
    weights_df = make_weights_df(
        spark, {"a": 3, "b": 2, "c": 1, None: 3, "empty": 1, "absent": 9}
    )
    targets = {
        row.source: row.target for row in plan_mix(sizes_df, weights_df).collect()
    }
    expected = {"a": 30, "b": 300, "c": 167.5, None: 502.5, "empty": 0, "out": 0}
    assert targets == pytest.approx(expected)


def test_oversized_budget_upsamples_every_weighted_source_to_its_cap(spark):
    sizes_df = make_sized_documents_df(spark, [("a", 10), ("b", 7), ("c", 5)])
    plan_df = plan_mix(
        sizes_df,
        make_weights_df(spark, {"a": 1, "b": 5, "c": float("nan")}),
        budget=10.0,
    )
    assert column(plan_df, "copies") == [3, 3, 0]


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randint(0, 60))
        for _ in range(3000)
    ]
    sizes_df = make_sized_documents_df(spark, rows)
    weights_df = assign_cyclic_weights(sizes_df, [1, 2, 3])
    plan = plan_mix(sizes_df, weights_df, fan_in=8).collect()
    assert sorted(row.doc_id for row in plan) == list(range(3000))
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source, row.target] += row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
    assert all(abs(size - target) <= 30 for (_, target), size in sampled_sizes.items())
    repartitioned_plan = plan_mix(
        sizes_df.repartition(7), weights_df, fan_in=8
    ).collect()
    assert {row.doc_id: row.copies for row in repartitioned_plan} == {
        row.doc_id: row.copies for row in plan
    }


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes_df = make_sized_documents_df(
        spark, [("a", size) for size in [1, 10, 100] * 4000]
    )
    copies_by_size = defaultdict(list)
    for row in plan_mix(
        sizes_df, make_weights_df(spark, {"a": 1}), budget=1.3
    ).collect():
        copies_by_size[row.size].append(row.copies)
    assert [sum(copies) / 4000 for copies in copies_by_size.values()] == pytest.approx(
        [1.3] * 3, abs=0.025
    )


def test_distinct_texts_with_null_ids_are_sampled_individually(spark):
    docs = make_documents_df(spark, [f"text {i}" for i in range(100)], ids=[None] * 100)
    plan_df = plan_mix(
        measure_documents(docs), make_weights_df(spark, {None: 1}), budget=0.4
    )
    texts = [row.text for row in apply_mix(docs, plan_df).collect()]
    assert len(texts) == len(set(texts)) == 40


def test_apply_mix_replicates_rows_as_planned_without_python_udfs(spark):
    ids = [1, 1, None, 2, 3]
    sources = ["a", "a", None, "a", "unweighted"]
    docs = make_documents_df(
        spark, ["x y", "x y", "z", None, "w " * 5], sources=sources, ids=ids
    )
    plan_df = plan_mix(
        measure_documents(docs), make_weights_df(spark, {"a": 4, None: 1})
    )
    mixed_df = apply_mix(docs, plan_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}
    assert mixed_df.columns == docs.columns
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
