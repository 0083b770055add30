import itertools

import numpy as np
import pytest

from isotherm.frames import create_small_dataframe
from isotherm.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from isotherm.llm.quality import (
    Metadata,
    fit_quality_model,
    keep_good_documents,
    quality_score,
)
from tests.llm.corpus import (
    column,
    make_documents_df,
    make_edge_case_and_long_texts,
    prose,
)


def junk(seed: int, words: int = 80) -> str:
    """Generate deliberately corrupted synthetic text."""
    tokens = prose(seed, words).split()
    return [
        "### ".join(tokens),
        " ".join([tokens[0]] * words),
        "!! ".join(tokens).upper(),
    ][seed % 3]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, quality int")


def scores(docs, model) -> list[float]:
    return column(docs.withColumn("score", quality_score(model)), "score")


@pytest.fixture(scope="module")
def model(spark):
    labels = [int(seed % 4 > 0) for seed in range(200)]
    texts = [
        (prose if is_clean else junk)(seed, 20 + 7 * seed)
        for seed, is_clean in enumerate(labels)
    ]
    invalid_labels = [(None, 1), (0, None), (4, 7), (1, 0), (999, 0)]
    labels_df = make_labels_df(spark, [*enumerate(labels), *invalid_labels])
    return fit_quality_model(make_documents_df(spark, texts), labels_df)


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(0.3, rng.normal(0, 1, (5, 20)))
    rows = SparseRows(
        rng.integers(20, size=12), rng.normal(0, 1, 12), np.array([0, 7, 7, 8, 12])
    )
    expected = []
    for start, stop in itertools.pairwise(rows.offsets):
        terms = fm.table.T[rows.features[start:stop]] * rows.values[start:stop, None]
        interactions = sum(a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2))
        expected.append(0.3 + terms[:, 0].sum() + interactions)
    assert fm.margins(rows)[0] == pytest.approx(expected)


def test_training_uses_every_row_of_large_sample():
    num_rows = 40_000
    rows = SparseRows(
        np.arange(num_rows), np.ones(num_rows, np.float32), np.arange(num_rows + 1)
    )
    labels = np.arange(num_rows) % 2
    # Each row has a unique feature, so no other row can update that feature's weight.
    weights = fit_factorisation_machine(rows, labels, num_rows).table[0]
    assert (np.sign(weights) == 2 * labels - 1).all()


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    texts = [
        (junk if seed % 2 else prose)(seed, seed - 950) for seed in range(1000, 1060)
    ]
    filtered_df = keep_good_documents(
        make_documents_df(spark, texts), model, threshold=0.7
    )
    assert column(filtered_df, "doc_id") == list(range(0, 60, 2))


def test_scores_edge_cases_and_detects_junk_after_long_clean_prefix(spark, model):
    text_with_junk_suffix = prose(1, 20_000) + "\n" + junk(0, 100_000)
    actual = scores(
        make_documents_df(
            spark, [*make_edge_case_and_long_texts(), text_with_junk_suffix]
        ),
        model,
    )
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1]
    assert actual[-1] < 0.5


def test_learns_xor_interaction_between_words_and_metadata(spark):
    cases = [
        ("alpha", "x", 1),
        ("alpha", None, 0),
        ("gamma", "x", 0),
        ("gamma", None, 1),
    ] * 40
    texts, sources, labels = zip(*cases)
    docs = make_documents_df(spark, texts, sources=sources)
    metadata = Metadata(categories=["source"], numbers=["n_chars"])
    labels_df = make_labels_df(spark, enumerate(labels))
    model = fit_quality_model(docs, labels_df, metadata=metadata, max_rows=100)
    assert scores(docs, model) == pytest.approx(labels, abs=0.2)


def test_scores_are_one_half_when_training_set_is_empty(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert scores(make_documents_df(spark, [None, prose(0)]), model) == [0.5, 0.5]
