import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import pseudo_likelihood
from isotherm.llm.lexicon import (
    END_OF_TOKEN_FLAG,
    SYMBOL_DTYPE,
    Lexicon,
    _count_tokens,
    build_lexicon,
)
from isotherm.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    with_pseudo_likelihood,
)
from isotherm.llm.window_network import Architecture, WindowNetwork
from tests.llm.corpus import column, make_documents_df, make_edge_case_and_long_texts


def sums(seed: int, count: int = 30) -> str:
    """Generate word triples whose middle word is predictable only from both neighbours together."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(count)]
    return " ".join(f"left{a} sum{(a + b) % 3} right{b}" for a, b in pairs)


def encode_words(lexicon, words: list[bytes]) -> list[int]:
    """Encode words as symbols one at a time, as a reference for `Lexicon.encode`."""
    keys = [*lexicon.words.to_pylist(), *lexicon.pieces.tolist()]
    keys += [(byte, is_last) for is_last in (False, True) for byte in range(256)]
    symbol_by_key = dict(zip(keys, lexicon.symbols.tolist(), strict=True))
    symbols = []
    for word in words:
        if word in symbol_by_key:
            symbols.append(symbol_by_key[word])
            continue
        for start in range(0, len(word), 4):
            chunk = word[start : start + 4]
            piece_key = int.from_bytes(chunk.ljust(4), "little") + END_OF_TOKEN_FLAG * (
                start + 4 >= len(word)
            )
            byte_keys = [
                (byte, offset == len(word) - 1)
                for offset, byte in enumerate(chunk, start)
            ]
            symbols += [
                symbol_by_key[key]
                for key in ([piece_key] if piece_key in symbol_by_key else byte_keys)
            ]
    return symbols


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    return [*map(sums, range(400)), None, "", "rare words"]


@pytest.fixture(scope="module")
def model(spark, corpus):
    config = TrainingConfig(
        epochs=2, phases=2, shard_tokens=10_000, batch_tokens=128, learning_rate=0.3
    )
    return fit_masked_model(make_documents_df(spark, corpus), training=config)


@pytest.fixture
def network() -> WindowNetwork:
    untrained = WindowNetwork.untrained(
        np.arange(30.0, 0, -1) ** 3, Architecture(2, 3, 4, 12), seed=0
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.5, len(untrained.parameters)),
    )


def test_masked_position_probabilities_sum_to_one(network):
    streams = np.concatenate([[4, 30, symbol, 0, 17] for symbol in range(30)]).astype(
        np.uint16
    )
    log_probs = network.log_probabilities(streams, np.arange(30) * 5 + 2)
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    stream = np.random.default_rng(2).integers(30, size=40)
    positions = np.arange(2, 38)

    def loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return -perturbed.log_probabilities(stream, positions).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in np.eye(len(network.parameters)) * 1e-6
    ]
    assert network.gradient(stream, positions) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_lexicon_counts_every_corpus_token(model, corpus):
    word_counts = Counter(
        word for text in corpus for word in (text or "").encode().split()
    )
    assert set(model.lexicon.words.to_pylist()) == set(word_counts) - {
        b"rare",
        b"words",
    }
    symbol_counts = Counter(encode_words(model.lexicon, list(word_counts.elements())))
    assert Counter(dict(enumerate(model.lexicon.counts.tolist()))) == symbol_counts
    assert symbol_counts.total() == word_counts.total() - 2 + len("rare" + "words")


def test_lexicon_keeps_all_frequent_words_in_large_vocabulary(spark):
    text = " ".join(f"w{i}" for i in range(70_000))
    lexicon = fit_masked_model(
        make_documents_df(spark, [text] * 5), training=TrainingConfig(phases=1)
    ).lexicon
    symbols, _, _ = lexicon.encode(pa.array([text]))
    assert len(lexicon.words) == len(symbols) == len(set(symbols.tolist())) == 70_000


def test_rare_words_use_subwords_as_targets_and_context(spark):
    def make_phrase(marker: int, stem: int, suffix: int) -> str:
        """Return a marker and a unique synthetic word; in training, the stem matches the marker."""
        return f"mark{marker} {['abcd', 'wxyz'][stem]}{suffix:04d}"

    texts = [
        make_phrase(label, label, suffix) for suffix in range(3000) for label in (0, 1)
    ]
    config = TrainingConfig(phases=1, batch_tokens=128, learning_rate=0.3)
    model = fit_masked_model(make_documents_df(spark, texts), training=config)
    assert set(model.lexicon.words.to_pylist()) == {b"mark0", b"mark1"}

    def score_marker_and_stem(text: str) -> np.ndarray:
        symbols = model.lexicon.encode(pa.array([text]))[0]
        stream = np.pad(symbols, 2, constant_values=model.network.edge)
        assert symbols.tolist() == encode_words(model.lexicon, text.encode().split())
        return model.network.log_probabilities(stream, np.array([2, 3]))

    for marker in (0, 1):
        matched, mismatched = (
            score_marker_and_stem(make_phrase(marker, stem, 5123))
            for stem in (marker, 1 - marker)
        )
        assert (matched > mismatched + 1).all()


def test_encode_handles_hash_collisions(model, monkeypatch):
    existing_hash = model.lexicon.hashes[0]
    monkeypatch.setattr(
        "isotherm.llm.lexicon._hashes", lambda words: np.full(len(words), existing_hash)
    )
    symbols, _, _ = model.lexicon.encode(pa.array(["other"]))
    assert symbols.tolist() == encode_words(model.lexicon, [b"other"])


def test_segments_cover_each_token_once_and_preserve_context(model):
    texts = pa.array([sums(0, 100), "", "left1"])
    symbols, _, _ = model.lexicon.encode(texts)
    long_segments, empty_segments, short_segments = (
        [np.frombuffer(segment, SYMBOL_DTYPE).tolist() for segment in segments]
        for segments in model.segments(texts).to_pylist()
    )
    padding = [model.network.edge] * 2
    padded = padding + symbols[:300].tolist() + padding
    assert long_segments == [padded[:132], padded[128:260], padded[256:]]
    assert (empty_segments, short_segments) == (
        [],
        [padding + [symbols[300]] + padding],
    )


def test_held_out_text_is_predicted_from_bidirectional_context(spark, model):
    valid_text = sums(1000)
    swapped_text = (
        valid_text.replace("sum0", "?").replace("sum1", "sum0").replace("?", "sum1")
    )
    docs = make_documents_df(spark, [valid_text, swapped_text, "zqx vvkj wpfh"])
    valid_loss, swapped_loss, gibberish_loss = column(
        with_pseudo_likelihood(docs, model), "token_loss"
    )
    # A unidirectional model could not achieve a loss below 2/3 * log(3).
    assert valid_loss < math.log(3) / 4
    assert valid_loss + 1 < swapped_loss < gibberish_loss


def test_log_likelihood_sums_all_tokens_regardless_of_batch_contents(spark, model):
    texts = [*make_edge_case_and_long_texts(), sums(5)]
    padding = [model.network.edge] * 2
    for row in with_pseudo_likelihood(make_documents_df(spark, texts), model).collect():
        words = (texts[row.doc_id] or "").encode().split()
        symbols = encode_words(model.lexicon, words)
        stream = np.array(padding + symbols + padding)
        log_probs = model.network.log_probabilities(stream, np.arange(len(symbols)) + 2)
        expected = log_probs.sum(dtype=float)
        assert (row.n_tokens, row.log_likelihood) == (
            len(words),
            pytest.approx(expected, rel=1e-4),
        )
        assert (row.token_loss is None) == (not words)


def test_tree_aggregation_matches_flat_parameter_averaging(spark, corpus):
    docs = make_documents_df(spark, corpus)
    config = TrainingConfig(phases=1, shard_tokens=8000, batch_tokens=512)
    flat_network, tree_network = (
        fit_masked_model(docs, training=replace(config, fan_in=fan_in)).network
        for fan_in in (256, 2)
    )
    assert tree_network.parameters == pytest.approx(flat_network.parameters, abs=1e-5)


def test_model_trained_on_empty_table_can_score(spark):
    model = fit_masked_model(make_documents_df(spark, []))
    [loss] = column(
        with_pseudo_likelihood(make_documents_df(spark, ["ab"]), model), "token_loss"
    )
    assert loss == pytest.approx(2 * math.log(512), rel=1e-4)


def test_each_task_pre_aggregates_its_replicas(spark, corpus, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    emitted_counts = []
    original_mean = pseudo_likelihood._mean_of_replicas

    def mean_spy(chunks_df, *args):
        emitted_counts.append(chunks_df.filter("chunk = 0").count())
        return original_mean(chunks_df, *args)

    monkeypatch.setattr(pseudo_likelihood, "_mean_of_replicas", mean_spy)
    docs = make_documents_df(spark, corpus)
    config = TrainingConfig(phases=1, shard_tokens=12_000 // parallelism)
    pre_aggregated = fit_masked_model(docs, training=config).network
    monkeypatch.setattr(pseudo_likelihood, "MAX_REPLICAS_PER_TASK", 1)
    baseline = fit_masked_model(docs, training=config).network
    assert emitted_counts[0] <= parallelism < emitted_counts[1]
    assert pre_aggregated.parameters == pytest.approx(baseline.parameters, abs=1e-5)


def test_deep_hierarchical_softmax_is_normalised_and_has_correct_gradient():
    rng = np.random.default_rng(3)
    untrained = WindowNetwork.untrained(
        1e4 / np.arange(1, 701), Architecture(2, 3, 4, 4), seed=0
    )
    network = replace(
        untrained, parameters=rng.normal(0, 0.5, len(untrained.parameters))
    )
    streams = np.concatenate([[4, 700, symbol, 0, 17] for symbol in range(700)])
    positions = np.arange(700) * 5 + 2
    assert np.exp(network.log_probabilities(streams, positions)).sum() == pytest.approx(
        1
    )

    def loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return -perturbed.log_probabilities(stream, positions).sum()

    stream = rng.integers(700, size=len(streams))
    directions = rng.normal(0, 1, (10, len(network.parameters)))
    directional_derivatives = [
        (loss(step) - loss(-step)) / 2e-6 for step in directions * 1e-6
    ]
    assert directions @ network.gradient(stream, positions) == pytest.approx(
        directional_derivatives, abs=1e-4
    )


def make_deep_network(weight_std: float) -> WindowNetwork:
    untrained = WindowNetwork.untrained(
        1e4 / np.arange(1, 3001), Architecture(2, 4, 4, 6), seed=0
    )
    weights = np.random.default_rng(4).normal(0, weight_std, len(untrained.parameters))
    return replace(untrained, parameters=weights)


def compute_reference_score(network: WindowNetwork, window: np.ndarray) -> float:
    """Compute the log probability of a five-symbol window's centre, one tree node at a time."""
    embeddings, hidden_weights, class_weights, node_weights = network._layers(
        network.parameters
    )
    inputs = np.append(embeddings[np.delete(window, 2)], 1.0)
    hidden = np.append(np.tanh(inputs @ hidden_weights), 1)
    target = window[2]
    class_id = np.searchsorted(network.class_bounds, target, side="right") - 1
    log_prob = class_weights[class_id] @ hidden - np.logaddexp.reduce(
        class_weights @ hidden
    )
    low, high = network.class_bounds[class_id : class_id + 2]
    while high - low > 1:
        node = (low + high) // 2
        low, high, sign = (node, high, 1) if target >= node else (low, node, -1)
        log_prob -= np.logaddexp(0, -sign * node_weights[node] @ hidden)
    return log_prob


@pytest.mark.parametrize("spread", [0.5, 400])
def test_batched_scores_match_reference_for_frequent_and_rare_symbols(
    spread, monkeypatch
):
    monkeypatch.setattr("isotherm.llm.window_network.SYMBOLS_PER_STEP", 200)
    monkeypatch.setattr("isotherm.llm.window_network.SYMBOLS_PER_SORT", 2000)
    network = make_deep_network(spread)
    stream = np.random.default_rng(5).zipf(1.2, 3004) % 3000
    expected = [
        compute_reference_score(network, stream[start : start + 5])
        for start in range(3000)
    ]
    assert network.log_probabilities(stream, np.arange(3000) + 2) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("size", [1, 8, 1003])
def test_training_step_applies_one_adagrad_update_per_layer(size):
    rng = np.random.default_rng(6)
    network = make_deep_network(0.5)
    stream = rng.zipf(1.2, size + 4) % 3000
    positions = np.arange(size) + 2
    assert sorted(layer for layer, *_ in network._slopes(stream, positions)) == [
        0,
        1,
        2,
        3,
    ]

    def loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return -sum(
            compute_reference_score(perturbed, stream[start : start + 5])
            for start in range(size)
        )

    gradient = network.gradient(stream, positions)
    expected = network.parameters.copy()
    step = rng.normal(0, 1e-6, len(gradient))
    assert step @ gradient == pytest.approx((loss(step) - loss(-step)) / 2, rel=1e-5)
    for weights, layer_gradient in zip(
        network._layers(expected), network._layers(gradient)
    ):
        weights -= (
            0.1
            * layer_gradient
            / np.sqrt(1 + (layer_gradient**2).mean(axis=1, keepdims=True))
        )
    network.learn(stream, positions, 0.1, network.blank_history())
    assert np.abs(network.parameters - expected).max() < 1e-9


def test_count_tokens_emits_bounded_number_of_rows_per_task():
    batch = pa.record_batch([[" ".join(f"w{i}" for i in range(20_000))]], ["text"])
    assert sum(map(len, _count_tokens(iter([batch])))) <= 256


def test_word_counts_are_aggregated_across_arrow_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "3")
    try:
        lexicon = build_lexicon(
            make_documents_df(spark, ["a b a", None, " "] * 20), "text", 5
        )
    finally:
        spark.conf.set(config_key, original_value)
    assert lexicon.counts[encode_words(lexicon, [b"a", b"b"])].tolist() == [40, 20]
    assert lexicon.counts.sum() == 60


def test_frequent_words_skip_full_lookup(model, monkeypatch):
    original_lookup = Lexicon._entries
    looked_up_tokens = []

    def lookup_spy(lexicon, tokens):
        looked_up_tokens.extend(tokens.to_pylist())
        return original_lookup(lexicon, tokens)

    monkeypatch.setattr(Lexicon, "_entries", lookup_spy)
    model.lexicon.encode(pa.array([sums(1), "other"]))
    assert looked_up_tokens == [b"other"]


def test_encode_distinguishes_words_with_shared_prefix(spark):
    known_words = ["x" * size for size in (1, 8, 15, 16, 18)] + ["y\0", "\u00e9" * 8]
    unknown_words = ["x" * size for size in (7, 9, 14, 17)] + [
        "x\0",
        "y",
        "\0",
        "x\x1cx",
        "x\u00a0",
    ]
    lexicon = build_lexicon(
        make_documents_df(spark, [" ".join(known_words)] * 5), "text", 5
    )
    texts = ["", " \t\n\v\f\r".join(known_words + unknown_words), "x", "x", " "]
    symbols, offsets, token_counts = lexicon.encode(pa.array(texts))
    for text, text_symbols, count in zip(
        texts, np.split(symbols, offsets[1:-1]), token_counts, strict=True
    ):
        words = text.encode().split()
        assert (text_symbols.tolist(), count) == (
            encode_words(lexicon, words),
            len(words),
        )
