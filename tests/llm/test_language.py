from dataclasses import replace

import numpy as np
import pytest

from isotherm.llm import language
from isotherm.llm.language import fit_language_filters, with_language
from tests.llm.corpus import SYLLABLES, column, make_documents_df, prose

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def filters(spark):
    labels = ["ka"] * 60 + ["sv"] * 30 + ["ру"] * 10
    texts = [prose(seed, language=lang) for seed, lang in enumerate(labels)]
    # Add a mislabeled text, an unlabeled text, and labeled rows with null or empty text.
    texts += [prose(100, language="sv"), prose(101), None, ""]
    return fit_language_filters(
        make_documents_df(spark, texts, [*labels, "ka", None, "sv", "sv"])
    )


def test_identifies_language_of_short_unseen_texts(spark, filters):
    labels = LANGUAGES * 20
    texts = [prose(1000 + seed, 3, lang).upper() for seed, lang in enumerate(labels)]
    assert (
        column(with_language(make_documents_df(spark, texts), filters), "lang_pred")
        == labels
    )


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, filters
):
    result_df = with_language(
        make_documents_df(spark, [None, "", "12 ²-!\u0301", "日本"]), filters
    )
    assert column(result_df, "lang_pred") == ["und", "und", "und", "ka"]
    assert column(result_df, "score") == [0, 0, 0, 0]


def test_long_text_is_scored_without_truncation(spark, filters):
    text = prose(1, 30_000, "ka") + " " + prose(2, 60_000, "ру")
    [row] = with_language(make_documents_df(spark, [text]), filters).collect()
    assert row.lang_pred == "ру"
    assert 0.6 < row.score < 0.75


def test_scores_match_exact_ngram_lookup(spark, monkeypatch):
    def extract_ngrams(text):
        words = [f" {word} " for word in text.lower().split()]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 6)
            for i in range(len(w) - n + 1)
        ]
        return [gram for gram in ngrams if gram != " "]

    train_texts = ["banana bandana", "cabana canal"]
    fitted_filters = fit_language_filters(
        make_documents_df(spark, train_texts, ["b", "c"]), dominance=1e9
    )
    texts = ["Band can", "", "nab a lab"]
    expected = [
        [
            np.mean(
                [gram in extract_ngrams(train_text) for gram in extract_ngrams(text)]
                or [0]
            )
            for train_text in train_texts
        ]
        for text in texts
    ]
    monkeypatch.setattr(language, "SCORING_WINDOW", 3)
    assert fitted_filters.shares(texts) == pytest.approx(np.array(expected), abs=1e-6)


def test_scores_correct_for_false_positives_of_saturated_bloom_filter(filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(
        np.uint8
    )
    rates = np.r_[0.81, filters.false_positive_rates[1:]]
    saturated_filters = replace(
        filters, masks=filters.masks | noise, false_positive_rates=rates
    )
    unseen_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 3000))
    )
    [scores] = saturated_filters.shares([f"{prose(7, 200, 'sv')} {unseen_text}"])
    assert scores.argmax() == filters.languages.index("sv")
    assert scores[0] < 0.15


def test_supports_more_languages_than_fit_in_one_mask_byte(spark):
    labels = [f"l{i:02d}" for i in range(11)]
    texts = [
        "".join(chr(0x4E00 + 10 * i + offset) for offset in range(9)) for i in range(11)
    ]
    docs = make_documents_df(spark, texts, labels)
    assert (
        column(with_language(docs, fit_language_filters(docs)), "lang_pred") == labels
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some words"])
    assert column(with_language(docs, fit_language_filters(docs)), "lang_pred") == [
        "und"
    ]
