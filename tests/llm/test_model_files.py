from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, upper

from isotherm.frames import create_small_dataframe
from isotherm.llm.language import fit_language_filters, with_language
from isotherm.llm.model_files import load_model, save_model
from isotherm.llm.pseudo_likelihood import (
    MaskedModel,
    TrainingConfig,
    fit_masked_model,
    with_pseudo_likelihood,
)
from isotherm.llm.quality import Metadata, fit_quality_model, quality_score
from isotherm.llm.vector_search import build_index, search
from tests.llm.corpus import column, make_documents_df


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["the quick brown fox", "über den faulen Hund", "the lazy dog", None, ""]
    return make_documents_df(spark, texts).withColumn(
        "lang", expr("if(doc_id = 1, 'de', 'en')")
    )


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path / "model"))
        return load_model(spark, type(model), str(tmp_path / "model"))

    return save_and_load


def test_reloaded_language_filters_return_same_predictions(docs, reloaded):
    filters = fit_language_filters(docs)
    before_df, after_df = (
        with_language(docs, model) for model in (filters, reloaded(filters))
    )
    assert sorted(after_df.collect()) == sorted(before_df.collect())


def test_reloaded_masked_model_returns_same_scores(docs, reloaded):
    model = fit_masked_model(docs, min_count=2, training=TrainingConfig(phases=1))
    before_df, after_df = (
        with_pseudo_likelihood(docs, m) for m in (model, reloaded(model))
    )
    assert column(after_df, "log_likelihood") == column(before_df, "log_likelihood")


def test_quality_model_round_trips_only_if_metadata_uses_column_names(docs, reloaded):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    model = fit_quality_model(docs, labels_df, metadata=Metadata(categories=["lang"]))
    with pytest.raises(ValueError, match="name a column"):
        reloaded(replace(model, metadata=Metadata(categories=[upper("lang")])))
    before_df, after_df = (
        docs.withColumn("p", quality_score(m)) for m in (model, reloaded(model))
    )
    assert column(after_df, "p") == pytest.approx(column(before_df, "p"))


def test_index_round_trips_and_rejects_overwrite_and_wrong_model_type(
    spark, reloaded, tmp_path
):
    vectors = np.random.default_rng(0).normal(0, 1, (60, 8)).tolist()
    vectors_df = create_small_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    index = build_index(vectors_df)
    before_df, after_df = (
        search(idx, vectors_df, 3) for idx in (index, reloaded(index))
    )
    assert sorted(after_df.collect()) == sorted(before_df.collect())
    with pytest.raises(FileExistsError):
        reloaded(index)
    with pytest.raises(ValueError, match="holds no MaskedModel"):
        load_model(spark, MaskedModel, str(tmp_path / "model"))
