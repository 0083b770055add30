import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from isotherm.llm.queries import read_table
from isotherm.workspace import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_and_long_texts,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def steps(spark, sample_dir):
    """Run the pipeline and return its input, then each stage's output, as pandas DataFrames."""
    stage_dfs = [read_table(spark, sample_dir)]

    def materialize_spy(df):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_spy)
        patch.setattr(corpus_pipeline, "release", lambda df: None)
        assert corpus_pipeline.run(spark, sample_dir) is stage_dfs[-1]
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    return [df.toPandas() for df in stage_dfs]


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    spark, sample_dir, steps
):
    labels = read_table(spark, sample_dir, "labels").toPandas()
    retention_rates = labels.doc_id.isin(steps[1].doc_id).groupby(labels.quality).mean()
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98


def test_deduplication_keeps_lowest_doc_id(steps):
    before, after = steps[1:3]
    min_doc_ids = set(before.groupby("text").doc_id.min())
    assert set(after.doc_id) <= min_doc_ids and len(before) > len(after) > 0.9 * len(
        min_doc_ids
    )


def test_masks_secrets_and_leaves_other_texts_unchanged(steps):
    joined = steps[2].merge(steps[3], on="doc_id", suffixes=("_before", ""))
    changed = joined.text != joined.text_before
    assert len(joined) == len(steps[2]) and 0 < changed.mean() < 0.2
    assert (changed == joined.text.str.contains("[SECRET]", regex=False)).all()
    assert not joined.text.str.contains("AKIA[A-Z0-9]{14}|[0-9a-f]{16}").any()
    assert (joined.n_chars == joined.text.str.len()).all()


def test_mixing_resamples_documents_and_encoding_round_trips(steps):
    unmixed, mixed, encoded = steps[3:]
    assert set(mixed.doc_id) < set(
        unmixed.doc_id
    ) and mixed.doc_id.value_counts().max() in (2, 3)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in mixed.text]
    assert sorted(zip(encoded.doc_id, encoded.decoded_sha256)) == sorted(
        zip(mixed.doc_id, digests)
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, name
):
    texts = make_edge_case_and_long_texts()
    ids = [None, *range(len(texts) - 1)]
    docs = with_conflicting_columns(make_documents_df(spark, texts * 2, ids=ids * 2))
    result_df = materialize(STAGES[name](spark, docs, sample_dir))
    doc_id_counts = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    assert set(doc_id_counts.values()) == ({1} if name == "simhash_near_dedup" else {2})
    assert result_df.where("row <> 'mine'").isEmpty()
    assert result_df.dtypes == docs.dtypes or name == "bpe_encoding"
    assert STAGES[name](spark, make_documents_df(spark, []), sample_dir).collect() == []
