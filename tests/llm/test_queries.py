"""Contract tests for the operators and end-to-end query tests with production settings."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, explode, lit, unhex

from isotherm.llm import queries
from isotherm.llm.bpe import BytePairCodec, with_token_ids
from isotherm.llm.fingerprints import with_fingerprint
from isotherm.llm.language import fit_language_filters, with_language
from isotherm.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from isotherm.llm.secret_scan import with_secrets
from isotherm.llm.simhash import find_near_duplicate_groups, with_simhash
from isotherm.llm.token_counts import load_token_counter, with_token_count
from isotherm.llm.vector_search import build_index, search
from isotherm.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)

# Operators that add columns, keyed by their space-separated output column names.
ANNOTATORS = {
    "fingerprint": with_fingerprint,
    "lang_pred score": lambda docs: with_language(docs, fit_language_filters(docs)),
    "token_ids": lambda docs: with_token_ids(
        docs, BytePairCodec(vocabulary_path(queries.RANK_FILE))
    ),
    "n_tokens": lambda docs: with_token_count(
        docs, load_token_counter(vocabulary_path(queries.COUNTING_TOKENIZER))
    ),
    "n_tokens log_likelihood token_loss": lambda docs: with_pseudo_likelihood(
        docs, fit_masked_model(docs)
    ),
    "secrets": with_secrets,
}
QUERIES = [
    queries.identify_languages,
    queries.encode_documents,
    queries.mix_sources,
    queries.count_tokens,
    queries.group_near_duplicates,
    queries.find_neighbours,
    queries.score_quality,
    queries.score_likelihood,
    queries.scan_secrets,
]


@pytest.fixture(scope="module")
def tables(sample_dir):
    names = ("documents", "labels", "embeddings")
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in names}


@pytest.fixture
def result(spark, sample_dir, tables):
    """Return a query runner that checks for one row per document and joins documents and labels."""

    def run_query(query):
        result_pdf = query(spark, sample_dir).toPandas()
        assert sorted(result_pdf.doc_id) == sorted(
            tables["documents"]["doc_id"].to_pylist()
        )
        result_pdf = result_pdf.merge(
            tables["documents"].to_pandas(), on="doc_id", suffixes=("", "_given")
        )
        return result_pdf.merge(tables["labels"].to_pandas(), on="doc_id", how="left")

    return run_query


@pytest.mark.parametrize("names", ANNOTATORS)
def test_duplicate_rows_and_conflicting_columns_pass_through(spark, names):
    docs = make_documents_df(
        spark, ["ka ki", "ka ki", None], ["ka"] * 3, ids=[None, None, 1]
    )
    annotated_df = ANNOTATORS[names](with_conflicting_columns(docs))
    added_columns = names.split()
    assert sorted(annotated_df.columns) == sorted(
        {*docs.columns, *CONFLICTING_COLUMNS, *added_columns}
    )
    first, second, _ = sorted(annotated_df.collect(), key=lambda row: row.text is None)
    assert first == second
    assert all(
        (first[name] == "mine") == (name not in added_columns)
        for name in CONFLICTING_COLUMNS
    )


def test_near_duplicate_grouping_and_vector_search_ignore_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, ["a b c", "A B C"]))
    assert [row.component_id for row in find_near_duplicate_groups(docs).collect()] == [
        0,
        0,
    ]
    vectors_df = docs.withColumns({"vec_id": col("doc_id"), "embedding": lit([2.0])})
    neighbours_df = search(build_index(vectors_df), vectors_df, 1)
    assert sorted(neighbours_df.collect()) == [(0, 1, 1, 4), (1, 1, 0, 4)]


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    texts = array(
        unhex(lit("61FF62")).cast("string"), lit("a\N{REPLACEMENT CHARACTER}b")
    )
    docs = spark.range(1).select(explode(texts).alias("text"))
    assert with_simhash(docs).select("fingerprint").distinct().count() == 1


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tables, tmp_path, query):
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_identify_languages_is_accurate_on_held_out_documents(result):
    result_pdf = result(queries.identify_languages)
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98
    assert result_pdf.score.between(0, 1).all()


def test_score_quality_is_accurate_on_held_out_documents(result):
    result_pdf = result(queries.score_quality).dropna(subset="quality")
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == result_pdf.quality)[
        result_pdf.held_out
    ].mean() > 0.95


def test_encode_documents_round_trips_every_text(result):
    result_pdf = result(queries.encode_documents)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in result_pdf.text]
    assert result_pdf.decoded_sha256.tolist() == digests


def test_count_tokens_reports_byte_length_and_over_limit_flag(result):
    result_pdf = result(queries.count_tokens)
    assert result_pdf.n_bytes.tolist() == [
        len(text.encode()) for text in result_pdf.text
    ]
    assert (
        result_pdf.over_limit == (result_pdf.n_tokens > 512)
    ).all() and 0 < result_pdf.over_limit.mean() < 1


def test_mix_sources_allocates_word_budget_by_cyclic_weights(result):
    by_source = result(queries.mix_sources).groupby("source")
    weights = np.resize([1, 2, 3], len(by_source))
    targets = by_source["size"].sum().sum() * weights / weights.sum()
    assert by_source.target.first().tolist() == pytest.approx(targets)
    assert (abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2).all()


def test_mix_sources_reports_per_row_sizes_for_duplicate_ids(spark, tmp_path):
    docs = make_documents_df(spark, ["a b", "a b", "c d e", None], ids=[1, 1, 1, None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.mix_sources(spark, str(tmp_path)).select(
        "size", "source_size", "taken"
    )
    assert sorted(result_df.collect()) == [(0, 7, 0), (2, 7, 2), (2, 7, 2), (3, 7, 3)]


def test_score_likelihood_covers_every_token(result):
    result_pdf = result(queries.score_likelihood)
    assert result_pdf.n_tokens.tolist() == [
        len(text.encode().split()) for text in result_pdf.text
    ]
    assert np.allclose(
        result_pdf.token_loss * result_pdf.n_tokens, -result_pdf.log_likelihood
    )
    assert (result_pdf.token_loss > 0).all()


def test_model_trained_on_clean_documents_has_higher_loss_on_unseen_junk(result):
    def score_with_clean_model(spark, data_dir):
        docs, labels_df = (
            queries.read_table(spark, data_dir, name)
            for name in ("documents", "labels")
        )
        train_df = docs.join(
            labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id"
        )
        return with_pseudo_likelihood(docs, fit_masked_model(train_df))

    losses = (
        result(score_with_clean_model)
        .query("doc_id % 2 == 1")
        .groupby("quality")
        .token_loss
    )
    assert losses.median()[0] > losses.quantile(0.95)[1]


def test_scan_secrets_reports_spans_counts_and_checksum(result):
    result_pdf = result(queries.scan_secrets)
    assert result_pdf.n_hex.tolist() == [
        len(re.findall("[0-9a-f]{16,}", text)) for text in result_pdf.text
    ]
    assert (
        result_pdf.n_access.tolist()
        == result_pdf.text.str.count("AKIA[A-Z0-9]{14,}").tolist()
    )
    assert (
        result_pdf.n_assign.tolist()
        == result_pdf.spans.str.count("assign:").tolist()
        != [0] * len(result_pdf)
    )
    for row in result_pdf.itertuples():
        rule_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # These are fake test credentials.
    expected = {
        None: "",
        "apikey=elevenchars": "",
        '😀\0PassWord\' : "correct.horse"': "assign:2:28",
        "token=AKIA" + "0" * 16: "assign:0:26,access:6:26,hex:10:26",
        "0" * 15 + "api_key=twelve_chars": "hex:0:16,assign:15:35",
    }
    make_documents_df(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.scan_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
