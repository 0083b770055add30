import base64
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Prepend

from isotherm.frames import create_small_dataframe
from isotherm.llm.batches import pieces
from isotherm.llm.bpe import (
    BytePairCodec,
    decode_token_ids,
    with_round_trip,
    with_token_ids,
)
from isotherm.llm.token_counts import load_token_counter, with_token_count
from isotherm.llm.vocabularies import (
    SPLIT_PATTERN,
    compile_boundary_pattern,
    vocabulary_path,
)
from tests.llm.corpus import column, make_documents_df, make_edge_case_and_long_texts

RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 \u3000▁'sx7.!é日、の",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(RANKS)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(vocabulary_path(RANKS))


@pytest.fixture(scope="module", params=TOKENIZERS)
def counter_and_library(request):
    path = vocabulary_path(request.param)
    if path.endswith(".model"):
        return load_token_counter(path), SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return load_token_counter(path), lambda text: tokenizer.encode(
        text, add_special_tokens=False
    )


@settings(max_examples=500, deadline=None)
@given(tricky_texts)
def test_splitting_at_safe_boundaries_preserves_regex_matches(text):
    chunks = list(pieces(text, compile_boundary_pattern(), size=1))
    matches = [
        match for chunk in chunks for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_special_tokens_are_not_split():
    chunks = pieces(
        "a<|endoftext|>b endoftext|",
        compile_boundary_pattern(["<|endoftext|>"]),
        size=1,
    )
    assert list(chunks) == ["a", "<|endoftext|>b", " endoftext", "|"]


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, codec, library):
    texts = make_edge_case_and_long_texts()
    two_step_columns = {
        "ids": col("token_ids"),
        "raw": decode_token_ids("token_ids", codec),
    }
    two_step_df = with_token_ids(make_documents_df(spark, texts), codec).withColumns(
        two_step_columns
    )
    for row in with_round_trip(two_step_df, codec).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == row.ids == library.encode_ordinary(text)
        assert row.decoded == row.raw == text.encode()
        assert row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)


@pytest.mark.parametrize("tail", ["", "word", "\nword"])
def test_encoding_of_long_whitespace_run_matches_tiktoken(codec, library, tail):
    text = "start" + " \n" * 60_000 + " " + tail
    assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_whitespace_run_too_long_for_tiktoken_round_trips(codec):
    text = "start" + " " * 1_500_000 + "end"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_preserves_invalid_utf8_and_returns_null_for_unknown_ids(
    spark, codec, library
):
    lead_byte_id = library.encode_single_token(b"\xf0")
    id_lists = [[lead_byte_id], None, [lead_byte_id, 99_999], [-1], [None]]
    ids_df = create_small_dataframe(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = column(ids_df.withColumn("raw", decode_token_ids("ids", codec)), "raw")
    assert decoded == [b"\xf0", b"", None, None, None]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_per_word_token_counting_matches_full_text_encoding(counter_and_library, texts):
    counter, encode = counter_and_library
    assert counter.by_word
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_token_counts_match_reference_for_edge_case_and_long_texts(
    spark, counter_and_library
):
    counter, encode = counter_and_library
    texts = [*make_edge_case_and_long_texts(), "a1,<|endoftext|>" * 10_000]
    counts = column(
        with_token_count(make_documents_df(spark, texts), counter), "n_tokens"
    )
    assert counts == [len(encode(text or "")) for text in texts]


def test_token_counter_falls_back_to_full_text_when_splitting_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZERS[0]))
    tokenizer.normalizer = Prepend("Text: ")
    tokenizer.save(path := str(tmp_path / "prepending.json"))
    [count] = load_token_counter(path).count(pa.array(["one two three"]))
    assert count == len(tokenizer.encode("one two three"))
