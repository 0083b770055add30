"""Byte-level BPE with tiktoken: encode text to token ids and decode token ids to raw bytes."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

from isotherm.llm.batches import (
    CHUNK_CHARS,
    with_batch_columns,
    make_arrow_udf,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    pieces,
)
from isotherm.llm.vocabularies import SPLIT_PATTERN, compile_boundary_pattern

# Unicode White_Space characters, equivalent to \s in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_WHITESPACE_CHARS = 100_000
# A single match of the split pattern that is long enough to overflow tiktoken's regex stack.
LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![{_SPACE}])([{_SPACE}]{{{LONG_WHITESPACE_CHARS},}})(?![^{_SPACE}])"
)


class BytePairCodec:
    """BPE tokenizer loaded from a local rank file with one base64 token and its rank per line.

    The file is read once on the driver, and the vocabulary is serialized with the tasks.
    """

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS):
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._split_by(SPLIT_PATTERN)
        self._boundary = compile_boundary_pattern()
        self._piece_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token ids. Long texts are chunked without changing the result."""
        return np.concatenate(
            [np.array(ids, np.int32) for ids in self._encode_pieces(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), CHUNK_CHARS)
        chunks = (ids[start : start + CHUNK_CHARS].tolist() for start in starts)
        return b"".join(map(self._encoding.decode_bytes, chunks))

    def _encode_pieces(self, text: str) -> Iterator[list[int]]:
        for chunk in pieces(text, self._boundary, self._piece_chars):
            parts = (
                LONG_WHITESPACE_PATTERN.split(chunk)
                if len(chunk) >= LONG_WHITESPACE_CHARS
                else [chunk]
            )
            for index, part in enumerate(parts):
                is_whitespace = index % 2
                yield (
                    self._split_by("(?s).+") if is_whitespace else self._encoding
                ).encode_ordinary(part)

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def with_token_ids(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full text without special tokens.

    Null or empty text yields an empty array, and special-token strings are encoded as ordinary
    text. Rows are encoded independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through, and an existing ``token_ids`` column is replaced.
    """

    def encode_batch(texts):
        return (_to_token_lists(list(map(codec.encode, texts.to_pylist()))),)

    return with_batch_columns(docs, text, encode_batch, "token_ids array<int>")


def with_round_trip(
    docs: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Like :func:`with_token_ids`, but also add or replace two binary columns in the same pass.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the layout that trainers
    memory-map from disk. ``decoded`` holds the bytes that the ids decode to.
    """

    def round_trip_batch(texts):
        encoded = list(map(codec.encode, texts.to_pylist()))
        packed = [ids.astype("<u4").tobytes() for ids in encoded]
        return _to_token_lists(encoded), packed, list(map(codec.decode, encoded))

    output_schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_batch_columns(docs, text, round_trip_batch, output_schema)


def decode_token_ids(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode token ids to raw bytes, leaving incomplete UTF-8 sequences unchanged.

    A null array is treated as empty. The result is null if any id is null or out of vocabulary.
    """

    def decode_row(ids):
        try:
            return None if np.isnan(ids).any() else codec.decode(ids.astype(np.int64))
        except (KeyError, OverflowError):
            return None

    def decode_batch(id_lists):
        ids, offsets = flatten_list_array(id_lists)
        return pa.array(map(decode_row, np.split(ids, offsets[1:-1])), pa.binary())

    return make_arrow_udf(decode_batch, "binary")(token_ids)


def _to_token_lists(encoded: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
    )
