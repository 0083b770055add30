"""Exact token counts using batch encoding that returns only sequence lengths.

Texts are split before spaces that are guaranteed token boundaries. The segments are mostly single
words and mostly duplicates, so each distinct segment in a batch is encoded once. Tokenizer batches
are sized by bytes, which keeps tokenizer memory usage flat regardless of text length.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from isotherm.llm.batches import (
    CHUNK_CHARS,
    with_batch_columns,
    slice_by_size,
    to_binary_array,
    to_byte_buffer,
    pieces,
    sum_segments,
)
from isotherm.llm.vocabularies import compile_boundary_pattern

TEXT_BATCH_BYTES = 16 << 20
ENCODER_BATCH_BYTES = 32 << 10

# The last UTF-8 byte of every whitespace character and of SentencePiece's space marker.
_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["▁"]
MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])

# Covers whitespace variants and phrases that a vocabulary with multi-word tokens would merge.
_PROBE_TEXTS = [
    " One of the best, in the end  -- it's 1 000.\n\n \tSo été 日本 語 ",
    "to be",
    " ",
    "",
]


@dataclass(frozen=True)
class TokenCounter:
    """Count tokens using ``lengths``, which returns the token count of each segment in a batch.

    With ``by_word``, texts are split into words; otherwise they are encoded whole. ``boundary``
    further splits oversized segments. ``prefix`` is prepended to every non-empty text.
    """

    lengths: Callable[[list[str]], list[int]]
    by_word: bool = False
    boundary: re.Pattern | None = None
    prefix: str = ""

    def count(self, texts: pa.Array) -> np.ndarray:
        if self.prefix:
            prefixed = pc.binary_join_element_wise(
                self.prefix, texts.cast(pa.string()), ""
            )
            texts = pc.if_else(pc.equal(texts, ""), "", prefixed)
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            spaces = np.flatnonzero(data == ord(" "))
            is_boundary[spaces] = ~MAY_END_SPACE[data[spaces - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        lengths = self._count_distinct(words.dictionary)[words.indices.to_numpy()]
        return sum_segments(lengths, np.searchsorted(boundaries, offsets))

    def _count_distinct(self, words: pa.Array) -> np.ndarray:
        sizes = pc.binary_length(words).to_numpy()
        counts = np.zeros(len(words), np.int64)
        for span in slice_by_size(sizes, ENCODER_BATCH_BYTES):
            batch = words[span].to_pylist()
            if self.boundary and sizes[span.start] > CHUNK_CHARS:
                counts[span] = sum(
                    self.lengths([chunk])[0] for chunk in pieces(*batch, self.boundary)
                )
            else:
                counts[span] = self.lengths(batch)
        return counts


def load_token_counter(path: str) -> TokenCounter:
    """Load a token counter from a Hugging Face ``.json`` or SentencePiece ``.model`` file.

    Fall back to encoding whole texts if splitting changes the token counts of the probe texts.
    """
    loaders = {
        ".json": _load_tokenizers_counters,
        ".model": _load_sentencepiece_counters,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(f"A tokenizer file ends in .json or .model, unlike {path}")
    text_counter, word_counter = loaders[Path(path).suffix](path)
    return (
        word_counter
        if word_counter.count(pa.array(_PROBE_TEXTS)).tolist()
        == text_counter.lengths(_PROBE_TEXTS)
        else text_counter
    )


def with_token_count(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count without padding, truncation or added special tokens.

    Null or empty text has zero tokens. Special-token strings in the text get the tokenizer
    library's default handling. Each row is counted independently, so duplicate rows are preserved
    and empty input gives empty output. Other columns pass through, and an existing ``n_tokens``
    column is replaced.
    """
    return with_batch_columns(
        docs,
        text,
        lambda texts: (counter.count(texts),),
        "n_tokens long",
        TEXT_BATCH_BYTES,
    )


def _load_tokenizers_counters(path: str) -> tuple[TokenCounter, TokenCounter]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(batch):
        # Spark already runs a task per core, and the library's threads each keep a growing cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        )

    text_counter = TokenCounter(count_tokens)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.single_word or " " in token.content
        for token in added_tokens
    ):
        return text_counter, text_counter
    pre_tokenizer = tokenizer.pre_tokenizer
    follows_split_pattern = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )
    boundary = (
        compile_boundary_pattern(token.content for token in added_tokens)
        if follows_split_pattern
        else None
    )
    return text_counter, replace(text_counter, by_word=True, boundary=boundary)


def _load_sentencepiece_counters(path: str) -> tuple[TokenCounter, TokenCounter]:
    processor = SentencePieceProcessor(model_file=path)

    def count_tokens(batch):
        return list(map(len, processor.encode(batch, num_threads=1)))

    def count_segment_tokens(batch):
        """Count tokens mid-text, using a dummy word to absorb the space the model prepends."""
        dummy_length, *lengths = count_tokens(
            [f"a{segment}" for segment in ["", *batch]]
        )
        return [length - dummy_length for length in lengths]

    return TokenCounter(count_tokens), TokenCounter(
        count_segment_tokens, by_word=True, prefix=" "
    )
