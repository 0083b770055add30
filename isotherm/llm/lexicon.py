"""Build the language model's symbol vocabulary from corpus-wide word counts.

Tokens are split on ASCII whitespace, preserving case and punctuation. Every token that meets the
minimum count gets a symbol, with no limit on vocabulary size. Rare tokens are split into four-byte
pieces, and rare pieces fall back to single bytes. Pieces and bytes carry an end-of-token flag, so
every token is encoded losslessly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isotherm.llm.batches import (
    slice_by_size,
    to_binary_array,
    to_byte_buffer,
    segment_arange,
    sizes_to_offsets,
    sanitize_text,
    sum_segments,
)
from isotherm.workspace import materialize, release

COUNTING_BATCH_BYTES = 8 << 20
# Each batch's counts are shuffled as one row per hash bucket instead of one row per word.
NUM_BUCKETS = 256
BUCKET_SCHEMA = "bucket long, words binary, lengths binary, counts binary"
PACKED_COLUMNS = ("words", "lengths", "counts")
PACKED_DTYPE = np.dtype("<i4")
SYMBOL_DTYPE = np.dtype(np.uint32)
# A piece packs its space-padded bytes into an integer. A token's last piece adds END_OF_TOKEN_FLAG.
PIECE_DTYPE = np.dtype("<u4")
END_OF_TOKEN_FLAG = 1 << 32
SPACE = ord(" ")
# 256 symbols for non-final bytes, followed by 256 for bytes that end a token.
NUM_BYTE_SYMBOLS = 512
# Frequent words shorter than KEY_BYTES are cached in a small table to skip the full search.
KEY_BYTES = 16
KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
LOOKUP_CACHE_BITS = 20


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary whose ``symbols`` map ``words``, ``pieces`` and bytes to IDs, most frequent first.

    ``counts`` is indexed by symbol ID. Pieces are sorted by value and words by their ``hashes``.
    """

    words: pa.BinaryArray
    hashes: np.ndarray
    pieces: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened symbol IDs, per-text offsets and per-text token counts."""
        data, boundaries, text_offsets = _find_token_boundaries(texts)
        cached_symbols = self._common(
            _build_token_keys(data, boundaries[::2], boundaries[1::2])
        )
        cache_misses = _take_tokens(
            data, boundaries, np.flatnonzero(cached_symbols < 0)
        ).dictionary_encode()
        entries, entry_offsets = self._entries(cache_misses.dictionary)
        dict_indices = cache_misses.indices.to_numpy()
        sizes = np.diff(entry_offsets)[dict_indices]
        uncached_symbols = self.symbols[entries][
            np.repeat(entry_offsets[dict_indices], sizes) + segment_arange(sizes)
        ]
        symbols, token_offsets = _expand_missing_entries(
            cached_symbols, uncached_symbols, sizes_to_offsets(sizes)
        )
        return (
            symbols.view(SYMBOL_DTYPE),
            token_offsets[text_offsets],
            np.diff(text_offsets),
        )

    @cached_property
    def _shortcuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup cache holding the key and symbol of the most frequent short word in each slot."""
        symbols = self.symbols[: len(self.words)].astype(np.int32)
        cache_size = 1 << LOOKUP_CACHE_BITS
        data, offsets = to_byte_buffer(self.words)
        cacheable = np.flatnonzero(
            (np.diff(offsets) < KEY_BYTES) & (symbols < cache_size)
        )
        keys = _build_token_keys(data, offsets[cacheable], offsets[cacheable + 1])
        symbols = symbols[cacheable]
        slots = _hash_to_slots(keys)
        cached_symbols = np.full(cache_size, cache_size, np.int32)
        np.minimum.at(cached_symbols, slots, symbols)
        cached_keys = np.zeros((cache_size, 2), np.uint64)
        selected = np.flatnonzero(cached_symbols[slots] == symbols)
        cached_keys[slots[selected]] = keys.take(selected, axis=0)
        return cached_keys, cached_symbols

    def _common(self, keys: np.ndarray) -> np.ndarray:
        """Return the cached symbol for each token key, or -1 on a cache miss."""
        (cached_keys, symbols), slots = self._shortcuts, _hash_to_slots(keys)
        differences = cached_keys.take(slots, axis=0) ^ keys
        return np.where(differences[:, 0] | differences[:, 1], -1, symbols.take(slots))

    def _entries(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``symbols`` that encode the tokens, and per-token offsets."""
        word_indices = _find_sorted_indices(self.hashes, _hashes(tokens))
        matched = np.flatnonzero(word_indices >= 0)
        is_collision = pc.not_equal(
            tokens.take(matched), self.words.take(word_indices[matched])
        )
        word_indices[matched[is_collision.to_numpy(zero_copy_only=False)]] = -1
        pieces, token_offsets = _pieces(tokens.filter(word_indices < 0))
        piece_indices = _find_sorted_indices(self.pieces, pieces)
        byte_ids, piece_offsets = _pieces_to_bytes(pieces[piece_indices < 0])
        subword_indices, offsets = _expand_missing_entries(
            piece_indices, byte_ids + len(self.pieces), piece_offsets
        )
        return _expand_missing_entries(
            word_indices, subword_indices + len(self.words), offsets[token_offsets]
        )


def build_lexicon(docs: DataFrame, text: str, min_count: int) -> Lexicon:
    """Build a lexicon of the tokens and rare-token pieces seen at least ``min_count`` times."""
    bucket_counts = docs.select(sanitize_text(text)).mapInArrow(
        _count_tokens, BUCKET_SCHEMA
    )
    is_frequent = col("count") >= min_count
    total_count = F.sum("count").alias("count")
    word_counts = materialize(
        bucket_counts.groupBy("bucket").applyInArrow(
            _merge_bucket_counts, "word binary, count long"
        )
    )
    partial_piece_counts = word_counts.filter(~is_frequent).mapInArrow(
        _count_pieces, "piece long, count long"
    )
    piece_counts = materialize(partial_piece_counts.groupBy("piece").agg(total_count))
    partial_byte_counts = piece_counts.filter(~is_frequent).mapInArrow(
        _count_bytes, "byte long, count long"
    )
    byte_counts = np.zeros(NUM_BYTE_SYMBOLS, np.int64)
    for byte, count in partial_byte_counts.groupBy("byte").agg(total_count).collect():
        byte_counts[byte] = count
    hashed_words = word_counts.filter(is_frequent).mapInArrow(
        _with_hashes, "word binary, count long, hash long"
    )
    words = hashed_words.toArrow().sort_by(
        [("hash", "ascending"), ("word", "ascending")]
    )
    pieces = piece_counts.filter(is_frequent).toArrow().sort_by("piece")
    release(word_counts, piece_counts)
    counts = np.concatenate(
        [words["count"].to_numpy(), pieces["count"].to_numpy(), byte_counts]
    )
    order = np.argsort(-counts, kind="stable")
    return Lexicon(
        words["word"].combine_chunks(),
        words["hash"].to_numpy(),
        pieces["piece"].to_numpy(),
        np.argsort(order).astype(SYMBOL_DTYPE),
        counts[order],
    )


def _find_token_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, interleaved token starts and ends, and per-text token offsets."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    data, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(space.type), empty, space)
    )
    is_whitespace = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    return data, boundaries, np.searchsorted(boundaries, byte_offsets) // 2


def _take_tokens(
    data: np.ndarray, boundaries: np.ndarray, indices: np.ndarray
) -> pa.BinaryArray:
    return to_binary_array(data, np.append(boundaries, len(data))).take(2 * indices)


def _build_token_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each token's first ``KEY_BYTES`` into two integers; shorter tokens get unique keys.

    Keys are zero-padded. Bytes are XORed with a space, which no token contains, so zero always
    means padding.
    """
    padded = np.concatenate([data ^ SPACE, np.zeros(KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=1)
    masks = KEY_MASKS.take(ends - starts, axis=0, mode="clip")
    return windows[starts].view(np.uint64).reshape(-1, 2) & masks


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    hashes = keys[:, 0] * np.uint64(0x9E3779B97F4A7C15) + keys[:, 1] * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return (hashes >> 64 - LOOKUP_CACHE_BITS).view(np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), COUNTING_BATCH_BYTES
        ):
            data, boundaries, offsets = _find_token_boundaries(texts[batch_slice])
            tokens = pa.table(
                {"word": _take_tokens(data, boundaries, np.arange(offsets[-1]))}
            )
            word_counts = tokens.group_by("word", use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from (
                _pack_by_bucket(chunk["word"], chunk["count_all"])
                for chunk in _to_combined_batches(word_counts)
            )


def _to_combined_batches(table: pa.Table) -> list[pa.RecordBatch]:
    return table.combine_chunks().to_batches() if table.num_rows else []


def _pack_by_bucket(words: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    buckets = (_hashes(words) % NUM_BUCKETS).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    bucket_offsets, (data, byte_offsets) = sizes_to_offsets(
        bucket_sizes[nonempty_buckets]
    ), to_byte_buffer(words.take(order))
    int_arrays = [
        values.astype(PACKED_DTYPE)
        for values in (np.diff(byte_offsets), counts.to_numpy()[order])
    ]
    packed = [
        to_binary_array(values, bucket_offsets * PACKED_DTYPE.itemsize)
        for values in int_arrays
    ]
    columns = [
        nonempty_buckets,
        to_binary_array(data, byte_offsets[bucket_offsets]),
        *packed,
    ]
    return pa.record_batch(columns, ["bucket", *PACKED_COLUMNS])


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally sum the partial word counts for one bucket."""
    totals: list[pa.RecordBatch] = []
    for batch in batches:
        data, lengths, counts = (
            to_byte_buffer(batch[name])[0] for name in PACKED_COLUMNS
        )
        words = to_binary_array(data, sizes_to_offsets(lengths.view(PACKED_DTYPE)))
        partial_counts = pa.record_batch(
            [words, counts.view(PACKED_DTYPE).astype(np.int64)], ["word", "count"]
        )
        totals = _sum_counts_by_key([*totals, partial_counts], "word")
    yield from totals


def _sum_counts_by_key(batches: list[pa.RecordBatch], key: str) -> list[pa.RecordBatch]:
    groups = pa.Table.from_batches(batches).group_by(key, use_threads=False)
    sums = groups.aggregate([("count", "sum")]).select([key, "count_sum"])
    return _to_combined_batches(sums.rename_columns([key, "count"]))


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, offsets = _pieces(batch["word"])
        counts = np.repeat(batch["count"].to_numpy(), np.diff(offsets))
        yield from _sum_counts_by_key(
            [pa.record_batch([pieces, counts], ["piece", "count"])], "piece"
        )


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_ids, offsets = _pieces_to_bytes(batch["piece"].to_numpy())
        counts = np.repeat(batch["count"].to_numpy(), np.diff(offsets))
        yield pa.record_batch([byte_ids, counts], ["byte", "count"])


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("hash", pa.array(_hashes(batch["word"])))


def _hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each token by summing position-dependent hashes of its bytes."""
    data, offsets = to_byte_buffer(tokens)
    byte_hashes = (segment_arange(np.diff(offsets)) * 256 + data + 1).view(np.uint64)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
        byte_hashes *= np.uint64(multiplier)
        byte_hashes ^= byte_hashes >> 31
    return sum_segments(byte_hashes, offsets).view(np.int64)


def _pieces(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split tokens into four-byte pieces and return them with per-token offsets."""
    data, byte_offsets = to_byte_buffer(tokens)
    lengths = np.diff(byte_offsets)
    offsets = sizes_to_offsets(-(-lengths // PIECE_DTYPE.itemsize))
    padded = np.full(offsets[-1] * PIECE_DTYPE.itemsize, SPACE, np.uint8)
    padded[
        np.repeat(offsets[:-1] * PIECE_DTYPE.itemsize, lengths)
        + segment_arange(lengths)
    ] = data
    pieces = padded.view(PIECE_DTYPE).astype(np.int64)
    pieces[offsets[1:] - 1] += END_OF_TOKEN_FLAG
    return pieces, offsets


def _pieces_to_bytes(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pieces' bytes, with 256 added to token-final bytes, and per-piece offsets."""
    padded = pieces.astype(PIECE_DTYPE).view(np.uint8).reshape(-1, PIECE_DTYPE.itemsize)
    is_token_byte = padded != SPACE
    byte_ids = padded[is_token_byte].astype(np.int64)
    offsets = sizes_to_offsets(is_token_byte.sum(axis=1))
    byte_ids[offsets[1:] - 1] += 256 * (pieces >= END_OF_TOKEN_FLAG)
    return byte_ids, offsets


def _find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or -1 if it is absent."""
    indices = np.full(len(queries), -1)
    if len(sorted_values):
        # Search in ascending order for better CPU cache locality on large arrays.
        order = np.argsort(queries)
        candidates = np.searchsorted(sorted_values, queries[order]).clip(
            max=len(sorted_values) - 1
        )
        indices[order] = np.where(
            sorted_values[candidates] == queries[order], candidates, -1
        )
    return indices


def _expand_missing_entries(
    entries: np.ndarray, replacements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each -1 with the next slice of ``replacements``; return entries and new offsets."""
    sizes = np.ones(len(entries), np.int64)
    sizes[entries < 0] = np.diff(offsets)
    expanded = np.repeat(entries, sizes)
    expanded[expanded < 0] = replacements
    return expanded, sizes_to_offsets(sizes)
