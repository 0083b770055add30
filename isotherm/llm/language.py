"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions
and are stored together, one bit per language in every slot, so the AND of an n-gram's slots is a
bitmask of the languages that contain it. A text's hits are counted per language and corrected for
each filter's false positive rate, and the language with the highest score is predicted.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

from isotherm.frames import create_small_dataframe
from isotherm.llm.batches import (
    MAX_BATCH_BYTES,
    with_batch_columns,
    slice_by_size,
    sizes_to_offsets,
    sanitize_text,
)
from isotherm.llm.draws import uniform
from isotherm.workspace import materialize, release

UNDETERMINED = "und"
MAX_LANGUAGES = 256

LONGEST_GRAM = 5
SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS
# The hash functions are disjoint bit fields of an n-gram's 64-bit hash, given by their shifts.
PROBE_SHIFTS = (64 - SLOT_BITS, 64 - 2 * SLOT_BITS)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCORING_WINDOW = 1 << 16
COUNTING_WINDOW = 2 * MAX_BATCH_BYTES
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most frequent language first.

    ``masks[i // 8, slot]`` has bit ``i % 8`` set if language ``i`` uses the slot. This takes 4 MB
    per eight languages, regardless of corpus size.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        texts = texts.to_pylist()
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED).tolist(),
            scores.max(axis=1) * has_letters,
        )

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return the n-gram hit rate for each text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        ngram_counts = np.zeros(len(texts))
        for text_indices, code_points, num_starts in _iter_code_point_windows(
            texts, SCORING_WINDOW
        ):
            rows = slice(text_indices[0], text_indices[-1] + 1)
            bin_offsets = (text_indices - text_indices[0]) * 256
            histograms = np.zeros((len(self.masks), bin_offsets[-1] + 256))
            for hashes, is_valid in _hash_ngrams(code_points, num_starts):
                for histogram, masks in zip(histograms, self._lookup(hashes)):
                    histogram += np.bincount(
                        bin_offsets + masks, is_valid, len(histogram)
                    )
            histograms = histograms.reshape(len(self.masks), -1, 256)
            hits[rows] += (histograms @ BITS_OF_BYTE).swapaxes(0, 1)
            ngram_counts[rows] += histograms[0].sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / ngram_counts.clip(1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        first, second = (
            (hashes >> shift).view(np.int64) & (SLOTS - 1) for shift in PROBE_SHIFTS
        )
        return self.masks.take(first, axis=1) & self.masks.take(second, axis=1)


def fit_language_filters(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    docs_per_language: int = 10_000,
    min_frequency: float = 2e-6,
    dominance: float = 4.0,
) -> LanguageFilters:
    """Fit a Bloom filter for each distinct non-null ``label``. At most 256 labels are supported.

    Each language is trained on about ``docs_per_language`` rows, sampled by ``key`` and then
    deduplicated by text. An n-gram is included if its relative frequency is at least
    ``min_frequency``, which bounds the filter's load factor, and is at most ``dominance`` times as
    high in any other language, which filters out quotations and label noise. Null and empty texts
    contribute no n-grams, and the model has no languages if there are no labelled rows.
    """
    labelled_df = docs.filter(col(label).isNotNull()).select(
        col(label).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
        uniform(key, text).alias("draw"),
    )
    label_counts = labelled_df.groupBy("label").count().orderBy(desc("count"), "label")
    label_counts = label_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} distinct values")
    sampling_rates_df = create_small_dataframe(
        docs.sparkSession,
        [
            (name, index, docs_per_language / count)
            for index, (name, count) in enumerate(label_counts)
        ],
        "label string, language int, quota double",
    )
    sample_df = labelled_df.join(broadcast(sampling_rates_df), "label").filter(
        "draw < quota"
    )
    counts_df = materialize(
        sample_df.select("language", "text")
        .distinct()
        .mapInArrow(_count_ngrams, "language int, gram long, count long")
        .groupBy("gram", "language")
        .agg(F.sum("count").alias("count"))
    )
    masks = _build_language_masks(
        _select_typical_ngrams(counts_df, min_frequency, dominance), len(label_counts)
    )
    release(counts_df)
    load_factors = [
        np.count_nonzero(masks[i // 8] & (1 << i % 8)) / SLOTS
        for i in range(len(label_counts))
    ]
    languages = [row.label for row in label_counts]
    return LanguageFilters(
        languages, masks, np.array(load_factors) ** len(PROBE_SHIFTS)
    )


def with_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its corrected n-gram hit rate as ``score``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties go to the language with more training rows, then by name. Each row is scored
    in full and independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return with_batch_columns(
        docs, text, filters.identify, "lang_pred string, score double"
    )


def _select_typical_ngrams(
    counts_df: DataFrame, min_frequency: float, dominance: float
) -> DataFrame:
    totals_df = counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    return (
        counts_df.join(broadcast(totals_df), "language")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency * dominance >= col("highest"))
    )


def _build_language_masks(ngrams_df: DataFrame, num_languages: int) -> np.ndarray:
    slots = [
        shiftrightunsigned("gram", shift).bitwiseAND(SLOTS - 1)
        for shift in PROBE_SHIFTS
    ]
    nonzero_cells = (
        ngrams_df.select("language", explode(array(*slots)).alias("slot"))
        .groupBy(
            (shiftright("language", 3) * SLOTS + col("slot")).cast("int").alias("cell")
        )
        .agg(bit_or(expr("shiftleft(1, language % 8)")).cast("short").alias("mask"))
        .toArrow()
    )
    masks = np.zeros(((num_languages + 7) // 8, SLOTS), np.uint8)
    masks.reshape(-1)[nonzero_cells["cell"].to_numpy()] = nonzero_cells[
        "mask"
    ].to_numpy()
    return masks


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slice_by_size(
                pc.binary_length(texts).to_numpy(), COUNTING_WINDOW
            ):
                for _, code_points, num_starts in _iter_code_point_windows(
                    texts[chunk].to_pylist(), COUNTING_WINDOW
                ):
                    for hashes, is_valid in _hash_ngrams(code_points, num_starts):
                        ngrams, counts = np.unique(
                            hashes[is_valid].view(np.int64), return_counts=True
                        )
                        columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                        yield pa.record_batch(columns, ["language", "gram", "count"])


def _iter_code_point_windows(
    texts: list[str], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Concatenate the texts and yield windows of up to ``size`` n-gram start positions.

    Each item holds the text index of every start, the normalized code points and the number of
    starts. Windows overlap so that every n-gram that starts in a window is complete.
    """
    offsets = sizes_to_offsets([len(text) + 2 for text in texts])
    stream = f" {'  '.join(texts)}{' ' * LONGEST_GRAM}"
    for start in range(0, offsets[-1], size):
        stop = min(start + size, offsets[-1])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        yield text_indices, _normalize_code_points(
            stream[start : stop + LONGEST_GRAM - 1]
        ), stop - start


def _normalize_code_points(text: str) -> np.ndarray:
    """Return lowercase code points, with 0 for anything other than letters and combining marks."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint64)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_lookup.take(code_points)


def _hash_ngrams(
    code_points: np.ndarray, num_starts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram hashes and a mask of those within a single padded word."""
    is_letter = code_points != 0
    hashes = (code_points[:num_starts] + 1) * MULTIPLIER
    is_valid = is_letter[:num_starts]
    yield hashes, is_valid
    within_word = np.ones(num_starts, bool)
    for offset in range(1, LONGEST_GRAM):
        ends_in_letter = is_letter[offset : offset + num_starts]
        hashes = (hashes + code_points[offset : offset + num_starts]) * MULTIPLIER
        yield hashes, (is_valid | ends_in_letter) if offset == 1 else within_word
        within_word = within_word & ends_in_letter
