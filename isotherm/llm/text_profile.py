"""Feature extraction for the quality classifier: hashed words and text structure statistics."""

import math
import string
from collections import Counter

import numpy as np
from xxhash import xxh3_64_intdigest

from isotherm.llm.batches import BEFORE_SPACE_PATTERN, pieces

WORD_FEATURES = 1 << 16
SHORT_WORD_BYTES = 3

_PROSE_MARKS = ".,;:'\"-()"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_MARKS))),
    "spaces": string.whitespace,
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)

STATISTICS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_lines",
    "finished_lines",
    "vocabulary_growth",
    "words_seen_once",
    "word_length",
    "line_length",
)


def profile(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the full text's word feature indices, L2-normalised values and ``STATISTICS``."""
    words = Counter()
    byte_counts = np.zeros(256, np.int64)
    for chunk in map(str.encode, pieces(text, BEFORE_SPACE_PATTERN)):
        words.update(chunk.lower().split())
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    counts = np.fromiter(words.values(), float, len(words))
    lengths = np.fromiter(map(len, words), float, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    word_count = max(counts.sum(), 1)
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    line_count = max(len(lines), 1)
    statistics = [
        *np.sqrt(
            _CHARACTER_CLASS_MASKS @ byte_counts / max(byte_counts.sum(), 1)
        ).tolist(),
        counts @ (lengths <= SHORT_WORD_BYTES) / word_count,
        (counts.max(initial=1) - 1) / word_count,
        (len(lines) - len(set(lines))) / line_count,
        sum(line[-1] in ".?\"'" for line in lines) / line_count,
        math.log(len(words) + 2) / math.log(counts.sum() + 2),
        np.count_nonzero(counts == 1) / word_count,
        math.log1p(counts @ lengths / word_count),
        math.log1p(word_count / line_count),
    ]
    indices = (hashes % WORD_FEATURES).astype(np.int32)
    return (
        indices,
        np.sqrt(counts / word_count, dtype=np.float32),
        np.array(statistics, np.float32),
    )
