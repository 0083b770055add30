"""Randomness tests that distinguish generated keys from words, names and paths.

A string's encoding is the smallest alphabet containing all its characters. If the string was drawn
uniformly from that alphabet, each test gives a chi-squared statistic, and so does their sum:

- uniformity of the symbols and of their character classes (lowercase, uppercase and other);
- runs: how often adjacent symbols differ in character class (Wald and Wolfowitz);
- serial correlation of the symbols' positions in the alphabet.

Passing is weak evidence for a short string, because the tests then have little power. The combined
statistic of a human-written string grows with its length, so each result also includes the
probability that a human-written string of that length would fit at least as well. These are the
p-values used to control the false discovery rate (Benjamini and Hochberg, 1995).
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_DIGITS = string.digits
_SMALL = string.ascii_lowercase
_CAPITALS = string.ascii_uppercase
# Alphabets used to encode keys, smallest first.
ALPHABETS = (
    ("base16", _DIGITS + "abcdef"),
    ("base16", _DIGITS + "ABCDEF"),
    ("base32", _CAPITALS + "234567"),
    ("base32", _SMALL + "234567"),
    ("base36", _DIGITS + _SMALL),
    ("base36", _DIGITS + _CAPITALS),
    ("base62", _DIGITS + _CAPITALS + _SMALL),
    ("base64", _CAPITALS + _SMALL + _DIGITS + "+/"),
    ("base64", _CAPITALS + _SMALL + _DIGITS + "-_"),
)

# For nearly all human-written strings, the combined statistic exceeds that of random strings by
# more than this per character.
MISFIT_PER_CHARACTER = 1.0
# Significance level: the fraction of truly random strings that the tests may reject.
SIGNIFICANCE = 1e-4


@dataclass(frozen=True)
class RandomnessResult:
    """``p_random`` is the probability that a random string has a statistic at least this large;
    ``p_written`` is the probability that a human-written string has one at most this large.
    """

    encoding: str
    p_random: float
    p_written: float


def examine(candidate: str) -> RandomnessResult | None:
    """Run the randomness tests on ``candidate``.

    Return None for numbers, words in lower, upper or title case, and strings that are shorter than
    three characters or match no known alphabet.
    """
    is_word = candidate.isalpha() and (candidate[1:].islower() or candidate.isupper())
    chars = set(candidate)
    encodings = [
        (name, alphabet) for name, alphabet in ALPHABETS if chars.issubset(alphabet)
    ]
    if len(candidate) < 3 or is_word or candidate.isdigit() or not encodings:
        return None
    encoding, alphabet = encodings[0]
    table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(candidate.encode().translate(table), np.uint8)
    class_map = np.unique(
        [c.islower() + 2 * c.isupper() for c in alphabet], return_inverse=True
    )[1]
    classes = class_map.astype(np.uint8)[symbols]
    probs = np.bincount(class_map) / len(alphabet)
    symbol_statistic = chi_squared(symbols, np.full(len(alphabet), 1 / len(alphabet)))
    statistic = (
        _chi_squared_to_z_score(symbol_statistic, len(alphabet) - 1) ** 2
        + chi_squared(classes, probs)
        + runs_z_score(classes, probs) ** 2
        + serial_correlation_z_score(symbols, len(alphabet)) ** 2
    )
    dof = len(probs) + 2
    noncentrality = MISFIT_PER_CHARACTER * len(candidate)
    return RandomnessResult(
        encoding,
        p_random=_normal_cdf(-_chi_squared_to_z_score(statistic, dof)),
        p_written=_normal_cdf(_chi_squared_to_z_score(statistic, dof, noncentrality)),
    )


def select_fdr_discoveries(p_values: Sequence[float], fdr: float) -> np.ndarray:
    """Return a mask of p-values significant at false discovery rate ``fdr`` (Benjamini-Hochberg)."""
    sorted_p = np.sort(p_values)
    significant = sorted_p[
        sorted_p * len(sorted_p) <= fdr * np.arange(1, len(sorted_p) + 1)
    ]
    return np.asarray(p_values) <= significant.max(initial=-1)


def chi_squared(values: np.ndarray, probs: np.ndarray) -> float:
    """Return Pearson's chi-squared statistic for ``values`` given their expected probabilities."""
    expected = len(values) * probs
    return float(
        ((np.bincount(values, minlength=len(probs)) - expected) ** 2 / expected).sum()
    )


def runs_z_score(classes: np.ndarray, probs: np.ndarray) -> float:
    """Return the z-score of the number of runs, assuming independent draws."""
    num_pairs = len(classes) - 1
    p_pair = (probs**2).sum()
    p_triple = (probs**3).sum()
    variance = num_pairs * p_pair * (1 - p_pair) + 2 * (num_pairs - 1) * (
        p_triple - p_pair**2
    )
    transitions = np.count_nonzero(classes[1:] != classes[:-1])
    return float((transitions - num_pairs * (1 - p_pair)) / math.sqrt(variance))


def serial_correlation_z_score(symbols: np.ndarray, base: int) -> float:
    """Return the z-score of the lag-1 serial correlation, assuming independent draws."""
    centred = symbols - np.float32((base - 1) / 2)
    return float(centred[1:] @ centred[:-1]) / (
        (base**2 - 1) / 12 * math.sqrt(len(symbols) - 1)
    )


def _chi_squared_to_z_score(
    statistic: float, dof: int, noncentrality: float = 0.0
) -> float:
    """Convert a central or non-central chi-squared statistic to a z-score.

    Uses the cube-root normal approximation (Wilson and Hilferty, 1931; Abdel-Aty, 1954).
    """
    variance = 2 * (dof + 2 * noncentrality) / (9 * (dof + noncentrality) ** 2)
    return ((statistic / (dof + noncentrality)) ** (1 / 3) - 1 + variance) / math.sqrt(
        variance
    )


def _normal_cdf(z_score: float) -> float:
    return math.erfc(-z_score / math.sqrt(2)) / 2
