"""Detect and redact credentials using three regex rules and a statistical randomness test."""

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from isotherm.llm.batches import with_batch_columns, make_arrow_udf, sanitize_text
from isotherm.llm.randomness import (
    SIGNIFICANCE,
    RandomnessResult,
    select_fdr_discoveries,
    examine,
)

FALSE_DISCOVERY_RATE = 0.05
MASK = "[SECRET]"


class SecretRule(NamedTuple):
    """Regex rule that flags capture group ``group`` if it has ``least`` or more characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


# Match values assigned to credential-like names, AWS access key IDs, and hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}", least=16),
)

CANDIDATE_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")
CANDIDATE_PART_PATTERN = re.compile(r"([A-Za-z0-9]{16,})")
# Key prefixes made of words and numbers too short to be keys, such as "sk_live_" or "key-2-".
PREFIX_PATTERN = re.compile(
    r"(?:(?![A-Za-z0-9]{16})(?:[A-Z]?[a-z]+|[A-Z]*)[0-9]*[_-])+"
)

Span = tuple[str, int, int]


def with_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then rule order.

    Each rule finds its leftmost non-overlapping matches and drops those below its minimum length.
    An ``assign`` span covers the value, or starts at the name if ``whole_matches`` is set. Other
    strings of 16 or more characters are reported as ``random_<encoding>`` if they pass the
    randomness test. Unreported candidates are retested without their prefix, and then split into
    alphanumeric parts. The false discovery rate is controlled per document in each of these three
    passes.

    Null or empty text yields no secrets. Each row is scanned in full and independently, so
    duplicate rows are preserved and empty input produces empty output. An existing ``secrets``
    column is replaced; other columns are unchanged.
    """
    return with_batch_columns(
        docs,
        text,
        lambda texts: (find_secrets(texts, false_discovery_rate, whole_matches),),
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace the secrets detected by :func:`with_secrets` with ``mask``.

    Adjacent or overlapping spans share a single mask. All rows are preserved. Null texts, texts
    without secrets, and other columns are unchanged.
    """

    def redact_batch(texts):
        texts_with_spans = zip(texts, find_secrets(texts, false_discovery_rate))
        masked = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    redacted_col = make_arrow_udf(redact_batch, "string")(sanitize_text(text))
    return docs.withColumn(text, coalesce(redacted_col, text))


def find_secrets(
    texts: pa.Array, false_discovery_rate: float, whole_matches: bool = False
) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern, min_length, group in RULES:
        span_group = 0 if whole_matches else group
        for row, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            spans[row] += [
                (kind, *m.span(span_group))
                for m in matches
                if len(m[group]) >= min_length
            ]
    for row, text in _iter_matching_texts(texts, CANDIDATE_PATTERN.pattern):
        seen_offsets = {span[1:] for span in spans[row]}
        random_spans = _find_random_spans(text, false_discovery_rate)
        spans[row] += [span for span in random_spans if span[1:] not in seen_offsets]
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` pairs for the texts that match ``pattern``.

    Arrow's regex engine filters out most texts many times faster than Python could search them.
    """
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
    return zip(rows.tolist(), texts.take(rows).to_pylist())


def _find_random_spans(text: str, false_discovery_rate: float) -> list[Span]:
    """Return the spans of candidate strings that test as random.

    An unreported candidate may be a prefixed key or a path, so its parts are retested. The parts
    replace the original candidate, so spans never overlap and a prefixed key needs no more evidence
    than an unprefixed one.
    """
    cached_examine = cache(examine)
    runs = list(CANDIDATE_PATTERN.finditer(text))
    detected = _select_significant_matches(runs, cached_examine, false_discovery_rate)
    for refine in (_strip_prefix, _split_alphanumeric):
        parts = [
            part for run in runs for part in ([run] if run in detected else refine(run))
        ]
        if parts != runs:
            runs, detected = parts, detected | _select_significant_matches(
                parts, cached_examine, false_discovery_rate
            )
    return [
        (f"random_{cached_examine(run[1]).encoding}", *run.span())
        for run in runs
        if run in detected
    ]


def _select_significant_matches(
    runs: list[re.Match],
    examine_fn: Callable[[str], RandomnessResult | None],
    false_discovery_rate: float,
) -> set[re.Match]:
    results = {run: result for run in runs if (result := examine_fn(run[1]))}
    if not results:
        return set()
    p_values = [
        result.p_written if _passes_randomness_test(result) else 1.0
        for result in results.values()
    ]
    return set(
        compress(results, select_fdr_discoveries(p_values, false_discovery_rate))
    )


def _strip_prefix(run: re.Match) -> list[re.Match]:
    prefix = PREFIX_PATTERN.match(run.string, *run.span())
    remainder = prefix and CANDIDATE_PATTERN.match(run.string, prefix.end(), run.end())
    return [remainder or run]


def _split_alphanumeric(run: re.Match) -> list[re.Match]:
    parts = (
        []
        if run[1].isalnum()
        else list(CANDIDATE_PART_PATTERN.finditer(run.string, *run.span()))
    )
    return parts or [run]


def _passes_randomness_test(result: RandomnessResult) -> bool:
    return result.p_random >= SIGNIFICANCE


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
