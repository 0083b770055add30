"""Tests for secret detection and redaction. All credentials in these tests are fake."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm.randomness import (
    ALPHABETS,
    SIGNIFICANCE,
    select_fdr_discoveries,
    examine,
)
from isotherm.llm.secret_scan import find_secrets, redact_secrets, with_secrets
from tests.llm.corpus import (
    column,
    make_documents_df,
    make_edge_case_and_long_texts,
    prose,
)

BASE62 = string.ascii_letters + string.digits
NON_SECRET_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "convertUtf8ToUtf16LittleEndian",
    "MAXIMUM_NUMBER_OF_RETRIES_2",
    "usr/local/lib/python3/site-packages",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
]


def make_random_key(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def spans(text: str) -> list[tuple]:
    return find_secrets(pa.array([text]), 0.05)[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('😀 PassWord\' : "correct.horse"', [("assign", 15, 28)]),
        ("apikey=elevenchars API_KEY=twelve_chars", [("assign", 27, 39)]),
        ("secret=token: not_seen_because_it_overlaps", []),
        ("ſecret=aaaa-aaaa-aaaa to\u212aen=aaaa-aaaa-aaaa token\t=aaaa-aaaa-aaaa", []),
        ("AKIA" + "X" * 13 + " xAKIA" + "X" * 14, [("access", 19, 37)]),
        ("0" * 15 + " g" + "0" * 16, [("hex", 17, 33)]),
        ("token=" + "a" * 16, [("assign", 6, 22), ("hex", 6, 22)]),
        (
            "token=AKIA" + "0" * 16,
            [("assign", 6, 26), ("access", 6, 26), ("hex", 10, 26)],
        ),
    ],
)
def test_detection_rules_return_expected_spans(text, expected):
    assert spans(text) == expected


@pytest.mark.parametrize(("encoding", "alphabet"), ALPHABETS)
def test_detects_random_keys_in_every_encoding(encoding, alphabet):
    keys = [make_random_key(seed, 40, alphabet) for seed in range(300)]
    detected_offsets = [[span[1:] for span in spans(f"use {key}.")] for key in keys]
    assert np.mean([(4, 44) in offsets for offsets in detected_offsets]) > 0.97
    assert examine(make_random_key(0, 2000, alphabet)).encoding == encoding


def test_p_values_of_random_strings_are_close_to_uniform():
    p_values = np.array(
        [examine(make_random_key(seed, 64)).p_random for seed in range(2000)]
    )
    levels = [0.05, 0.25, 0.5, 0.9]
    assert [(p_values < level).mean() for level in levels] == pytest.approx(
        levels, abs=0.05
    )


def test_non_uniform_clustered_and_sequential_strings_fail_randomness_tests():
    random_key = make_random_key(0, 600)
    non_uniform = make_random_key(0, 600, "09AMZamz")
    clustered = "".join(sorted(random_key, key=str.isupper))
    sequential = "".join(BASE62[(i // 2) % 62] for i in range(620))
    assert examine(random_key).p_random > SIGNIFICANCE
    for text in [non_uniform, clustered, sequential]:
        assert examine(text).p_random < SIGNIFICANCE


@pytest.mark.parametrize("text", NON_SECRET_STRINGS)
def test_non_secret_strings_are_not_flagged(text):
    assert spans(text) == []


def test_key_span_excludes_path_prefix():
    path = "services/internal-billing-reports/downloads/"
    assert spans(path + make_random_key(1, 32)) == [
        ("random_base62", len(path), len(path) + 32)
    ]


@pytest.mark.parametrize("alphabet", [alphabet for _, alphabet in ALPHABETS])
@pytest.mark.parametrize(
    ("prefix", "length"), [("sk_", 24), ("key-", 20), ("sk_live_", 32)]
)
def test_detectable_keys_are_still_fully_detected_with_prefix(prefix, length, alphabet):
    def is_fully_detected(text):
        detected = spans(text)
        return (
            len(detected) == 1
            and detected[0][1] <= len(text) - length
            and detected[0][2] == len(text)
        )

    detectable_keys = filter(
        is_fully_detected,
        (make_random_key(seed, length, alphabet) for seed in range(100)),
    )
    assert np.mean([is_fully_detected(prefix + key) for key in detectable_keys]) > 0.97


def test_many_identifiers_reduce_recall_only_for_short_keys():
    def compute_recall(length, context):
        return np.mean(
            [
                bool(spans(f"{make_random_key(seed, length)} {context}"))
                for seed in range(40)
            ]
        )

    identifiers = " ".join(NON_SECRET_STRINGS * 20)
    assert compute_recall(16, "") > 0.7
    assert compute_recall(16, identifiers) < compute_recall(16, "") / 2
    assert compute_recall(64, identifiers) > 0.95


def test_fdr_step_up_uses_largest_passing_p_value_as_cutoff():
    assert select_fdr_discoveries([0.03, 0.9, 0.02, 0.035], 0.05).tolist() == [
        True,
        False,
        True,
        True,
    ]
    assert not select_fdr_discoveries([0.03, 0.9], 0.05).any()


def test_detects_secret_at_end_of_long_text_and_none_in_edge_cases(spark):
    long_text = prose(0, 200_000)
    docs = make_documents_df(
        spark,
        [*make_edge_case_and_long_texts(), f"{long_text} {make_random_key(0, 30)}=="],
    )
    *edge_case_spans, [secret_span] = column(with_secrets(docs), "secrets")
    assert not any(edge_case_spans)
    assert tuple(secret_span) == (
        "random_base62",
        len(long_text) + 1,
        len(long_text) + 33,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "nothing here",
        f"{make_random_key(0, 30)} é token='AKIA{'0' * 16}' and {'f' * 16}",
    ]
    redacted = column(redact_secrets(make_documents_df(spark, texts)), "text")
    assert redacted == [*texts[:3], "[SECRET] é token='[SECRET]' and [SECRET]"]
