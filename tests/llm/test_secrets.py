"""Tests for secret detection and redaction. All keys and passwords in this module are fake."""

import hashlib
import math
import random
import string
from collections import Counter

import pytest

from escheat.llm.queries import secret_findings
from escheat.llm.secret_model import (
    KEY_ALPHABETS,
    bootstrap_samples,
    train_randomness_model,
)
from escheat.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import plain
from tests.llm.corpus import generate_text, table

FAKE_API_KEY = "Zq8xR2vL0pWm7KdY4tNb9HsJ"
# None of these identifiers appear in the bootstrap training samples.
IDENTIFIERS = """
    calculateMonthlyPayment MAXIMUM_RETRY_ATTEMPTS internationalization org/example/billing/invoices
    Donaudampfschifffahrtsgesellschaft onMouseWheelScrolled2 quarterly-sales-summary-2024 4111111111111111
    NullPointerDereference snake_case_with_many_words XMLHttpRequestUpload twenty-first-century-art
""".split()


@pytest.fixture(scope="module")
def model(odd):
    return train_randomness_model(bootstrap_samples(odd))


def scan(spark, model, *texts):
    return find_secrets(table(spark, [(text,) for text in texts], "text string"), model)


def test_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in KEY_ALPHABETS
        for _ in range(100)
    ]
    assert sum(model.evidence(key) >= 20 for key in keys) >= 0.99 * len(keys)
    assert [name for name in IDENTIFIERS if model.evidence(name) >= 20] == []


def test_model_learns_randomness_from_labels(spark):
    schema = "sample string, is_random boolean"
    samples = [("abababab", True), ("12121212", False)] * 200 + [
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_randomness_model(table(spark, samples, schema))
    assert (
        model.evidence("abababababababab") > 20
        and model.evidence("1212121212121212") == 0
    )
    assert train_randomness_model(table(spark, [], schema)).evidence(FAKE_API_KEY) == 0


def reference_trigram_probability(samples, trigram):
    """Return the smoothed probability of a trigram's last character given the first two, using counts from `samples`."""
    char_classes = (
        " ",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "_-/",
        "+",
    )
    class_by_char = {char: members for members in char_classes for char in members}
    ngrams = [
        f"  {sample}"[i : i + 3] for sample in samples for i in range(len(sample))
    ]
    next_counts = Counter(
        class_by_char[ngram[2]]
        for ngram in ngrams
        if class_by_char[ngram[1]] == class_by_char[trigram[1]]
    )
    target_class = class_by_char[trigram[2]]
    probability = class_model_probability = (
        (next_counts[target_class] + 1)
        / (next_counts.total() + len(char_classes))
        / len(target_class)
    )
    for start in (1, 0):
        next_counts = Counter(
            ngram[2] for ngram in ngrams if ngram[start:2] == trigram[start:2]
        )
        probability = (next_counts[trigram[2]] + 100 * probability) / (
            next_counts.total() + 100
        )
    return 0.75 * probability + 0.25 * class_model_probability


def test_evidence_matches_max_subarray_sum_of_reference_log_ratios(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices(KEY_ALPHABETS[-1], k=20)) for _ in range(40)]
    samples = [(key, True) for key in keys] + [(name, False) for name in IDENTIFIERS]
    model = train_randomness_model(
        table(spark, samples, "sample string, is_random boolean")
    )
    for token in (FAKE_API_KEY, f"monthly_{FAKE_API_KEY}+payment", "calculate"):
        trigrams = [f"  {token}"[i : i + 3] for i in range(len(token))]
        log_ratios = [
            math.log2(
                reference_trigram_probability(keys, trigram)
                / reference_trigram_probability(IDENTIFIERS, trigram)
            )
            for trigram in trigrams
        ]
        expected = max(
            sum(log_ratios[start:end])
            for start in range(len(token))
            for end in range(len(token) + 1)
        )
        assert model.evidence(token) == pytest.approx(expected, abs=1e-4)


def test_query_reports_key_with_unknown_format(spark, tmp_path):
    docs = [
        (1, f"use {FAKE_API_KEY} or token=abcdefgh", None, None),
        (2, generate_text(2, 300), None, None),
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: row.spans for row in secret_findings(spark, str(tmp_path)).collect()
    }
    assert actual == {1: "random:4:28,assign:32:46", 2: ""}


def test_query_hashes_full_match_spans_ordered_by_start_offset(spark, tmp_path):
    docs = [
        (1, f'𝒜 Token = "{"0f" * 16}"', None, None),
        (2, "AKIA0123456789TOKEN: abcdefgh", None, None),
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: row.base_sha256
        for row in secret_findings(spark, str(tmp_path)).collect()
    }
    expected_spans = {1: b"assign:2:43,hex:11:43", 2: b"access:0:19,assign:14:29"}
    assert actual == {
        doc_id: hashlib.sha256(spans).hexdigest()
        for doc_id, spans in expected_spans.items()
    }


def test_rule_based_detection_matches_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "𝒜",
        "short",
    ]
    fragments += [
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "0123456789abcde",
        "long.enough",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        generate_text(1, 100_000) + " passwd = hunter2hunter2",
    ]
    detected_kinds = set()
    for row in scan(spark, model, *texts).collect():
        assert [
            span[:3] for span in row.secrets if span.kind != "random"
        ] == plain.find_known_secrets(row.text)
        detected_kinds.update(span.kind for span in row.secrets)
    assert detected_kinds >= {"assign", "access", "hex"}


def test_model_adds_only_spans_not_covered_by_rules(spark, model):
    texts = (
        f"𝒜 {FAKE_API_KEY}== end",
        f"token={FAKE_API_KEY}",
        f"see example/downloads/archive/{FAKE_API_KEY}",
        " ".join(IDENTIFIERS),
    )
    actual = [
        [span[:3] for span in row.secrets]
        for row in scan(spark, model, *texts).collect()
    ]
    assert actual == [[("random", 2, 28)], [("assign", 6, 30)], [("random", 4, 54)], []]


def test_redaction_replaces_overlapping_spans_once(spark, model):
    redacted_df = redact_secrets(
        scan(spark, model, f'é token = "{"0f" * 20}" and {FAKE_API_KEY}', "clean", None)
    )
    assert [row.text for row in redacted_df.collect()] == [
        'é token = "[secret]" and [secret]',
        "clean",
        None,
    ]


def test_scans_text_with_invalid_utf8(spark, model):
    # The first byte is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT string(concat(X'FF', binary(' token=abcdefgh'))) AS text"
    )
    assert [
        span[:3]
        for span in find_secrets(invalid_utf8_df, model)
        .select("secrets")
        .first()
        .secrets
    ] == [("assign", 8, 16)]
