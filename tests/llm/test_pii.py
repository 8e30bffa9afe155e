"""Test rule-based PII spans against Python regexes, and test the weakly supervised models.

All names, numbers and addresses here are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from chalkline.llm import queries
from chalkline.llm.pii import LabelModel, SpanClassifier
from tests.llm.samples import (
    documents,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows

TEXTS = [
    "😀é mail jo.81@mail.example.com from 192.0.2.17, card 4111 1111 1111 1111, +1 (555) 555-0100.",
    "a@b.c_d@e.f a@b@c.d x@y .@-.- 1.2.3.4.5.6.7.8 999.1.1.1.1 0000000255.0.0.00 1.2.3",
    "4111111111111112 4111-1111-1111-1111-0000 000000000000 00000000000 +12345678",
    "4111111111111112, 4111-1111-1111-1111-0000, 000000000000, 00000000000, +1234567890123456",
    f"+000000000000 192.0.2.1@example.org {'9' * 5000}.1.1.1 ٤١١١ {'1 ' * 5000}",
    "jo@example.org " * 2000,
]


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return sum(number // 10 + number % 10 for number in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def build_expected_report(doc_id, text):
    matches = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PATTERNS.items()
    }
    spans = sorted(
        ((kind, *span) for kind in matches for span in matches[kind]),
        key=lambda s: s[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_rule_based_spans_match_regexes_on_edge_case_and_sample_rows(
    spark, sample_dir, tmp_path
):
    rows = build_rows_with_edge_cases(
        TEXTS + [text for _, text in read_sample_rows(spark, sample_dir)]
    )
    report = queries.personal_data_scan(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    assert_same_rows(
        [row[:-1] for row in report], [build_expected_report(*row) for row in rows]
    )
    pii_free_ids = {
        doc_id for doc_id, text in rows if not re.search("@|[0-9]{2}", text or "")
    }
    assert not any(row.spans for row in report if row.doc_id in pii_free_ids)


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((40_000, 1)) < 0.6, 1, -1)
    votes = true_labels * np.where(rng.random((40_000, 5)) < reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(np.zeros(len(patterns), int), patterns, counts)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.shares[0] == pytest.approx(0.6, abs=0.02)


def test_classifier_redacts_spans_missed_by_high_confidence_rules(spark):
    redactions = {
        "Please call (212) 555-0147 today.": "Please call [PII] today.",
        "Dear Maria Schmidt, welcome.": "Dear [PII], welcome.",
        "My SSN is 078-05-1120.": "My SSN is [PII].",
        "We live at 12 Quiet Maple Street now.": "We live at [PII] now.",
        "Bank account GB82 WEST 1234 5698 7654 32.": "Bank account [PII].",
        "Write to jo [at] example [dot] org.": "Write to [PII].",
        "Call +1 (212) 555-0147.": "Call [PII].",
    }
    pii_free_texts = [
        "Order 9781234567890123 shipped.",
        "See version 10.400.2.1",
        "The General Public",
    ]
    expected = [
        *redactions.items(),
        *((text, text) for text in [*pii_free_texts, "", None]),
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(expected)]
    )
    assert_same_rows(
        docs.select("text", SpanClassifier.fit(docs).redact(col("text"))), expected
    )


def test_small_training_sample_gives_nearly_identical_spans(spark, sample_dir):
    docs = documents(spark, read_sample_rows(spark, sample_dir))
    full_starts, sampled_starts = (
        SpanClassifier.fit(docs, size).spans()["start"] for size in (10_000, 60)
    )
    assert docs.where(full_starts != sampled_starts).count() <= 0.01 * docs.count()


def test_long_character_runs_before_email_are_scanned_in_linear_time(spark):
    docs = documents(spark, [(0, f"{'a' * 2_000_000} {'7' * 200_000} jo@example.org")])
    assert docs.select(SpanClassifier.fit(docs).spans()["kind"]).first()[0] == ["email"]
