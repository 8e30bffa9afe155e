"""Test secret scanning against Python regular expressions and a reference entropy calculation.

All keys, tokens and passwords here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from chalkline.llm import queries
from chalkline.llm.secrets import find_secrets, peak_entropy, redact_secrets
from tests.llm.samples import (
    documents,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan

HEX = "3f9a0c5e71b2d48f6a0e9c3b"
ACCESS = "AKIA" + "Q7" * 8
RANDOM = "q8Zr3LmX0vTb7KpW2nYc5HsJ9dFg"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    f'😀é token = "{HEX}" and {ACCESS}',
    "token=token: abcdefgh password: short API_KEY'  :'longer ſecret=abcdefgh toKen=abcdefgh",
    f"{HEX[1:]} {ACCESS[:-1]} AKIA{ACCESS} secret={ACCESS} {HEX.upper()}",
    f"passwd={HEX} " * 3000,
]


def build_expected_report(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def evaluate_column(spark, column, texts):
    rows = documents(spark, list(enumerate(texts))).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def test_scan_matches_reference_on_edge_cases_and_sample_rows(
    spark, sample_dir, tmp_path
):
    rows = build_rows_with_edge_cases(TEXTS) + read_sample_rows(spark, sample_dir)
    report = queries.secret_scan(spark, write_corpus(spark, tmp_path, rows))
    assert_same_rows(
        report.drop("spans"), [build_expected_report(*row) for row in rows]
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report))


def test_incremental_entropy_matches_per_window_recomputation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdef", range(1, 7), k=length)) for length in range(1, 60)
    ]

    def compute_entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    peaks = [
        max(
            (compute_entropy(text[i : i + 8]) for i in range(len(text) - 7)),
            default=None,
        )
        for text in texts
    ]
    assert evaluate_column(
        spark, peak_entropy(col("text"), "abcdef", 8), texts
    ) == pytest.approx(peaks)


def test_high_entropy_window_flags_candidate_unless_allowlisted(spark):
    expected_kinds = {
        f"key {RANDOM}": ["entropy_base64"],
        f"{'x' * 500}{RANDOM}{'x' * 500}": ["entropy_base64"],
        HEX.upper(): ["entropy_hex"],
        "X1" * 30: [],
        f"EXAMPLE{RANDOM}": [],
        "TheQuickBrownFoxJumpsOverLazyDogs": [],
        "1b4e28ba-2fa1-41d2-883f-0016d3cca427": [],
    }
    assert evaluate_column(spark, find_secrets()["kind"], expected_kinds) == list(
        expected_kinds.values()
    )
    without_allow_list = evaluate_column(
        spark, find_secrets(allow_list=[])["kind"], [f"EXAMPLE{RANDOM}"]
    )
    assert without_allow_list == [["entropy_base64"]]


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [TEXTS[0], RANDOM, "nothing here", "", None]
    masked = [
        '😀é token = "[SECRET]" and [SECRET]',
        "[SECRET]",
        "nothing here",
        "",
        None,
    ]
    assert evaluate_column(spark, redact_secrets(col("text")), texts) == masked
