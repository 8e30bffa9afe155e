"""Test quality metrics against reference counts and the likelihood ratio against labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import avg, col

from chalkline.llm import queries
from chalkline.llm.corpus import read_corpus_table
from chalkline.llm.quality import QualityModel
from tests.llm.samples import (
    documents,
    generate_prose,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows


def compute_expected_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    fails_rules = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbol_count, duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_lines,
        len(repeated),
        fails_rules,
    )


def test_only_rules_apply_without_trusted_documents(spark, sample_dir, tmp_path):
    distinct = [f"w{i}" for i in range(75)]
    boundary_cases = [
        distinct[:49],
        distinct[:50],
        distinct + distinct[:25],
        distinct + distinct[:26],
    ]
    rows = build_rows_with_edge_cases(
        [*map(" ".join, boundary_cases), "a a a a"]
    ) + read_sample_rows(spark, sample_dir)
    report = queries.quality_report(spark, write_corpus(spark, tmp_path, rows))
    expected = [compute_expected_metrics(*row) for row in rows]
    assert_same_rows(report, [(*row, not row[-1], 0.0) for row in expected])


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["red fox, red hen", "red fox runs", "BUY!! now!! red", "", "fox"]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w ]+", text)
        return tokens + list(pairwise(tokens))

    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    trusted_counts = Counter(
        ngram for text in texts[:2] for ngram in extract_ngrams(text)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 1) / (raw_counts[ngram] * trusted_fraction + 1)
        )
        for ngram in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]

    docs = documents(spark, list(enumerate(texts)))
    trusted_ids = documents(spark, [(0, ""), (1, ""), (1, ""), (None, ""), (99, "")])
    model = QualityModel.fit(docs, trusted_ids, buckets=1 << 18, smoothing=1.0)
    scores = sorted(docs.select("doc_id", model.assess()["log_ratio"]).collect())
    assert [score for _, score in scores] == pytest.approx(expected)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(
        docs, labels.where("quality = 1 AND doc_id % 2 = 0"), max_trusted=100
    )
    scored_df = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").withColumn(
        "found", model.assess()
    )
    by_quality = scored_df.where("NOT found.fails_rules").groupBy("quality")
    assert dict(by_quality.agg(avg(col("found.kept").cast("int"))).collect()) == {
        0: 0.0,
        1: 1.0,
    }


def test_trailing_noise_lowers_score_of_long_document(spark):
    noise = " ".join(f"{word}###" for word in generate_prose(99, 30_000).split())
    rows = [
        *((seed, generate_prose(seed, 2000)) for seed in range(20)),
        (20, f"{generate_prose(20, 10_000)} {noise}"),
    ]
    docs = documents(spark, rows)
    model = QualityModel.fit(docs, docs.where("doc_id < 10"))
    assert [
        row.doc_id for row in docs.where(model.assess()["log_ratio"] < 0).collect()
    ] == [20]
