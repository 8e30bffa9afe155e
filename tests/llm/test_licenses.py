"""Test the license index against a brute-force search at every word position."""

import re

import pytest
from pyspark.sql.functions import col

from chalkline.llm import queries
from chalkline.llm.licenses import (
    TEMPLATES,
    WORD_PATTERN,
    LicenseIndex,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.samples import (
    documents,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = [
    "Released under the MIT License.",
    "UNDER_THE\nmit-license cc cc by nc CC BY-NC; Apache License, Version 2.0",
    "under the mit licensee, apache license version 20, cc by ncé, under the MİT license",
    "license mit the under",
    "cc by nc " * 3000,
    *(re.sub(r"[\[\]]", "", template.text).upper() for template in TEMPLATES),
]


def extract_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def build_expected_report(doc_id, text):
    words = extract_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_core_notices_match_brute_force_on_edge_case_and_sample_rows(
    spark, sample_dir, tmp_path
):
    rows = build_rows_with_edge_cases(NOTICES) + read_sample_rows(spark, sample_dir)
    report = queries.license_scan(spark, write_corpus(spark, tmp_path, rows)).collect()
    assert_same_rows(
        [row[:6] for row in report], [build_expected_report(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_templates_match_wherever_their_key_phrases_occur(spark):
    rows = list(enumerate(NOTICES))
    mandatory_slots = [
        [slot for slot in template.slots() if slot.mandatory] for template in TEMPLATES
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        words = dict(enumerate(extract_words(NOTICES[row.doc_id])))
        expected = [
            (start, template_id)
            for start in words
            for template_id, slots in enumerate(mandatory_slots)
            if all(words.get(start + slot.offset) == slot.word for slot in slots)
        ]
        assert [(notice.start, notice.template) for notice in row.notices] == expected


def test_key_phrases_are_mandatory_and_optional_words_are_idf_weighted(spark):
    template = LicenseTemplate("own", "please [share alike] when you [copy]")
    texts = [
        "please share alike when you copy",
        "share alike if you copy",
        "please share alike",
    ]
    docs = documents(spark, list(enumerate(texts)))
    idf = LicenseIndex.fit(docs, [template]).idf
    assert idf["share"] == 1 < idf["please"]
    partial_score = 1 - (idf["please"] + idf["when"]) / sum(idf.values())
    scores_df = scan_licenses(docs, [template]).select("doc_id", col("notices.score"))
    assert_same_rows(scores_df, [(0, [1.0]), (1, [partial_score]), (2, [])])


def test_template_without_key_phrase_raises():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate("own", "anything goes").slots()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    plan = get_executed_plan(
        queries.license_scan(spark, write_corpus(spark, tmp_path, [(1, "a")]))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
