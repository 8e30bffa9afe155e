"""Test batch encoding, the transducer lexicon and decoding against the reference tokenizer."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm import queries
from chalkline.llm.bpe import BatchEncoder
from chalkline.llm.ragged import RaggedArray
from chalkline.llm.tokenizing import LexiconTokenizer
from chalkline.llm.transducer import Transducer
from chalkline.sources.literals import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    packed,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows

SPACES = " \n\t\x1c\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [*SPACES, *"'sStdm1٣!é\u0301Σİ漢😀", "re", "ll", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def encoder(request):
    return BatchEncoder(request.getfixturevalue(request.param).to_str())


def assert_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_batch_encoding_matches_reference_tokenizer(encoder, texts):
    assert encoder.merges is not None
    assert_matches_reference_tokenizer(encoder, texts)


def test_bpe_merges_match_reference_across_word_lengths(encoder):
    rng = random.Random(0)
    alphabets = "a", "the", "=-"
    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in range(1, 140)
        for alphabet in alphabets
    ]
    assert_matches_reference_tokenizer(encoder, words + EDGE_CASE_TEXTS[1:])


def test_unsupported_config_falls_back_to_tokenizer_library(spark, byte_tokenizer):
    tokenizer_json = json.dumps(
        json.loads(byte_tokenizer.to_str()) | {"normalizer": {"type": "NFKD"}}
    )
    assert_matches_reference_tokenizer(
        BatchEncoder(tokenizer_json), EDGE_CASE_TEXTS[1:]
    )
    with pytest.raises(ValueError, match="byte-level"):
        LexiconTokenizer.compile(documents(spark, []), tokenizer_json)


def test_memory_mapped_transducer_accepts_exactly_its_lexicon(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {bytes(rng.choices(b"ab\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    lexicon = {word: rng.choices(range(3), k=rng.randint(1, 3)) for word in words[::2]}
    (path := tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.memory_map(str(path))
    accepted, ids = transducer.look_up(RaggedArray.from_arrow(pa.array(words)))
    assert not transducer.keys.flags.owndata
    assert accepted.tolist() == [word in lexicon for word in words]
    assert [row.tolist() for row in ids] == [lexicon.get(word, []) for word in words]


def test_transducer_shares_common_suffixes():
    suffixes = {b"ing": 100, b"ed": 200}
    lexicon = {
        bytes([stem]) + suffix: [stem, suffixes[suffix]]
        for stem in range(50)
        for suffix in suffixes
    }
    assert len(Transducer.compile(lexicon).keys) == 50 + len("ing") + len("ed") + 1


def test_lexicon_contains_most_frequent_words(spark, byte_tokenizer):
    docs = documents(
        spark, [(0, " kalo" * 5 + " tusha" * 3), (1, " mivel" * 3 + " ren ren once")]
    )
    tokenizer = LexiconTokenizer.compile(docs, byte_tokenizer.to_str(), max_words=2)
    words = RaggedArray.from_arrow(pa.array([" kalo", " mivel", " tusha", " ren"]))
    accepted, _ = Transducer.memory_map(
        tokenizer.lexicon_path.removeprefix("file:")
    ).look_up(words)
    assert accepted.tolist() == [True, True, False, False]
    expected = [
        (row.doc_id, packed(byte_tokenizer.encode(row.text).ids))
        for row in docs.collect()
    ]
    assert_same_rows(tokenizer.encode(docs), expected)


def test_round_trip_on_edge_cases_and_sample_rows(
    spark, sample_dir, tmp_path, byte_tokenizer
):
    rows = build_rows_with_edge_cases(["first"]) + read_sample_rows(spark, sample_dir)
    expected = []
    for doc_id, text in rows:
        ids = byte_tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            packed(ids),
            byte_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    data_dir = write_corpus(spark, tmp_path, rows)
    assert_same_rows(queries.encoding_round_trip(spark, data_dir), expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, byte_tokenizer):
    rng = random.Random(0)
    token_ids = [*range(90, 260), 1000, 50256, 60000]
    sequences = [rng.choices(token_ids, k=i % 9) for i in range(3000)]
    rows = [*enumerate(map(packed, sequences)), (-1, None)]
    tokenizer = LexiconTokenizer.compile(documents(spark, []), byte_tokenizer.to_str())
    decoded_df = tokenizer.decode(
        create_small_dataframe(spark, rows, "doc_id bigint, ids binary")
    )
    texts = byte_tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert_same_rows(decoded_df.select("doc_id", "text"), [*enumerate(texts), (-1, "")])
