"""Test that the Bloom filter has no false negatives, few false positives and a bounded size."""

import pytest

from chalkline.llm.sieve import BloomFilter
from chalkline.sources.literals import create_small_dataframe
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(1, 19_000), (256, 400), (1 << 20, 5)]
)
def test_no_false_negatives_at_any_filter_size(spark, max_words, most_strangers):
    bloom_filter = BloomFilter.of(
        spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), "id", max_words
    )
    candidate_ids = {
        row.id for row in bloom_filter.passed(spark.range(20_000)).collect()
    }
    assert (
        candidate_ids >= set(range(0, 20_000, 20))
        and len(candidate_ids) <= 1000 + most_strangers
    )
    assert bloom_filter.words.count() <= max_words


@pytest.mark.parametrize("keys", [[], [None], [1, 1, -5, None]])
def test_each_row_is_either_accepted_or_rejected(spark, keys):
    rows = [(None,), (1,), (1,), (2,), (-5,), (2**63 - 1,)]
    df = create_small_dataframe(spark, rows, "id bigint")
    bloom_filter = BloomFilter.of(
        create_small_dataframe(spark, [(key,) for key in keys], "id bigint"), "id"
    )
    assert_same_rows(bloom_filter.passed(df).union(bloom_filter.ruled_out(df)), rows)
    assert {row.id for row in bloom_filter.ruled_out(df).collect()}.isdisjoint(keys)
