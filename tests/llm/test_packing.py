"""Test chunking against the tokenizer library and sequence packing against capacity limits."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from chalkline.llm import queries
from chalkline.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    encode_and_split,
    pack_sequences,
)
from tests.llm.samples import (
    documents,
    packed,
    generate_prose,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import assert_same_rows


def split_into_chunks(doc_id, token_ids):
    ends = sorted(range(len(token_ids), 0, -2048))
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        yield doc_id, chunk_index, start, end - start, zlib.crc32(
            packed(token_ids[start:end])
        )


def validate_sequence_lengths(rows, capacity):
    """Assert that chunks are contiguous and within capacity; return their lengths by sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    for lengths in sequences.values():
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(
            amount <= limit
            for amount, limit in zip(usage, capacity.limits, strict=True)
        )
    return sequences


def test_packing_is_near_optimal_on_edge_case_and_sample_rows(
    spark, sample_dir, tmp_path, byte_tokenizer
):
    rows = build_rows_with_edge_cases(
        [" a" * count for count in (2046, 2047, 2048, 4095)]
    )
    rows += read_sample_rows(spark, sample_dir)
    plan = queries.sequence_packing(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    encoded = (
        (doc_id, [*byte_tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    )
    assert_same_rows(
        [row[:5] for row in plan],
        [chunk for row in encoded for chunk in split_into_chunks(*row)],
    )
    min_sequences = math.ceil(sum(row.length for row in plan) / 2048)
    assert len(validate_sequence_lengths(plan, SequenceCapacity())) <= min_sequences + 1


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=3),
        SequenceCapacity(64, 4, 1024, (1.0, 0.5, 2.0)),
    ],
)
def test_best_fit_selects_feasible_sequence_with_min_residual_norm(capacity):
    rng = random.Random(0)
    lengths = sorted(
        (rng.randint(1, capacity.longest_piece) for _ in range(300)), reverse=True
    )
    sequences, expected = [], []

    def compute_residuals(chunk_lengths):
        usage = (
            sum(chunk_lengths),
            len(chunk_lengths),
            sum(length**2 for length in chunk_lengths),
        )
        return [
            1 - amount / limit
            for amount, limit in zip(usage, capacity.limits, strict=True)
        ]

    for length in lengths:
        candidates = [
            (
                sum(
                    weight * r**2
                    for weight, r in zip(capacity.weights, residuals, strict=True)
                ),
                i,
            )
            for i, chunk_lengths in enumerate(sequences)
            if min(residuals := compute_residuals([*chunk_lengths, length])) >= 0
        ]
        _, best_index = min(candidates, default=(0, len(sequences)))
        sequences += [[]] * (best_index == len(sequences))
        expected.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    assert list(zip(*pack_best_fit(lengths, capacity), strict=True)) == expected


def test_sequences_preserve_token_ids_and_respect_capacity_limits(
    spark, byte_tokenizer
):
    capacity = SequenceCapacity(128, 4, 6400)
    rows = [(seed, generate_prose(seed, seed % 70)) for seed in range(200)]
    chunks_df = encode_and_split(
        documents(spark, rows), byte_tokenizer.to_str(), 0, capacity
    )
    plan_df = pack_sequences(
        chunks_df.withColumns({"offset": lit("old"), "shard": lit(1)}), capacity, 100
    )
    plan = plan_df.collect()
    validate_sequence_lengths(plan, capacity)

    sequences = {row.sequence_id: row for row in assemble_sequences(plan_df).collect()}
    restored = defaultdict(bytes)
    for row in sorted(plan):
        sequence = sequences[row.sequence_id]
        assert (
            sequence.doc_ids[[0, *accumulate(sequence.lengths)].index(row.offset)]
            == row.doc_id
        )
        restored[row.doc_id] += sequence.ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {
        doc_id: packed([*byte_tokenizer.encode(text).ids, 0]) for doc_id, text in rows
    }


def test_duplicate_rows_do_not_skew_shards(spark):
    duplicates_df = spark.range(4000).selectExpr(
        "7L AS doc_id", "0 AS piece", "64L AS length"
    )
    shard_counts_df = (
        pack_sequences(duplicates_df, SequenceCapacity(64), shard_size=500)
        .groupBy(col("sequence_id") % 8)
        .count()
    )
    assert max(count for _, count in shard_counts_df.collect()) < 650


def test_oversized_chunk_raises():
    with pytest.raises(ValueError, match="more than 10 tokens"):
        pack_best_fit([11], SequenceCapacity(64, attention=100))
