"""Pack documents into training sequences using best-fit vector bin packing.

Each piece of a document consumes three resources in a sequence: tokens, one document slot, and
attention cost, which is its squared length when documents attend only to themselves. Pieces are
placed longest first. Among the open sequences that satisfy all three limits, a piece goes to the
one left with the smallest weighted residual norm.

Pieces are hash-partitioned into shards of a fixed expected size, which are packed independently.
Each shard reflects the length distribution of the corpus and wastes at most about one sequence more
than a global packing would.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chalkline.llm.bpe import ENCODING_CHUNK_BYTES, load_encoder, append_end_id
from chalkline.llm.corpus import (
    map_batches,
    checkpoint,
    iter_text_chunks,
    sanitize_text,
)
from chalkline.llm.ragged import RaggedArray, positions_within_rows
from chalkline.session import ship_package

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, documents and attention, and their residual norm weights.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention cost limits, with defaults applied."""
        return (
            self.tokens,
            self.documents or self.tokens,
            self.attention or self.tokens**2,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def encode_and_split(
    docs: DataFrame,
    tokenizer_definition: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds the sequence capacity.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the packed ``ids``. The
    first piece of a split document takes the remainder, so that the last keeps a full context. A
    null or empty text encodes to just the end id. Duplicate rows and null ids each get their own
    pieces, other columns are ignored, and empty input produces no pieces.
    """
    max_length = capacity.longest_piece

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            ids = append_end_id(
                load_encoder(tokenizer_definition).encode(chunk["text"]), end_id
            )
            piece_counts = (ids.lengths - 1) // max_length + 1
            doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
            piece_idx = positions_within_rows(piece_counts)
            ends = (
                ids.lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
            )
            lengths = np.minimum(ends, max_length)
            packed_ids = RaggedArray.from_lengths(ids.values, lengths).to_arrow()
            yield [
                chunk["doc_id"].take(doc_idx),
                piece_idx,
                ends - lengths,
                lengths,
                packed_ids,
            ]

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, split_documents, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_size: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but any existing
    placement is overwritten; drop ``ids`` first if only the packing plan is needed. Pieces of equal
    length are ordered by ``doc_id`` and ``piece``, and ties between sequences go to the one opened
    first. Duplicate rows are all placed, and empty input produces empty output.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    # The generated id is unique even across duplicate rows. Checkpoint to keep it stable.
    numbered = checkpoint(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    )
    num_shards = max(math.ceil(numbered.count() / shard_size), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        rows = pa.Table.from_struct_array(shard["row"]).sort_by(sort_keys)
        sequence_ids, offsets = pack_best_fit(rows["length"].to_pylist(), capacity)
        placement = [
            pa.array(sequence_ids * num_shards + key[0].as_py()),
            pa.array(offsets),
        ]
        return pa.table(
            [*rows.columns, *placement], [*rows.column_names, *_PLACEMENT_COLUMNS]
        )

    sharded = numbered.select(
        "row", pmod(xxhash64("number"), num_shards).alias("shard")
    )
    schema = pieces.withColumns(
        dict.fromkeys(_PLACEMENT_COLUMNS, lit(0).cast("bigint"))
    ).schema
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def pack_best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their zero-based sequence ids and offsets."""
    if max(lengths, default=0) > capacity.longest_piece:
        raise ValueError(f"A piece has more than {capacity.longest_piece} tokens.")
    limits = np.array(capacity.limits, np.int64)
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets, num_open = [], [], 0
    for length in lengths:
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(remaining[0, :num_open] >= length)
        residuals = remaining[:, candidates] - demand[:, None]
        norms = np.where(
            residuals.min(axis=0) >= 0,
            weights @ np.square(residuals, dtype=float),
            np.inf,
        )
        sequence_id = (
            candidates[norms.argmin()]
            if norms.min(initial=np.inf) < np.inf
            else num_open
        )
        sequence_ids.append(sequence_id)
        offsets.append(capacity.tokens - remaining[0, sequence_id])
        remaining[:, sequence_id] -= demand
        num_open = max(num_open, sequence_id + 1)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)
