"""Byte-level BPE encoding and decoding, with a precompiled lexicon of frequent words.

Spark counts words across the corpus. The most frequent are tokenized once and compiled into a
transducer, which each node fetches once and memory-maps. Encoding looks up each word and falls back
to BPE merges on a miss, so the token ids never depend on the lexicon.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8

from chalkline.llm.bpe import ENCODING_CHUNK_BYTES, load_encoder
from chalkline.llm.corpus import (
    CHUNK_BYTES,
    map_batches,
    checkpoint,
    iter_text_chunks,
    sanitize_text,
)
from chalkline.llm.merges import TOKEN_ID_DTYPE, byte_symbols
from chalkline.llm.ragged import RaggedArray, iter_chunk_slices
from chalkline.llm.transducer import Transducer
from chalkline.sources import storage

# Together with ``max_words``, this bounds the lexicon size.
_MAX_LEXICON_WORD_LENGTH = 48

_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text binary"


@dataclass(frozen=True)
class LexiconTokenizer:
    """A BPE tokenizer backed by a compiled lexicon on shared storage."""

    definition: str
    lexicon_path: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        definition: str,
        out_dir: str | None = None,
        max_words: int = 100_000,
    ) -> Self:
        """Compile a lexicon of the ``max_words`` most frequent words, breaking ties by byte order.

        Words that occur only once are excluded. Empty input produces a valid, empty lexicon.
        """
        encoder = load_encoder(definition)
        spark = docs.sparkSession
        if encoder.merges is None or not encoder.keeps_spaces:
            raise ValueError(
                "A lexicon needs a byte-level BPE tokenizer without a normaliser."
            )
        words = _get_most_frequent_words(_count_words(docs, definition), max_words)
        ids = (
            row.tolist() for row in encoder.merges.apply(RaggedArray.from_arrow(words))
        )
        lexicon = Transducer.compile(dict(zip(words.to_pylist(), ids, strict=True)))
        path = f"{storage.resolve_output_folder(spark, out_dir)}/lexicon-{uuid.uuid4().hex}.arrow"
        storage.write_bytes(spark, path, lexicon.to_bytes())
        return cls(definition, path)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and packed token ``ids``, without adding special tokens.

        Text is never truncated, and null or empty text has no tokens. Duplicate rows and rows with
        a null ``doc_id`` are preserved, other columns are ignored, and an empty table stays empty.
        """
        return self._encode(docs, lambda chunk: [chunk.columns], _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, the packed ``ids`` and the decoded ``text``, including special tokens.

        Null ``ids`` are treated as empty, out-of-vocabulary ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """

        def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return chain.from_iterable(map(self._decode, batches))

        input_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
        return _with_valid_text(map_batches(input_df, decode_batches, _DECODED_SCHEMA))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        return _with_valid_text(self._encode(docs, self._decode, _DECODED_SCHEMA))

    def _encode(
        self,
        docs: DataFrame,
        postprocess: Callable[[pa.RecordBatch], Iterable[list]],
        schema: str,
    ) -> DataFrame:
        spark = docs.sparkSession
        file_name = self.lexicon_path.rpartition("/")[2]
        spark.sparkContext.addFile(storage.qualify_path(spark, self.lexicon_path))

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            encoder = load_encoder(self.definition)
            lexicon = Transducer.memory_map(SparkFiles.get(file_name))

            def look_up_or_merge(words: RaggedArray) -> RaggedArray:
                in_lexicon, ids = lexicon.look_up(words)
                miss_indices = np.flatnonzero(~in_lexicon)
                return ids.replaced(
                    miss_indices, encoder.merges.apply(words.take(miss_indices))
                )

            for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
                ids = encoder.encode(chunk["text"], look_up_or_merge).to_arrow()
                yield from postprocess(
                    pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
                )

        return map_batches(
            docs.select("doc_id", sanitize_text().alias("text")), encode_batches, schema
        )

    def _decode(self, batch: pa.RecordBatch) -> Iterator[list]:
        decode_table = _build_decode_table(self.definition)
        for row_slice in iter_chunk_slices(batch["ids"], CHUNK_BYTES):
            ids = RaggedArray.from_arrow(batch["ids"][row_slice], TOKEN_ID_DTYPE)
            token_bytes = decode_table.take(
                np.minimum(ids.values, len(decode_table) - 1)
            )
            yield [
                *batch[row_slice].columns,
                token_bytes.joined(ids.offsets).to_arrow(),
            ]


def _with_valid_text(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _count_words(docs: DataFrame, definition: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = load_encoder(definition)
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            pieces, piece_indices = encoder.distinct_pieces(chunk["text"])
            words, bounds, _ = encoder.words(pieces)
            word_counts = np.repeat(np.bincount(piece_indices.values), np.diff(bounds))
            eligible_indices = np.flatnonzero(words.lengths <= _MAX_LEXICON_WORD_LENGTH)
            yield [
                words.take(eligible_indices).to_arrow(),
                word_counts[eligible_indices],
            ]

    partial_counts_df = map_batches(
        docs.select(sanitize_text().alias("text")), count, "word binary, n bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Array:
    """Return the top ``limit`` words, applying a count cutoff first so tasks send fewer rows."""
    counts_df = checkpoint(counts_df.where(col("n") > 1))
    histogram = counts_df.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    cutoffs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= limit
    ]
    frequent_df = counts_df.where(col("n") >= int(cutoffs.max(initial=0)))
    return (
        frequent_df.orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()["word"]
        .combine_chunks()
    )


@lru_cache(maxsize=1)
def _build_decode_table(definition: str) -> RaggedArray:
    """Build a lookup table from token id to bytes, with a final empty row for unknown ids."""
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    vocabulary = load_encoder(definition).library.get_vocab()
    decode_table = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes = [symbol_to_byte.get(symbol) for symbol in token]
        decode_table[token_id] = (
            token.encode() if None in token_bytes else bytes(token_bytes)
        )
    return RaggedArray.from_arrow(pa.array(decode_table))
