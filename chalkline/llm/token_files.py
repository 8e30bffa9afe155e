"""Read and write a tokenized corpus as Huffman-coded files.

A folder contains ``manifest.json``, which is written last, and numbered shard files in ``blocks/``.
The manifest stores the code lengths, which define the canonical Huffman code, and each shard's
token count. A shard is an uncompressed Parquet file with one row per block, so Spark can commit it
safely on any file system and split it across readers. A block contains whole documents: their token
ids as one bit stream, plus the bit offset of every 256th id. Each block, and each interval within a
block, can be decoded independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from chalkline.llm.bpe import ENCODING_CHUNK_BYTES, load_encoder, append_end_id
from chalkline.llm.corpus import (
    map_batches,
    checkpoint,
    iter_text_chunks,
    sanitize_text,
)
from chalkline.llm.huffman import HuffmanCode
from chalkline.llm.merges import TOKEN_ID_DTYPE
from chalkline.llm.ragged import RaggedArray, iter_chunk_slices, lengths_to_offsets
from chalkline.sources import storage

CHECKPOINT_INTERVAL = 256

# ``position`` is the block's token offset within its shard.
_HEADER_SCHEMA = "shard int, position bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>"
_BLOCK_SCHEMA = f"{_HEADER_SCHEMA}, checkpoints array<bigint>, bits binary"

# Blocks are large and do not compress, so writers must check their buffers after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    definition: str,
    folder: str,
    end_id: int,
    max_code_bits: int = 20,
    ids_per_block: int = 1 << 19,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new folder in ``doc_id`` order.

    The Huffman code is built from corpus-wide token counts. A block holds about ``ids_per_block``
    ids, or more for a very long document. Null or empty text is encoded as just ``end_id``. Null
    document ids sort first, ties are broken by text hash, and duplicate rows are preserved. Other
    columns are ignored. Empty input produces a folder that reads back as an empty table.
    """
    spark = docs.sparkSession
    blocks_df = checkpoint(
        _build_staging_blocks(docs, definition, end_id, ids_per_block)
    )
    code = HuffmanCode.from_counts(_count_ids(blocks_df), max_code_bits)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_single_rows(batches):
            bits, checkpoints = code.encode(_decompress_ids(block), CHECKPOINT_INTERVAL)
            yield [*block.drop_columns("zipped").columns, [checkpoints], [bits]]

    encoded_df = map_batches(blocks_df, encode_blocks, _BLOCK_SCHEMA)
    encoded_df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")
    sizes = dict(_read_blocks(spark, folder).groupBy("shard").sum("n_ids").collect())
    manifest = {
        "checkpoint_interval": CHECKPOINT_INTERVAL,
        "shard_sizes": [
            sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)
        ],
        "code_lengths": code.lengths.tolist(),
    }
    storage.write_json(spark, f"{folder}/manifest.json", manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset) and packed ``ids``."""
    manifest = storage.read_json(spark, f"{folder}/manifest.json")
    code = HuffmanCode(np.array(manifest["code_lengths"], np.uint8))
    interval = manifest["checkpoint_interval"]
    shard_starts = lengths_to_offsets(manifest["shard_sizes"])

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_single_rows(batches):
            checkpoints = block["checkpoints"].flatten().to_numpy()
            offsets = lengths_to_offsets(block["lengths"].flatten().to_numpy())
            ids = code.decode(block["bits"][0].as_py(), checkpoints, interval)[
                : offsets[-1]
            ]
            block_start = (
                shard_starts[block["shard"][0].as_py()] + block["position"][0].as_py()
            )
            packed = RaggedArray(ids, offsets).to_arrow()
            yield [block["doc_ids"].flatten(), block_start + offsets[:-1], packed]

    schema = "doc_id bigint, start bigint, ids binary"
    return map_batches(_read_blocks(spark, folder), decode_blocks, schema)


def _build_staging_blocks(
    docs: DataFrame, definition: str, end_id: int, ids_per_block: int
) -> DataFrame:
    """Build sorted blocks whose token ids are zstd-compressed until the Huffman code is known."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        position = 0
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            packed = append_end_id(
                load_encoder(definition).encode(chunk["text"]), end_id
            ).to_arrow()
            for row_slice in iter_chunk_slices(
                packed, ids_per_block * TOKEN_ID_DTYPE.itemsize
            ):
                ids = RaggedArray.from_arrow(packed[row_slice], TOKEN_ID_DTYPE)
                header = (
                    shard,
                    position,
                    len(ids.values),
                    chunk["doc_id"][row_slice],
                    ids.lengths,
                )
                yield [[value] for value in (*header, _compress_ids(ids.values))]
                position += len(ids.values)

    source_partition = spark_partition_id().alias("origin")
    texts_df = docs.select("doc_id", sanitize_text().alias("text"), source_partition)
    # The source partition only breaks ties between duplicates, spreading skewed rows across shards.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    return map_batches(
        texts_df.orderBy(*sort_keys).drop("origin"),
        tokenize,
        f"{_HEADER_SCHEMA}, zipped binary",
    )


def _count_ids(blocks_df: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in _iter_single_rows(batches):
            counts = np.bincount(_decompress_ids(block))
            yield [np.flatnonzero(counts), counts[counts > 0]]

    id_counts = (
        map_batches(blocks_df, count, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    ids, totals = (column.to_numpy() for column in id_counts.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress ids with zstd, splitting them into byte planes first for a better ratio."""
    planes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_ids(block: pa.RecordBatch) -> np.ndarray:
    n_bytes = block["n_ids"][0].as_py() * TOKEN_ID_DTYPE.itemsize
    planes = np.frombuffer(
        pa.decompress(block["zipped"][0].as_buffer(), n_bytes, "zstd"), np.uint8
    )
    return (
        np.stack(np.split(planes, TOKEN_ID_DTYPE.itemsize), axis=1)
        .view(TOKEN_ID_DTYPE)
        .ravel()
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(
        storage.escape_glob(f"{folder}/blocks")
    )
