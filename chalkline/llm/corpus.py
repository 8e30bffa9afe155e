"""Corpus table reader and Spark helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chalkline.llm.ragged import iter_chunk_slices
from chalkline.session import ship_package
from chalkline.sources import storage

# Input bytes per chunk in Python UDFs. Intermediate arrays are many times larger.
CHUNK_BYTES = 1 << 19

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including all columns in its files.

    ``documents`` has ``doc_id``, ``text`` and ``n_chars``. ``labels`` has ``doc_id`` with
    ``quality`` and ``toxic`` as 0 or 1. ``embeddings`` has ``vec_id`` and ``embedding``.
    """
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{table_name}.parquet"))


def sanitize_text(text: Column | str = "text") -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return storage.checkpoint(df.select("*"))


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so downstream plans use the actual data size.

    A checkpoint inherits its plan's size estimate, and a join multiplies those of its inputs. With
    iterative joins the estimate soon grows to millions of digits and query planning hangs.
    """
    spark = df.sparkSession
    path = storage.resolve_output_folder(spark, None)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(storage.escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by hashing their unique key.

    Rows with hashes too large to be selected are filtered out first, so the final top-k merge
    handles only a small multiple of ``max_rows``, regardless of the partition count.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    key_hash = hash_to_uniform(key)
    return df.where(key_hash < fraction).orderBy(key_hash, key).limit(max_rows)


def chunked_udf(
    func: Callable[[pa.Array], object],
    return_type: str,
    column: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a string or binary column, about ``chunk_bytes`` per call.

    ``func`` must return an Arrow array or a list with one value per input row.
    """
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(batch[rows]), arrow_type)
            for rows in iter_chunk_slices(batch, chunk_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in schema order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the record batches, each with about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]
