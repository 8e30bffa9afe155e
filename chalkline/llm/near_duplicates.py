"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. A single scan computes a SetSketch and a fingerprint of each document's shingle set. Documents
   with identical sets are deduplicated first, so exact copies add no further comparisons.
2. Locality-sensitive hashing (LSH) buckets together sketches that match on a full band of registers.
3. Within each bucket, the joint likelihood estimate selects likely matches. Their connected
   components are *candidate clusters*; a shared passage alone is not enough to connect one.
4. Within each cluster, links are verified on the full shingle sets. The connected components of
   the verified links are the duplicate groups.

Bucket and cluster sizes are not capped, and no step materializes all pairs: see
:mod:`chalkline.llm.linking`. A large bucket or cluster of mostly dissimilar members, such as short
texts sharing one passage, is split using the exact bounds in :mod:`chalkline.llm.overlap`. Most
documents have no candidate match, and the Bloom filter in :mod:`chalkline.llm.sieve` keeps their
texts and sketches out of the join shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from chalkline.llm.corpus import (
    CHUNK_BYTES,
    map_batches,
    checkpoint,
    iter_text_chunks,
    sanitize_text,
)
from chalkline.llm.hashing import hash_ngrams, hash_words
from chalkline.llm.linking import (
    Linker,
    LinkPredicate,
    connected_components,
    skew_join,
    link_within_groups,
)
from chalkline.llm.overlap import find_candidate_edges
from chalkline.llm.ragged import RaggedArray, iter_chunk_slices
from chalkline.llm.setsketch import REGISTER_DTYPE, estimate_jaccard, sketch_sets
from chalkline.llm.sieve import BloomFilter
from chalkline.operators.ranking import top_n_per_group


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``.
    By default that is 5 in a million at exactly 0.8, and under 1 in 100 million at 0.85. A cell
    (the largest batch a task compares at once) holds about ``cell_documents`` sketches or texts,
    and at most about ``cell_bytes`` of text, unless two texts alone exceed that.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6
    cell_documents: int = 1024
    cell_bytes: int = 1 << 23

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_size

    @property
    def min_estimate(self) -> float:
        """The similarity threshold minus five standard errors of the estimate."""
        threshold = self.min_percent / 100
        return threshold - 5 * math.sqrt(threshold * (1 - threshold) / self.registers)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = hash_words(RaggedArray.from_arrow(pc.ascii_lower(texts)))
        shingles = hash_ngrams(words, self.shingle_words, keep_short=True)
        for doc_shingles in shingles:
            doc_shingles.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        return shingles.where(is_first[:-1])

    def likely_links(self, cell: pa.Table) -> LinkPredicate:
        """Build a predicate that estimates Jaccard similarity from sketches.

        Cheap checks on set sizes and matching register counts prune most pairs first.
        """
        sizes = cell["n_shingles"].to_numpy()
        registers = RaggedArray.from_arrow(
            cell["registers"].combine_chunks(), REGISTER_DTYPE
        ).values
        registers = registers.reshape(len(cell), -1)

        def is_linked(row: int, other_rows: np.ndarray) -> np.ndarray:
            num_equal = np.count_nonzero(
                registers[other_rows] == registers[row], axis=1
            )
            is_candidate = self._sizes_allow(sizes[row], sizes[other_rows])
            is_candidate &= num_equal >= 0.8 * self.min_estimate * self.registers
            if len(candidates := other_rows[is_candidate]):
                left, right = (
                    (registers[idx], sizes[idx]) for idx in (row, candidates)
                )
                estimates = estimate_jaccard(*left, *right)
                is_candidate[is_candidate] = estimates >= self.min_estimate
            return is_candidate

        return is_linked

    def true_links(self, cell: pa.Table) -> LinkPredicate:
        """Build a predicate that checks exact Jaccard similarity on the full shingle sets.

        Sets are stored as bitmaps of the shingles that occur more than once in the cell.
        """
        texts = cell["text"].combine_chunks()
        parts = [
            self.shingle_sets(texts[rows])
            for rows in iter_chunk_slices(texts, CHUNK_BYTES)
        ]
        sets = RaggedArray.concatenate(parts)
        sizes = sets.lengths
        shingle_ids = pd.factorize(sets.values)[0]
        is_shared = np.bincount(shingle_ids) > 1
        bits = sets.with_values((np.cumsum(is_shared) - 1)[shingle_ids]).where(
            is_shared[shingle_ids]
        )
        bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = bits.owners() * bitmaps.shape[1] + (bits.values >> 6)
        np.add.at(
            bitmaps.ravel(), flat_indices, (1 << (bits.values & 63)).view(np.uint64)
        )

        def is_linked(row: int, other_rows: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitmaps[other_rows] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[row] + sizes[other_rows] - intersection
            return (intersection > 0) & (100 * intersection >= self.min_percent * union)

        return is_linked

    def _sizes_allow(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return 100 * np.minimum(size, other_sizes) >= self.min_percent * np.maximum(
            size, other_sizes
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Text is split on ASCII whitespace, ASCII-lowercased and never truncated. Text shorter than one
    shingle counts as a single shingle; null or blank text has no shingles and is never linked. The
    similarity threshold is inclusive. Rows with the same id are treated as one document, which can
    be linked through any of its texts. Rows with a null id are never linked and have no component.
    Other columns are ignored, and empty input yields an empty DataFrame.
    """
    sketches = _compute_sketches(docs, config)
    duplicates = _find_duplicates(docs, sketches, config).toDF("doc_id", "parent")
    return skew_join(sketches, duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("parent", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, preserving all columns.

    Keeps the row with the smallest id, or one such row if that id is duplicated. Rows with a null
    id are always kept. Only rows that may be duplicates or may share an id are shuffled.
    """
    sketches = _compute_sketches(docs, config)
    duplicates = _find_duplicates(docs, sketches, config).select("node")
    repeated_ids = (
        sketches.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    duplicate_filter = BloomFilter.of(
        checkpoint(duplicates.union(repeated_ids)), "node"
    )
    keyed_docs = docs.select(
        col("doc_id").alias("node"), struct("*").alias("row")
    ).dropna()
    first_per_id = top_n_per_group(
        duplicate_filter.passed(keyed_docs), ["node"], [xxhash64("row.text")], 1
    )
    deduplicated = first_per_id.drop("place").join(duplicates, "node", "left_anti")
    null_id_docs = docs.where(col("doc_id").isNull())
    return (
        deduplicated.union(duplicate_filter.ruled_out(keyed_docs))
        .select("row.*")
        .union(null_id_docs)
    )


def _find_duplicates(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each duplicate (``node``) to its group's smallest id (``parent``), which gets no row."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches = checkpoint(
        valid_sketches.groupBy(valid_sketches.drop("doc_id").columns).agg(
            F.min("doc_id").alias("node")
        )
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("node"), sanitize_text().alias("text")
    )

    def find_overlap_edges(nodes: DataFrame) -> DataFrame:
        sets = _compute_shingle_sets(
            _selective_join(texts, checkpoint(nodes), "node").distinct(), config
        )
        return find_candidate_edges(sets, config.min_percent)

    def verify_edges(
        edges: DataFrame, sparse_linker: Linker | None = None
    ) -> DataFrame:
        cluster_members = _get_cluster_members(
            texts, connected_components(edges), config
        )
        members = cluster_members.drop("text")
        features = cluster_members.select("node", "text")
        return link_within_groups(members, features, config.true_links, sparse_linker)

    buckets = _get_bucket_members(unique_sketches, config)
    features = BloomFilter.of(buckets, "node").passed(
        unique_sketches.drop("fingerprint")
    )
    candidate_edges = link_within_groups(
        buckets, features, config.likely_links, find_overlap_edges
    )
    verified_edges = verify_edges(
        candidate_edges, lambda nodes: verify_edges(find_overlap_edges(nodes))
    )
    exact_matches = skew_join(
        valid_sketches, unique_sketches.select("fingerprint", "node"), "fingerprint"
    )
    return connected_components(
        verified_edges.union(exact_matches.select("doc_id", "node"))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_text_chunks(batches):
            for start in range(0, len(chunk), config.cell_documents):
                part = chunk.slice(start, config.cell_documents)
                sets = config.shingle_sets(part["text"])
                fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                registers = [
                    sketch.tobytes() for sketch in sketch_sets(sets, config.registers)
                ]
                yield [part["doc_id"], sets.lengths, fingerprints, registers]

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, registers binary"
    return checkpoint(
        map_batches(
            docs.select("doc_id", sanitize_text().alias("text")), sketch_batches, schema
        )
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_text_chunks(batches):
            sets = config.shingle_sets(chunk["text"])
            elements = pa.ListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            )
            yield [chunk["node"], elements]

    return map_batches(texts, shingle_batches, "node bigint, elements array<bigint>")


def _get_bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of non-singleton LSH buckets. Buckets with identical members form one group."""
    band_bytes = config.band_size * REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", expr(f"explode(sequence(0, {config.bands - 1}))")
    )
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    entries = bands.select("node", xxhash64("band", band_values).alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("n"), bit_xor(xxhash64("node")).alias("group")
    )
    members = _selective_join(
        entries, checkpoint(bucket_stats.where("n > 1")), "bucket"
    ).select("group", "node")
    return checkpoint(
        members.distinct().withColumn("load", lit(1 / config.cell_documents))
    )


def _get_cluster_members(
    texts: DataFrame, clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of each candidate cluster, joined with their texts."""
    members = clusters.union(clusters.select("parent", "parent").distinct()).toDF(
        "node", "group"
    )
    # Load increases with text length so that the shortest text becomes an anchor: among texts that
    # share a passage, it has the most links.
    cell_fraction = octet_length("text") / config.cell_bytes + 1 / config.cell_documents
    load = least(cell_fraction, lit(0.5))
    return checkpoint(
        _selective_join(texts, members, "node").distinct().withColumn("load", load)
    )


def _selective_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join after pruning ``left`` with a Bloom filter, for joins where few of its rows match."""
    return skew_join(BloomFilter.of(right, key).passed(left), right, key)
