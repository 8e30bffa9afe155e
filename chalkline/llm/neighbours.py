"""Approximate nearest neighbours by cosine, using a random-projection forest and exact reranking.

The forest is fitted on a bounded sample, and every vector is then assigned to a leaf in each tree.
A query probes leaves in priority order until its candidate budget is reached, and is joined to
their vectors on the leaf id. The budget is calibrated to a target recall, using brute-force ground
truth for a bounded sample of the queries.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from chalkline.llm.corpus import bounded_sample, map_batches, checkpoint
from chalkline.llm.forest import ProjectionForest
from chalkline.llm.ragged import RaggedArray, lengths_to_offsets, positions_within_rows
from chalkline.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

# A query's top-k candidates within a subset of the vectors, by descending score.
_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """Forest parameters and the sample and block sizes that bound memory use.

    The forest is fitted on an eighth of the vectors, capped at ``fit_sample``, with at least four
    sampled vectors per leaf; once that limits the depth, leaves grow beyond ``leaf_size``. Recall
    is measured on at most ``recall_sample`` queries. A task compares about ``block_size`` vectors
    of a leaf with about as many queries at a time.
    """

    trees: int = 8
    leaf_size: int = 128
    fit_sample: int = 100_000
    target_recall: float = 0.96
    recall_sample: int = 256
    block_size: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, and is empty if either input is empty. A query
    never matches its own id, and gets all candidates if there are fewer than ``k``. Scores are
    exact cosine similarities in double precision, with ties broken by the smaller id.

    A row is dropped if its id is null, or its vector is null, zero, contains a null or non-finite
    value, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    greatest vector.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return _merge_top_k(
            vectors.sparkSession.createDataFrame([], _TOP_K_SCHEMA), k, 1
        )
    vectors, queries = (
        _deduplicate_vectors(df, most_common["length"]) for df in (vectors, queries)
    )
    # Ties are broken by the smaller id, so only the first k + 1 copies of a vector can be returned.
    pruned = top_n_per_group(vectors, ["embedding"], ["vec_id"], k + 1).drop("place")
    index, queries = _VectorIndex.build(checkpoint(pruned), settings), checkpoint(
        queries
    )
    return index.search(queries, k, index.budget_for(queries, k))


@dataclass(frozen=True)
class _VectorIndex:
    vectors: DataFrame
    filed: DataFrame
    forest: ProjectionForest
    leaf_sizes: np.ndarray
    settings: SearchSettings

    @classmethod
    def build(cls, vectors: DataFrame, settings: SearchSettings) -> Self:
        num_vectors = vectors.count()
        sample_size = min(math.ceil(num_vectors / 8), settings.fit_sample)
        sample = _to_unit_vectors(
            bounded_sample(vectors, "vec_id", sample_size).toArrow()
        )
        num_leaves = max(min(num_vectors / settings.leaf_size, sample_size / 4), 1)
        forest = ProjectionForest.fit(
            sample, settings.trees, round(math.log2(num_leaves)), settings.seed
        )
        indexed = _with_leaves(
            vectors, lambda unit_vectors: list(forest.leaves_of(unit_vectors))
        )
        return cls(vectors, indexed, forest, _count_by_leaf(indexed, forest), settings)

    def budget_for(self, queries: DataFrame, k: int) -> int:
        """Return the per-query candidate budget that reaches the target recall on a sample."""
        sample = bounded_sample(
            queries, "vec_id", self.settings.recall_sample
        ).toArrow()

        def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                _top_k_candidates(sample, pa.table(batch), k).columns
                for batch in batches
            )

        ground_truth = _merge_top_k(
            map_batches(self.vectors, search_brute_force, _TOP_K_SCHEMA), k, 1
        )
        ground_truth = self.vectors.join(broadcast(ground_truth), "vec_id").toArrow()
        # A vector appears at most once per tree, so this covers k vectors besides the query itself.
        min_budget = (k + 1) * self.settings.trees
        if not len(ground_truth):
            return min_budget
        leaves = self.forest.leaves_of(_to_unit_vectors(ground_truth))
        query_ids = ground_truth["query_id"].to_numpy()
        sampled_queries = zip(
            sample["vec_id"].to_numpy(), _to_unit_vectors(sample), strict=True
        )
        costs = np.concatenate(
            [
                self._costs(query, leaves[query_ids == qid])
                for qid, query in sampled_queries
            ]
        )
        budget = max(
            int(np.quantile(costs, self.settings.target_recall, method="higher")),
            min_budget,
        )
        log.info(
            "%d candidates a query give a recall of %.3f.",
            budget,
            np.mean(costs <= budget),
        )
        return budget

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        forest, leaf_sizes = self.forest, self.leaf_sizes

        def probe_leaves(query: np.ndarray) -> list[int]:
            leaves, num_candidates = [], 0
            for leaf in forest.nearest_leaves(query):
                if leaf_sizes[leaf]:
                    leaves.append(leaf)
                if (num_candidates := num_candidates + leaf_sizes[leaf]) >= budget:
                    break
            return leaves

        probes = checkpoint(
            _with_leaves(
                queries, lambda batch: [probe_leaves(query) for query in batch]
            )
        )
        # Salt skewed leaves on both sides, pairing every vector block with every query block.
        block_counts = {
            "leaf": np.arange(forest.leaf_count),
            "vector": -(-leaf_sizes // self.settings.block_size),
            "query": -(-_count_by_leaf(probes, forest) // self.settings.block_size),
        }
        block_counts = queries.sparkSession.createDataFrame(
            pa.table(block_counts)
        ).where(col("query") > 0)

        def group_by_block(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            by_leaf = df.select("vec_id", "embedding", explode("leaves").alias("leaf"))
            by_leaf = by_leaf.join(broadcast(block_counts), "leaf").withColumns(
                {
                    salt_col: pmod(xxhash64("vec_id"), col(salt_col)),
                    replica_col: _explode_range(replica_col),
                }
            )
            return by_leaf.groupBy("leaf", "vector", "query")

        def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
            return pa.table(_top_k_candidates(query_block, vector_block, k))

        cogrouped = group_by_block(probes, "query", "vector").cogroup(
            group_by_block(self.filed, "vector", "query")
        )
        return _merge_top_k(
            cogrouped.applyInArrow(rerank, _TOP_K_SCHEMA), k, self.settings.trees
        )

    def _costs(self, query: np.ndarray, neighbour_leaves: np.ndarray) -> list[int]:
        """Return the minimum budget needed to retrieve each neighbour, given its leaves."""
        pending, costs, num_candidates = (
            [set(leaves) for leaves in neighbour_leaves.tolist()],
            [],
            0,
        )
        for leaf in self.forest.nearest_leaves(query):
            costs += [num_candidates + 1 for leaves in pending if leaf in leaves]
            if not (pending := [leaves for leaves in pending if leaf not in leaves]):
                break
            num_candidates += self.leaf_sizes[leaf]
        return costs


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.select(col("vec_id").cast("bigint"), "embedding").where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(df: DataFrame, dim: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(df).where(size("embedding") == dim)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _with_leaves(
    df: DataFrame, assign_leaves: Callable[[np.ndarray], list]
) -> DataFrame:
    def append_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*batch.columns, assign_leaves(_to_unit_vectors(pa.table(batch)))]
            for batch in batches
        )

    vector_type = df.schema["embedding"].dataType.simpleString()
    return map_batches(
        df,
        append_leaves,
        f"vec_id bigint, embedding {vector_type}, leaves array<bigint>",
    )


def _count_by_leaf(df: DataFrame, forest: ProjectionForest) -> np.ndarray:
    leaf_counts = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    counts = np.zeros(forest.leaf_count, np.int64)
    counts[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return counts


def _merge_top_k(partial_top_k: DataFrame, k: int, lists_per_vector: int) -> DataFrame:
    """Merge partial candidate lists into each query's top ``k``.

    Only the lists with the best first entries can contribute, so the rest are pruned first.
    """
    first_entry_order = [col("scores")[0].desc(), col("vec_ids")[0]]
    top_lists = top_n_per_group(
        partial_top_k, ["query_id"], first_entry_order, k * lists_per_vector
    )
    entries = inline(arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    candidates = top_lists.select("query_id", entries).distinct()
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled exactly by powers of two to prevent overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(float)
    vectors = values.reshape(len(table), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors, norms = _matrix(table)
    return vectors / norms[:, None]


def _top_k_candidates(queries: pa.Table, vectors: pa.Table, k: int) -> pa.RecordBatch:
    """Return the top ``k`` vectors for each query, omitting queries with no candidates."""
    if not len(queries) or not len(vectors):
        list_fields = {
            "vec_ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
        return pa.RecordBatch.from_pylist(
            [], pa.schema({"query_id": pa.int64()} | list_fields)
        )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    (query_matrix, query_norms), (vec_matrix, vec_norms) = _matrix(queries), _matrix(
        vectors
    )
    approx_scores = (query_matrix / query_norms[:, None]) @ (
        vec_matrix / vec_norms[:, None]
    ).T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    cutoff_index = max(len(vec_ids) - k, 0)
    cutoff = np.partition(approx_scores, cutoff_index, axis=1)[:, cutoff_index, None]
    rows, columns = np.nonzero(approx_scores > cutoff - _ROUNDING_TOLERANCE)

    # Matrix product rounding varies by position. Rescore pairwise so equal vectors score equally.
    query_rows, counts = np.unique(rows, return_counts=True)
    by_query = zip(
        query_matrix[query_rows], RaggedArray.from_lengths(columns, counts), strict=True
    )
    dot_products = [
        (vec_matrix[indices] * query).sum(axis=1) for query, indices in by_query
    ]
    scores = np.concatenate([[], *dot_products]) / (
        query_norms[rows] * vec_norms[columns]
    )
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[positions_within_rows(counts) < k]
    offsets = lengths_to_offsets(np.minimum(counts, k))
    return pa.record_batch(
        {
            "query_id": query_ids[query_rows],
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids[columns[top_k]]),
            "scores": pa.ListArray.from_arrays(offsets, scores[top_k]),
        }
    )
