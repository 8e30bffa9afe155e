"""Test the projection forest's approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chalkline.llm import queries
from chalkline.llm.forest import ProjectionForest
from chalkline.llm.neighbours import SearchSettings, nearest_neighbours
from chalkline.sources.literals import create_small_dataframe
from tests.support import assert_same_rows


def create_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["leaf", "leaves", "query", "score", "place"], lit(1))
    )


def brute_force_neighbours(rows, query_ids, k):
    ids, matrix = (np.array(column) for column in zip(*sorted(rows), strict=True))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.argsort(-scores, kind="stable") if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def assert_recall(results, rows, query_ids, k):
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows, query_ids, k)
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in expected]
    assert len(results) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        abs(row.score - expected[row.query_id, row.vec_id]) < 1e-14 for row in hits
    )
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet").drop("label").collect()
    )
    results = queries.neighbour_search(spark, sample_dir).collect()
    assert_recall(results, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5)


def test_out_of_sample_recall_with_duplicates_and_split_leaves(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 12))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    settings = SearchSettings(
        4, leaf_size=64, fit_sample=500, recall_sample=80, block_size=40
    )
    results = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, settings
    ).collect()
    assert_recall(results, rows, range(0, 3000, 10), 5)
    assert [row.vec_id for row in sorted(results) if row.query_id in (0, 30)] == [
        *(3, 6, 9, 12, 15),
        *(0, 3, 6, 9, 12),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 2.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df, 5),
        brute_force_neighbours(valid_rows, range(4), 5),
    )


@pytest.mark.parametrize(("stored", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_candidates(spark, stored, asked):
    vectors_df, queries_df = (
        create_vectors_df(spark, [(0, [1.0, 2.0])] * count) for count in (stored, asked)
    )
    result_df = nearest_neighbours(vectors_df, queries_df, 5)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_traversal_starts_at_assigned_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(256, 6))
    forest = ProjectionForest.fit(points, trees=3, depth=4, seed=0)
    assigned_leaves = forest.leaves_of(points)
    assert set(np.bincount(assigned_leaves.ravel())) == {16}
    visit_order = list(forest.nearest_leaves(points[0]))
    assert visit_order[:3] == assigned_leaves[0].tolist() and sorted(
        visit_order
    ) == list(range(48))
