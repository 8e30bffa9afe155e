"""Test theoretical sketch properties and check clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from chalkline.llm import queries
from chalkline.llm.hashing import mix64
from chalkline.llm.linking import connected_components, link_within_groups
from chalkline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from chalkline.llm.overlap import find_candidate_edges
from chalkline.llm.ragged import RaggedArray
from chalkline.llm.setsketch import estimate_jaccard, sketch_sets
from chalkline.operators.sizing import estimate_size_bytes
from chalkline.sources.literals import create_small_dataframe
from tests.llm.samples import (
    documents,
    generate_prose,
    read_sample_rows,
    build_rows_with_edge_cases,
    write_corpus,
)
from tests.support import NO_BROADCAST, assert_same_rows, settings


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets, 2)
        if a
        and None not in (left, right)
        and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    components = find_connected_components(dict(shingle_sets), edges)
    return [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def build_sketches(*ranges, registers=240):
    sets = RaggedArray.from_rows([np.array(values) + 1 for values in ranges], np.uint64)
    return sketch_sets(sets.with_values(mix64(sets.values)), registers)


def test_clusters_match_brute_force_on_edge_case_and_sample_rows(
    spark, sample_dir, tmp_path
):
    words = [f"w{i}" for i in range(103)]
    threshold_cases = [words, words[:83], words[21:]]
    texts = [
        *map(" ".join, threshold_cases),
        "Two  WORDS",
        "",
        "É",
        "é",
        "a b c",
        "a b c a",
    ]
    rows = build_rows_with_edge_cases(
        texts + [text for _, text in read_sample_rows(spark, sample_dir)]
    )
    clusters_df = queries.near_duplicate_groups(
        spark, write_corpus(spark, tmp_path, rows)
    )
    assert_same_rows(
        clusters_df, [(*row, row[0] == row[2]) for row in brute_force_clusters(rows, 4)]
    )


@pytest.mark.parametrize("cell_documents", [24, 4])
def test_clusters_exceeding_cell_document_limit_match_brute_force(
    spark, cell_documents
):
    rng = random.Random(0)
    edit_chain = [generate_prose(1)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 1))
    variants = [
        apply_random_edits(generate_prose(2), rng, rng.randint(0, 4))
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_prose(3)} {generate_prose(seed, rng.randint(10, 40))}"
        for seed in range(4, 80)
    ]
    texts = edit_chain + variants + shared_prefix_texts + [generate_prose(99)] * 140
    rows = list(enumerate(rng.sample(texts, len(texts))))
    config = SimilarityConfig(cell_documents=cell_documents)
    with settings(spark, NO_BROADCAST):
        clusters_df = group_near_duplicates(documents(spark, rows), config)
        assert_same_rows(clusters_df, brute_force_clusters(rows, 5))


def test_texts_exceeding_cell_byte_limit_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (i, apply_random_edits(generate_prose(1, 3000), rng, rng.randint(0, 70)))
        for i in range(12)
    ]
    clusters_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(cell_bytes=1000)
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, 5))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_comparisons_scale_linearly_for_large_cluster(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(cell):
        assert len(cell) < 200

        def match_all(source, candidates):
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "0.01D AS load"
    )
    edges_df = link_within_groups(members_df, members_df.select("node"), build_matcher)
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 3000)]
    )
    assert comparisons.value < 2 * 3000


@pytest.mark.parametrize(
    "own_words", [20, 40], ids=["nearly_similar", "far_from_similar"]
)
def test_comparisons_scale_linearly_for_texts_with_shared_prefix(spark, own_words):
    def count_comparisons(num_docs):
        comparisons = spark.sparkContext.accumulator(0)

        def with_counter(matcher):
            return lambda source, candidates: comparisons.add(
                len(candidates)
            ) or matcher(source, candidates)

        class CountingConfig(SimilarityConfig):
            def likely_links(self, cell):
                return with_counter(super().likely_links(cell))

            def true_links(self, cell):
                return with_counter(super().true_links(cell))

        suffixes = (
            " ".join(f"w{i}x{j}" for j in range(own_words)) for i in range(num_docs)
        )
        texts = [f"{generate_prose(3)} {suffix}" for suffix in suffixes]
        rows = list(enumerate(texts + [f"{text} more" for text in texts[::10]]))
        clusters_df = group_near_duplicates(
            documents(spark, rows), CountingConfig(cell_documents=16)
        )
        expected = enumerate([*range(num_docs), *range(0, num_docs, 10)])
        assert_same_rows(clusters_df.select("doc_id", "component_id"), list(expected))
        return comparisons.value

    assert count_comparisons(2400) < 5 * count_comparisons(600)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_overlap_bounds_keep_similar_sets_connected(spark, percent):
    rng, rows = random.Random(percent), [(0, [])]
    for cluster in range(1, 150):
        pool = [
            *range(rng.randint(0, 8)),
            *range(100 * cluster, 100 * cluster + rng.randint(3, 9)),
        ]
        sizes = (len(pool) - rng.randint(0, 2) for _ in range(3))
        rows += [(rng.randrange(5000), rng.sample(pool, size)) for size in sizes]
    sets_df = create_small_dataframe(spark, rows, "node bigint, elements array<bigint>")
    components = find_connected_components(
        dict(rows), find_candidate_edges(sets_df, percent).collect()
    )
    similar_pairs = [
        (left, right)
        for (left, a), (right, b) in combinations(rows, 2)
        if 100 * len({*a} & {*b}) >= percent * len({*a, *b})
    ]
    assert similar_pairs and all(
        components[left] == components[right] for left, right in similar_pairs
    )
    true_component_ids = set(
        find_connected_components(dict(rows), similar_pairs).values()
    )
    assert (
        len(true_component_ids) / 2
        < len(set(components.values()))
        <= len(true_component_ids)
    )


def test_connected_components_on_long_paths_and_random_graph(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(200, 400), 200)
    edges = [*pairwise(range(200)), *pairwise(shuffled_nodes)]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(250)]
    expected = [
        pair
        for pair in find_connected_components(range(800), edges).items()
        if pair[0] != pair[1]
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node bigint, parent bigint")
    )
    assert_same_rows(components_df, expected)


def test_many_iterations_do_not_inflate_size_estimate(spark):
    components_df = connected_components(
        spark.range(50_000).selectExpr("id + 1 AS node", "id AS parent")
    )
    assert estimate_size_bytes(components_df) < 16 * 50_000
    assert_same_rows(components_df.groupBy("parent").count(), [(0, 50_000)])


def test_union_sketch_equals_elementwise_max_of_sketches():
    singleton, left, right, union, empty = build_sketches(
        [0], range(900), range(700, 5000), range(5000), []
    )
    assert (np.maximum.reduce([singleton, left, right, empty]) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "other", [range(1000), range(100, 1100), range(500), range(2000, 2300)]
)
def test_jaccard_estimate_is_close_to_exact_similarity(other):
    base_sketch, *other_sketches = build_sketches(range(1000), other, registers=4096)
    (estimate,) = estimate_jaccard(
        base_sketch, 1000, np.array(other_sketches), np.array([len(other)])
    )
    overlap = len(set(other).intersection(range(1000)))
    assert estimate == pytest.approx(overlap / (1000 + len(other) - overlap), abs=0.025)
