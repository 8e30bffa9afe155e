"""Connected components of a similarity graph, computed without materializing all of its edges.

A group of n similar members has about n * n edges, but n - 1 of them give the same components.
Tasks therefore compare members in bounded-size batches (cells) and emit only a spanning forest.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.corpus import map_batches, checkpoint, checkpoint_as_parquet

# Takes a member and candidates as row indices within a cell; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

# Takes a DataFrame of nodes and returns edges between them.
Linker = Callable[[DataFrame], DataFrame]

# Anchors are replicated to every cell of a split group to connect the cells. They are the member
# with the lowest load plus about this many more, or fewer if they would exceed a quarter of a cell.
_NUM_ANCHORS = 8

# A group is sparse if the members outside its largest known component fill more blocks than this.
_SMALL_GROUP_BLOCKS = 4


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed keys across tasks.

    AQE can only do so if no adjacent operator shares the join's partitioning, so the join key is
    wrapped in a struct, which no other operator partitions by. Keys in ``right`` must not be null.
    """
    keyed_right = right.withColumn("_key", struct(key)).drop(key)
    return (
        left.withColumn("_key", struct(key)).join(keyed_right, "_key", how).drop("_key")
    )


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.Table], LinkPredicate],
    sparse_linker: Linker | None = None,
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connectivity as all within-group links.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a cell that the node occupies.
    ``features`` has ``node`` and the columns ``make_predicate`` needs to build a cell's predicate.

    A group too large for one cell is hash-partitioned, with a few anchors replicated to each cell.
    If its members are similar, this connects most of them to one anchor in linear time. Only the
    remaining outliers are compared across cells, one pair of blocks at a time. That is quadratic
    for a *sparse* group, one with many outliers. If provided, ``sparse_linker`` handles those
    groups instead: it receives each ``node`` and returns edges representing the links among them.
    """
    cell_roots = checkpoint(
        _find_cell_roots(_assign_anchored_cells(members), features, make_predicate)
    )
    edges = _roots_to_edges(cell_roots)
    if (split_roots := cell_roots.where("split")).isEmpty():
        return edges
    unresolved = _find_unresolved_groups(split_roots)
    is_sparse = col("strays") > _SMALL_GROUP_BLOCKS
    if sparse_linker and not unresolved.where(is_sparse).isEmpty():
        edges = edges.union(
            sparse_linker(unresolved.where(is_sparse).select("node").distinct())
        )
        unresolved = unresolved.where(~is_sparse)
    if unresolved.isEmpty():
        return edges
    return edges.union(
        _roots_to_edges(
            _find_cell_roots(
                _assign_block_pair_cells(unresolved), features, make_predicate
            )
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the root (smallest node) of its component.

    In each iteration, every node takes its smallest neighbor as its parent. That edge is redirected
    to the grandparent (pointer jumping), and every other edge moves to the parents of its endpoints.
    Path lengths halve and the edge count never grows, until every component is a star.
    """
    edges = checkpoint_as_parquet(
        _canonicalize_edges(edges.select("node", "parent", lit(True).alias("moved")))
    )
    while not edges.where("moved").isEmpty():
        min_neighbors = edges.groupBy("node").agg(F.min("parent").alias("least"))
        joined = skew_join(edges, min_neighbors, "node")
        joined = skew_join(
            joined, min_neighbors.toDF("parent", "above"), "parent", "left"
        )
        is_min_edge = col("parent") == col("least")
        next_edges = joined.select(
            when(is_min_edge, col("node")).otherwise(col("least")).alias("node"),
            coalesce("above", "parent").alias("parent"),
            (~is_min_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = checkpoint_as_parquet(_canonicalize_edges(next_edges))
    return edges.drop("moved")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, deduplicate them and drop self-loops."""
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    return (
        edges.where("node != parent")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def _roots_to_edges(cell_roots: DataFrame) -> DataFrame:
    return cell_roots.select("node", col("root").alias("parent"))


def _num_blocks(load: Column | str) -> Column:
    return ceil(F.sum(load))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _assign_anchored_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one cell of its group, and replicate the anchors to all of them."""
    group_stats = members.groupBy("group").agg(
        _num_blocks("load").alias("blocks"),
        count("*").alias("n"),
        F.min(struct("load", "node"))["node"].alias("lightest"),
    )
    num_blocks = col("blocks")
    group_size = col("n")
    num_anchors = least(lit(_NUM_ANCHORS), floor(group_size / num_blocks / 4))
    is_sampled = pmod(xxhash64("group", "node"), group_size) < num_anchors
    is_anchor = (num_blocks > 1) & (is_sampled | (col("node") == col("lightest")))
    cell_ids = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_assign_block(num_blocks))
    )
    return skew_join(members, group_stats, "group").select(
        *members.columns,
        is_anchor.alias("anchor"),
        (num_blocks > 1).alias("split"),
        explode(cell_ids).alias("cell"),
    )


def _find_unresolved_groups(split_roots: DataFrame) -> DataFrame:
    """Return all members of groups with outliers, i.e. nodes outside the largest known component.

    ``stray`` flags outliers. ``strays`` and ``rest`` count the group's outlier and remaining blocks.
    """
    component_sizes = split_roots.groupBy("group", "root").count()
    main_roots = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    members = checkpoint(
        skew_join(split_roots, main_roots, "group")
        .groupBy("group", "node")
        .agg(
            F.max("load").alias("load"),
            every(col("root") != col("main")).alias("stray"),
        )
    )
    is_outlier = col("stray")
    block_counts = members.groupBy("group").agg(
        _num_blocks(when(is_outlier, col("load"))).alias("strays"),
        _num_blocks(when(~is_outlier, col("load"))).alias("rest"),
    )
    return checkpoint(skew_join(members, block_counts.where("strays > 0"), "group"))


def _assign_block_pair_cells(unresolved: DataFrame) -> DataFrame:
    """Assign a cell to each pair of a group's blocks, unless both are in its largest known component."""
    is_outlier, outlier_blocks, main_blocks, block_id = (
        col(name) for name in ("stray", "strays", "rest", "own")
    )
    with_blocks = unresolved.withColumn(
        "own",
        when(is_outlier, _assign_block(outlier_blocks)).otherwise(
            outlier_blocks + _assign_block(main_blocks)
        ),
    )
    other_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )
    block_pairs = with_blocks.withColumn(
        "other", explode(array_remove(other_blocks, block_id))
    )
    cell_id = least(block_id, "other") * (outlier_blocks + main_blocks) + greatest(
        block_id, "other"
    )
    flags = lit(False).alias("anchor"), lit(True).alias("split")
    return block_pairs.select("group", "node", "load", *flags, cell_id.alias("cell"))


def _find_cell_roots(
    assignments: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.Table], LinkPredicate],
) -> DataFrame:
    """Set each member's ``root`` to the smallest node reachable in its cell, preferring anchors."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for cell in _iter_cell_tables(batches):
            roots = cell["node"].take(
                _find_component_roots(len(cell), make_predicate(cell))
            )
            columns = [*cell.select(["group", "node", "load", "split"]).columns, roots]
            yield [column.combine_chunks() for column in columns]

    cells = skew_join(assignments, features, "node").repartition("group", "cell")
    cells = cells.sortWithinPartitions("group", "cell", desc("anchor"), "node")
    schema = "group bigint, node bigint, load double, split boolean, root bigint"
    return map_batches(cells, find_roots, schema)


def _iter_cell_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def split_by_cell(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = np.stack([batch["group"].to_numpy(), batch["cell"].to_numpy()], axis=1)
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            yield keys[start].tolist(), batch[start:end]

    for _, parts in groupby(
        (run for batch in batches for run in split_by_cell(batch)), itemgetter(0)
    ):
        yield pa.Table.from_batches([rows for _, rows in parts])


def _find_component_roots(num_nodes: int, is_linked: LinkPredicate) -> np.ndarray:
    """Return the lowest index in each node's component. Visited nodes are not tested again."""
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
    return roots
