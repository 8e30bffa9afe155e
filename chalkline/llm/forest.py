"""Random projection forest for approximate nearest neighbor search over unit vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees that split at the median of a projection, one direction per level.

    ``directions`` is indexed by tree and level, and ``thresholds`` by tree and node. Node 1 is the
    root and node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are unique across trees.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Self:
        """Fit median splits along random directions, orthogonal as far as the dimension allows."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        normals = rng.standard_normal((trees * depth, dim))
        for start in range(0, len(normals), dim):
            normals[start : start + dim] = np.linalg.qr(
                normals[start : start + dim].T
            ).Q.T
        directions = normals.reshape(trees, depth, dim)
        thresholds = np.zeros((trees, 1 << depth))
        for tree_directions, tree_thresholds in zip(
            directions, thresholds, strict=True
        ):
            nodes = np.ones(len(sample), np.int64)
            for proj in tree_directions @ sample.T:
                order = np.lexsort((proj, nodes))
                node_ids, start, count = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                middle = (
                    proj[order[start + (count - 1) // 2]],
                    proj[order[start + count // 2]],
                )
                tree_thresholds[node_ids] = np.mean(middle, axis=0)
                nodes = 2 * nodes + (proj > tree_thresholds[nodes])
        return cls(directions, thresholds)

    @property
    def leaf_count(self) -> int:
        """Total number of leaves across all trees."""
        return self.thresholds.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        tree_ids = np.arange(len(self.thresholds))
        leaves_per_tree = self.thresholds.shape[1]
        nodes = np.ones((len(vectors), len(tree_ids)), np.int64)
        for level_directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (
                vectors @ level_directions.T > self.thresholds[tree_ids, nodes]
            )
        return nodes + (tree_ids - 1) * leaves_per_tree

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, nearest first, using a priority queue shared across trees.

        A branch's priority is the sum of the squared margins of the splits crossed to reach it.
        With orthogonal directions, this is the vector's squared distance from that cell.
        """
        projections = (self.directions @ vector).tolist()
        leaves_per_tree = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            for proj in projections[tree][node.bit_length() - 1 :]:
                margin = proj - self._threshold_lists[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    @cached_property
    def _threshold_lists(self) -> list[list[float]]:
        return self.thresholds.tolist()
