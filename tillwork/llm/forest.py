"""A forest of random-projection trees (Dasgupta and Freund, STOC 2008), fitted on a sample of the vectors.

Each node splits at the median of the sample's projections on a random direction. To rank by inner product, the
vectors are augmented with a coordinate that equalizes their norms (Bachrach et al., RecSys 2014), which reduces
maximum inner product search to nearest-neighbour search. Tree traversal is vectorized over batches of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np


@dataclass
class ProjectionForest:
    """Trees of equal depth. Node 1 is the root, node n has children 2n and 2n + 1, and leaf ids start at 0.

    ``radius`` is the largest norm in the sample. ``leaf_sizes`` counts the indexed vectors by tree and
    leaf, and a search visits at least ``leaf_budget`` leaves.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    radius: float
    leaf_sizes: np.ndarray
    leaf_budget: int = 1

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int) -> ProjectionForest:
        """Fit trees with 2 ** ``depth`` leaves. Requires at least that many distinct vectors, unless depth is 0."""
        if not depth:
            return cls(
                np.zeros((1, 1, sample.shape[1] + 1), np.float32),
                np.zeros((1, 1)),
                1.0,
                np.zeros((1, 1), int),
            )
        radius = float(np.hypot.reduce(sample, axis=1, initial=0).max())
        rng = np.random.default_rng(0)
        points = _project_to_sphere(sample, radius)
        directions, thresholds = map(
            np.array, zip(*(_grow_tree(points, depth, rng) for _ in range(trees)))
        )
        return cls(directions, thresholds, radius, np.zeros(thresholds.shape, int))

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, (num_trees, leaves_per_tree) = (
            _project_to_sphere(vectors, self.radius),
            self.thresholds.shape,
        )
        nodes = np.ones((len(points), num_trees), np.int32)
        for tree in range(num_trees):
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes[:, tree] += nodes[:, tree] + (
                    self._margins(points, tree, nodes[:, tree]) > 0
                )
        return nodes + (np.arange(num_trees, dtype=np.int32) - 1) * leaves_per_tree

    def leaves(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's next leaf in best-first order, until all leaves have been visited.

        Each query has one priority queue across all trees, stored as a row of unexplored branches. A branch's cost
        is the sum of the squared margins crossed to reach it. Every step descends from the lowest-cost branch.
        """
        points, (num_trees, leaves_per_tree) = (
            np.pad(_l2_normalize(queries), ((0, 0), (0, 1))),
            self.thresholds.shape,
        )
        rows = np.arange(len(points))
        depth = leaves_per_tree.bit_length() - 1
        costs = np.zeros((len(rows), num_trees), np.float32)
        queue_sizes = np.full(len(rows), num_trees)
        branches = np.tile(
            2 * leaves_per_tree * np.arange(num_trees, dtype=np.int32) + 1,
            (len(rows), 1),
        )
        for _ in range(num_trees * leaves_per_tree):
            if queue_sizes.max() + depth > costs.shape[1]:
                padding = ((0, 0), (0, depth + costs.shape[1] // 4))
                costs = np.pad(costs, padding, constant_values=np.inf)
                branches = np.pad(branches, padding)
            min_idx = costs.argmin(axis=1)
            queue_sizes = queue_sizes - 1
            cost, (tree, node) = costs[rows, min_idx], np.divmod(
                branches[rows, min_idx], 2 * leaves_per_tree
            )
            costs[rows, min_idx], branches[rows, min_idx] = (
                costs[rows, queue_sizes],
                branches[rows, queue_sizes],
            )
            costs[rows, queue_sizes] = np.inf
            while len(active := np.flatnonzero(node < leaves_per_tree)):
                margins = self._margins(points[active], tree[active], node[active])
                node[active] += node[active] + (margins > 0)
                costs[active, queue_sizes[active]] = cost[active] + margins**2
                branches[active, queue_sizes[active]] = 2 * leaves_per_tree * tree[
                    active
                ] + (node[active] ^ 1)
                queue_sizes[active] += 1
            yield (tree - 1) * leaves_per_tree + node

    def open_leaves(
        self, queries: np.ndarray, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query index, leaf id) pairs to search.

        A query continues past the leaf budget until a single tree supplies ``min_candidates`` vectors.
        """
        visited = []
        candidate_counts = np.zeros((len(queries), len(self.leaf_sizes)), int)
        for leaves in self.leaves(queries):
            is_active = (len(visited) < self.leaf_budget) | (
                candidate_counts.max(axis=1) < min_candidates
            )
            if not is_active.any():
                break
            visited.append(np.where(is_active, leaves, -1))
            candidate_counts[
                np.arange(len(queries)), leaves // self.leaf_sizes.shape[1]
            ] += self.leaf_sizes.ravel()[leaves]
        leaves_by_query = np.sort(np.column_stack(visited), axis=1)
        return (
            np.nonzero(leaves_by_query >= 0)[0],
            leaves_by_query[leaves_by_query >= 0],
        )

    def calibrate(
        self,
        probes: np.ndarray,
        probe_indices: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> None:
        """Set ``leaf_budget`` to the smallest value at which ``probes`` reach the target ``recall``.

        ``probe_indices`` maps each of the ground-truth ``neighbours`` to its probe query.
        """
        neighbour_leaves = self.route(neighbours)
        is_found = np.zeros(len(neighbours), bool)
        for budget, leaves in enumerate(self.leaves(probes), 1):
            is_found |= (neighbour_leaves == leaves[probe_indices, None]).any(axis=1)
            self.leaf_budget = budget
            if is_found.sum() >= recall * len(is_found):
                break

    def cells(self, cell_rows: int) -> np.ndarray:
        """Return the cell id of each leaf.

        A cell is a contiguous range of one tree's leaves with about ``cell_rows`` vectors. Its id is its first leaf.
        """
        buckets = (self.leaf_sizes.cumsum(axis=1) - self.leaf_sizes) // cell_rows
        is_cell_start = np.diff(buckets, prepend=-1).ravel() != 0
        return np.maximum.accumulate(
            np.arange(buckets.size, dtype=np.int32) * is_cell_start
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ProjectionForest:
        return cls(**np.load(BytesIO(data), allow_pickle=False))

    def _margins(
        self, points: np.ndarray, tree: np.ndarray | int, nodes: np.ndarray
    ) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", points, self.directions[tree, nodes])
            - self.thresholds[tree, nodes]
        )


def _grow_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    directions = np.zeros((1 << depth, points.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    order = np.arange(len(points), dtype=np.int32)
    leaf_offsets = np.arange((1 << depth) + 1) * len(points) >> depth
    for level in range(depth):
        stride = 1 << (depth - level)
        spans = zip(
            pairwise(leaf_offsets[::stride]), leaf_offsets[stride // 2 :: stride]
        )
        for node, ((start, end), middle) in enumerate(spans, 1 << level):
            node_points = points.take(order[start:end], axis=0)
            # The line through two random points gives a random direction that follows the spread of the data.
            point_a, point_b = node_points[
                rng.choice(len(node_points), 2, replace=False)
            ]
            directions[node] = _l2_normalize(point_a - point_b)
            projections = node_points @ directions[node]
            median_ranks = [middle - start - 1, middle - start]
            split_order = np.argpartition(projections, median_ranks)
            thresholds[node] = projections[split_order[median_ranks]].mean()
            order[start:end] = order[start:end][split_order]
    return directions, thresholds


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto the unit sphere by scaling and adding one coordinate. Norms are clipped to ``radius``."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)[:, None]
    scale = np.maximum(norms, radius)
    return np.hstack([vectors / scale, np.sqrt(1 - np.square(norms / scale))]).astype(
        np.float32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(vectors, axis=-1, keepdims=True, initial=0)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
