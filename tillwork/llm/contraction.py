"""Connected components by graph contraction, with one shuffle per level.

Each task merges its local edges into groups and labels each group with a representative node. A node that
appears in groups from several tasks connects those groups, producing a much smaller graph for the next
level. A task emits each node once regardless of its degree, so high-degree nodes do not cause skew.
Contraction stops when the remaining graph fits in a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup
from tillwork.operators.tasks import Batches, map_batches
from tillwork.sources.scratch import materialize

MEMBERSHIP_SCHEMA = "node bigint, group bigint"
EDGES_PER_TASK = 1 << 20


def merge_groups(memberships: DataFrame, task_links: int = EDGES_PER_TASK) -> DataFrame:
    """Merge overlapping groups, returning one row per ``node`` with its connected component as ``group``."""
    levels = []
    for level in count(1):
        by_node = memberships.repartition("node").sortWithinPartitions("node", "group")
        contracted = materialize(
            map_batches(
                by_node,
                partial(_contract_partition, level=level),
                f"{MEMBERSHIP_SCHEMA}, final boolean",
            )
        )
        levels.append(contracted.filter("final").drop("final"))
        memberships = contracted.filter("NOT final").drop("final")
        if memberships.count() <= task_links:
            top_level = materialize(
                map_batches(memberships.coalesce(1), _merge_all, MEMBERSHIP_SCHEMA)
            )
            return reduce(_relabel_groups, reversed(levels), top_level)


def find_local_components(edges: np.ndarray, level: int = 0) -> dict[str, np.ndarray]:
    """Return each ``node`` in the 2 x N ``edges`` array, with its component's representative as ``group``.

    The representative is the first member in a pseudorandom order shared by all tasks and reseeded at each
    level, so even a long path shrinks by a constant fraction per level.
    """
    odd_factor = np.random.default_rng(level).integers(1 << 62) * 2 + 1
    _, first_indices, inverse = np.unique(
        edges.ravel() * odd_factor, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    roots = np.arange(len(first_indices))
    while ((edge_roots := roots[inverse.reshape(2, -1)])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return {"node": nodes, "group": nodes[roots]}


def rebatch_by_key(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch (key, value) bigint rows so that no key spans two batches. The input must be sorted by key."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, _batch_to_numpy(batch)])
        complete, pending = np.hsplit(
            rows, [np.searchsorted(rows[0], batch[0][0].as_py())]
        )
        yield complete
    yield pending


def _contract_partition(batches: Batches, level: int) -> Batches:
    """Yield one final group per node, plus next-level memberships for groups that share a node."""
    for nodes, groups in rebatch_by_key(batches):
        distinct, first_indices, inverse = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        edges = np.stack([groups, groups[first_indices][inverse]])
        next_level = find_local_components(edges[:, edges[0] != edges[1]], level)
        yield pa.record_batch(
            {
                "node": distinct,
                "group": groups[first_indices],
                "final": np.full(len(distinct), True),
            }
        )
        yield pa.record_batch(
            {**next_level, "final": np.full(len(next_level["node"]), False)}
        )


def _merge_all(batches: Batches) -> Batches:
    yield pa.record_batch(
        find_local_components(
            np.hstack([np.empty((2, 0), np.int64), *map(_batch_to_numpy, batches)])
        )
    )


def _batch_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _relabel_groups(above: DataFrame, below: DataFrame) -> DataFrame:
    joined = lookup(below, above.toDF("group", "renamed"), "group", "left")
    return joined.select("node", F.coalesce("renamed", "group").alias("group"))
