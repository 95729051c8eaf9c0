"""Clustering of 64-bit fingerprints by Hamming distance, using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their distance. A pair is pruned if the largest such bound exceeds the threshold, and only the remaining
candidates are compared exactly.

One pivot table over a whole corpus would take quadratic time, so the fingerprints are first partitioned into
cells. A pair within distance k agrees on at least one of k + 1 disjoint bit masks, so it shares that mask's cell.
Oversized cells are split again by their remaining bits, which bounds the cell size without missing any match.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.contraction import (
    MEMBERSHIP_SCHEMA,
    find_local_components,
    merge_groups,
    rebatch_by_key,
)
from tillwork.operators.joins import lookup, union_all
from tillwork.operators.tasks import Batches, map_batches
from tillwork.sources.scratch import materialize

CELL_ROWS = 2048
# Rows of the Walsh-Hadamard matrix. They are all 32 bits apart, so distances to them are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(32)],
    np.uint64,
)


def hamming_components(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return each ``fingerprint`` with a match within ``max_distance`` bits, and its connected component's ``root``.

    ``fingerprints`` must have one column of distinct, non-null bigints. Matching pairs are never shuffled.
    """
    if not 0 <= max_distance < 64 or cell_rows < 1 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and cell_rows at least 2 ** max_distance"
        )
    cells = partition_into_cells(
        fingerprints.toDF("fingerprint"), max_distance, cell_rows
    )
    link_cells = partial(_link_cells, max_distance=max_distance)
    memberships = map_batches(
        cells.repartition("cell").sortWithinPartitions("cell"),
        link_cells,
        MEMBERSHIP_SCHEMA,
    )
    return merge_groups(memberships).toDF("fingerprint", "root")


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return (``cell``, ``fingerprint``) rows where every close pair shares a cell of at most ``cell_rows`` rows."""
    pending, masks, completed = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        # A mask selects the bits shared within a cell. The number of masks depends on the distance, not the data.
        child_masks = F.create_map(
            *(
                F.lit(item)
                for mask in masks
                for item in (np.int64(mask), _extend_mask(mask, max_distance))
            )
        )
        assigned = pending.withColumn("mask", F.explode(child_masks[F.col("mask")]))
        assigned = assigned.withColumn(
            "cell", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized = materialize(
            assigned.groupBy("cell", "mask").count().filter(F.col("count") > cell_rows)
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if not masks:
            return union_all([*completed, assigned]).select("cell", "fingerprint")
        completed.append(
            lookup(assigned, oversized.select("cell"), "cell", "left_anti")
        )
        pending = materialize(
            lookup(assigned, oversized.select("cell"), "cell", "left_semi")
            .drop("cell")
            .distinct()
        )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x n array with the indices of the pairs that share a cell and are within ``max_distance``.

    Rows are scanned in order of distance to the first pivot, so pairs pruned by that pivot are never generated.
    """
    pivot_dists = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    pivot_dists = pivot_dists[order]
    rows, pairs = np.arange(len(order)), []
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (cells[rows] == cells[rows + offset])
            & (pivot_dists[rows + offset, 0] - pivot_dists[rows, 0] <= max_distance)
        ]
        candidates = rows[
            np.abs(pivot_dists[rows] - pivot_dists[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
        if not len(rows):
            return order[np.hstack(pairs)]


def _extend_mask(mask: int, max_distance: int) -> np.ndarray:
    """Split the unset bits of ``mask`` into ``max_distance + 1`` disjoint bands and return it extended by each."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_bands = max_distance + 1
    masks = {
        mask % (1 << 64) | sum(unset_bits[band::num_bands]) for band in range(num_bands)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64)


def _link_cells(batches: Batches, max_distance: int) -> Batches:
    for cells, fingerprints in rebatch_by_key(batches):
        pairs = find_close_pairs(cells, fingerprints.view(np.uint64), max_distance)
        yield pa.record_batch(find_local_components(fingerprints[pairs]))
