"""Approximate nearest-neighbour search by inner product, using one forest over the whole table.

Every vector is assigned to a leaf of each tree. A query traverses all trees with one priority queue and is shuffled
only to the cells whose leaves it visits, where their vectors are scored exactly. The cost therefore adapts to the
data: a few leaves for clustered vectors, and much of the table for uniformly distributed, high-dimensional ones.

Inputs have the columns ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id or
vector is null, or if the vector is all zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Only vectors of the same dimensionality are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.batches import to_list_array
from tillwork.llm.forest import ProjectionForest
from tillwork.llm.rows import hash_to_uniform
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.operators.tasks import Batches, map_batches, pickle_by_value
from tillwork.sources.folders import Folder
from tillwork.sources.scratch import materialize

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CELL_KEY = ["dimensions", "cell"]
_NUM_PROBE_QUERIES = 256
_SAMPLES_PER_LEAF = 8
_QUEUES_PER_BATCH = 1024
_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class VectorIndex:
    """One forest per dimensionality, the distinct ``vectors`` with their ``leaves``, and duplicates in ``copies``.

    Each distinct vector is keyed by its smallest id, and ``copies`` maps that ``first_id`` to its duplicates' ids.
    """

    forests: Mapping[int, ProjectionForest]
    vectors: DataFrame
    copies: DataFrame

    def save(self, folder: Folder) -> None:
        serialized = [
            (dimensions, forest.to_bytes())
            for dimensions, forest in self.forests.items()
        ]
        forests = folder.spark.createDataFrame(
            serialized, "dimensions int, forest binary"
        )
        folder.write_tables(
            {"forests": forests, "vectors": self.vectors, "copies": self.copies}
        )

    @classmethod
    def load(cls, folder: Folder) -> VectorIndex:
        paths = (folder.table(name).path for name in ("forests", "vectors", "copies"))
        forests, *tables = map(folder.spark.read.parquet, paths)
        return cls(
            {
                dimensions: ProjectionForest.from_bytes(data)
                for dimensions, data in forests.collect()
            },
            *tables,
        )


def build_index(
    vectors: DataFrame,
    neighbours: int = 20,
    recall: float = 0.96,
    trees: int = 4,
    leaf_rows: int = 256,
    sample_rows: int = 65_536,
) -> VectorIndex:
    """Index every valid vector in ``trees`` trees, fitted on a sample of at most ``sample_rows`` vectors.

    A leaf holds about ``leaf_rows`` vectors, or more at the limit of one leaf per eight sampled vectors. Lower
    ``sample_rows`` for very high-dimensional vectors. The leaf budget is calibrated so that 256 probe queries reach
    the target ``recall`` on their top ``neighbours``, measured against a brute-force search of the whole table.
    """
    valid = materialize(filter_valid_vectors(vectors))
    grouped = valid.groupBy("dimensions", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("rows")
    )
    distinct = materialize(grouped)
    canonical_ids = distinct.filter("rows > 1").selectExpr(
        "embedding", "vec_id AS first_id"
    )
    duplicates = (
        isolated_lookup(valid, canonical_ids, "embedding")
        .filter("vec_id != first_id")
        .select("first_id", "vec_id")
    )

    num_vectors = distinct.count()
    forests = {}
    probes = {}
    sampled = distinct.filter(
        hash_to_uniform("vec_id") * num_vectors < sample_rows
    ).orderBy(hash_to_uniform("vec_id"), "vec_id")
    sample = sampled.limit(sample_rows).toArrow()
    for dimensions, ids, embeddings in _iter_matrices_by_dimensions(sample):
        target_leaves = ceil(len(ids) * num_vectors / len(sample) / leaf_rows)
        max_leaves = max(len(ids) // _SAMPLES_PER_LEAF, 1)
        forests[dimensions] = ProjectionForest.grow(
            embeddings,
            trees,
            min((target_leaves - 1).bit_length(), max_leaves.bit_length() - 1),
        )
        probes[dimensions] = ids[:_NUM_PROBE_QUERIES], embeddings[:_NUM_PROBE_QUERIES]

    vector_rows = distinct.select("vec_id", "dimensions", "embedding")
    indexed = materialize(
        map_batches(
            vector_rows,
            partial(_assign_leaves, forests),
            f"{vector_rows.schema.toDDL()}, leaves array<int>",
        )
    )
    # Only one count per leaf is collected to the driver, and the sample size bounds the number of leaves.
    for dimensions, leaf, size in (
        indexed.select("dimensions", F.explode("leaves"))
        .groupBy(1, 2)
        .count()
        .collect()
    ):
        if dimensions not in forests:
            forests[dimensions] = ProjectionForest.grow(
                np.empty((0, dimensions)), trees, depth=0
            )
        forests[dimensions].leaf_sizes.flat[leaf] = size
    _calibrate(forests, probes, indexed, neighbours, recall)
    return VectorIndex(forests, indexed, materialize(duplicates))


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 20,
    skip_own_id: bool = True,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Return each query's nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query gets
    fewer than ``neighbours`` rows only if the index has fewer. A task holds about ``cell_rows`` vectors (at
    most twice that) and a similar number of queries.
    """
    count = neighbours + skip_own_id
    cell_vectors, cell_queries = build_search_inputs(index, queries, count, cell_rows)
    cogrouped = cell_vectors.groupBy(*_CELL_KEY, "part", "block").cogroup(
        cell_queries.groupBy(*_CELL_KEY, "part", "block")
    )
    scored = cogrouped.applyInArrow(
        pickle_by_value(lambda left, right: _score_cell(left, right, count)),
        _CANDIDATE_SCHEMA,
    )
    top_k = (
        scored.withColumn("rank", _rank_by_score(F.dense_rank()))
        .filter(F.col("rank") <= count)
        .distinct()
    )

    # Among duplicate vectors, only those with the smallest ids can appear in the results.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("first_id").orderBy("vec_id")
    )
    duplicates = index.copies.withColumn("place", duplicate_rank).filter(
        F.col("place") < count
    )
    duplicates = duplicates.groupBy(F.col("first_id").alias("vec_id")).agg(
        F.collect_list("vec_id").alias("copies")
    )
    ids = F.explode(F.expr("array_prepend(coalesce(copies, array()), vec_id)"))
    candidates = lookup(top_k, duplicates, "vec_id", "left").withColumn("vec_id", ids)
    if skip_own_id:
        candidates = candidates.filter("query_id != vec_id")
    ranked = candidates.select(
        "query_id", _rank_by_score(F.row_number()).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= neighbours)


def build_search_inputs(
    index: VectorIndex, queries: DataFrame, count: int, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of the search cogroup: the vectors of the visited cells, and one row per query and cell.

    Skewed cells are salted: those with too many vectors are split into parts, and those with too many queries
    into blocks.
    """
    valid_queries = filter_valid_vectors(queries).select(
        "vec_id", "dimensions", "embedding"
    )
    plan_visits = partial(_plan_visits, index.forests, count, cell_rows)
    cell_queries = materialize(
        map_batches(
            valid_queries,
            plan_visits,
            f"{valid_queries.schema.toDDL()}, cell int, leaves array<int>",
        )
    )
    block_counts = cell_queries.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / cell_rows).alias("blocks")
    )
    layout = materialize(
        valid_queries.sparkSession.createDataFrame(
            _build_cell_layout(index.forests, cell_rows)
        ).join(block_counts, _CELL_KEY)
    )

    def assign_salt(num_salts_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_salts_col)

    def explode_salts(num_salts_col: str) -> Column:
        return F.explode(F.expr(f"sequence(0L, {num_salts_col} - 1)"))

    cell_vectors = index.vectors.select(
        *valid_queries.columns, F.explode("leaves").alias("leaf")
    )
    # The layout is safe to broadcast: it has one row per leaf, and the sample size bounds the number of leaves.
    cell_vectors = lookup(cell_vectors, F.broadcast(layout), ["dimensions", "leaf"])
    cell_queries = lookup(
        cell_queries, F.broadcast(layout.filter("leaf = cell").drop("leaf")), _CELL_KEY
    )
    return (
        cell_vectors.withColumns(
            {"part": assign_salt("parts"), "block": explode_salts("blocks")}
        ).drop("parts", "blocks"),
        cell_queries.withColumns(
            {"part": explode_salts("parts"), "block": assign_salt("blocks")}
        ).drop("parts", "blocks"),
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning ``vec_id``, ``embedding`` and ``dimensions``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _rank_by_score(rank_expr: Column) -> Column:
    return rank_expr.over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )


def _group_by_dimensions(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for dimensions in rows["dimensions"].unique().to_pylist():
        yield dimensions, rows.filter(pc.equal(rows["dimensions"], dimensions))


def _iter_matrices_by_dimensions(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for dimensions, group in _group_by_dimensions(rows):
        yield dimensions, group["vec_id"].to_numpy(), _to_embedding_matrix(group)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _assign_leaves(
    forests: Mapping[int, ProjectionForest], batches: Batches
) -> Batches:
    """Add a ``leaves`` column. Vectors whose dimensionality is absent from the sample share a single leaf."""
    for batch in batches:
        for dimensions, rows in _group_by_dimensions(batch):
            forest = forests.get(dimensions)
            leaves = (
                forest.route(_to_embedding_matrix(rows))
                if forest
                else np.zeros((len(rows), 1), np.int32)
            )
            yield rows.append_column(
                "leaves",
                to_list_array(
                    leaves.ravel(), np.arange(len(rows) + 1) * leaves.shape[1]
                ),
            )


def _calibrate(
    forests: dict[int, ProjectionForest],
    probes: dict,
    vectors: DataFrame,
    count: int,
    recall: float,
) -> None:
    def find_exact_neighbours(batches: Batches) -> Batches:
        for batch in batches:
            for dimensions, ids, embeddings in _iter_matrices_by_dimensions(batch):
                if dimensions in probes:
                    probe_ids = probes[dimensions][0]
                    scores = probes[dimensions][1] @ embeddings.T
                    top_k = np.argpartition(-scores, min(count, len(ids) - 1), axis=1)[
                        :, : count + 1
                    ]
                    columns = [
                        probe_ids.repeat(top_k.shape[1]),
                        ids[top_k],
                        np.take_along_axis(scores, top_k, axis=1),
                    ]
                    yield pa.record_batch(
                        list(map(np.ravel, columns)), ["query_id", "vec_id", "score"]
                    )

    candidates = map_batches(vectors, find_exact_neighbours, _CANDIDATE_SCHEMA).filter(
        "query_id != vec_id"
    )
    ground_truth = candidates.withColumn("rank", _rank_by_score(F.row_number())).filter(
        F.col("rank") <= count
    )
    for dimensions, rows in _group_by_dimensions(
        vectors.join(F.broadcast(materialize(ground_truth)), "vec_id").toArrow()
    ):
        probe_ids, probe_embeddings = probes[dimensions]
        probe_indices = pc.index_in(rows["query_id"], pa.array(probe_ids)).to_numpy()
        forests[dimensions].calibrate(
            probe_embeddings, probe_indices, _to_embedding_matrix(rows), recall
        )


def _build_cell_layout(
    forests: Mapping[int, ProjectionForest], cell_rows: int
) -> pa.Table:
    """Map every leaf to its ``cell`` and the number of ``parts`` that cell is split into."""
    schema = pa.schema(
        {
            "dimensions": pa.int32(),
            "leaf": pa.int32(),
            "cell": pa.int32(),
            "parts": pa.int64(),
        }
    )
    tables = [schema.empty_table()]
    for dimensions, forest in forests.items():
        cells = forest.cells(cell_rows)
        num_parts = (
            np.bincount(cells, forest.leaf_sizes.ravel()).astype(np.int64)[cells]
            // (2 * cell_rows)
            + 1
        )
        tables.append(
            pa.table(
                [
                    np.full(len(cells), dimensions),
                    np.arange(len(cells)),
                    cells,
                    num_parts,
                ],
                schema=schema,
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def _plan_visits(
    forests: Mapping[int, ProjectionForest],
    count: int,
    cell_rows: int,
    batches: Batches,
) -> Batches:
    """Emit one row per query and visited ``cell``, with the ``leaves`` to search in that cell."""
    for batch in batches:
        for start in range(0, len(batch), _QUEUES_PER_BATCH):
            for dimensions, rows in _group_by_dimensions(
                batch.slice(start, _QUEUES_PER_BATCH)
            ):
                if forest := forests.get(dimensions):
                    query_idx, leaves = forest.open_leaves(
                        _to_embedding_matrix(rows), count
                    )
                    cells = forest.cells(cell_rows)[leaves]
                    group_starts = np.flatnonzero(
                        np.diff(query_idx, prepend=-1) | np.diff(cells, prepend=-1)
                    )
                    cell_queries = rows.take(query_idx[group_starts]).append_column(
                        "cell", pa.array(cells[group_starts])
                    )
                    yield cell_queries.append_column(
                        "leaves",
                        to_list_array(leaves, np.append(group_starts, len(leaves))),
                    )


def _score_cell(cell_vectors: pa.Table, cell_queries: pa.Table, count: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(cell_vectors):
        cell_vectors = cell_vectors.sort_by("leaf")
        ids = cell_vectors["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(cell_vectors)
        batch_size = _SCORES_PER_BATCH // len(cell_vectors) + 1
        for batch in (
            cell_queries.combine_chunks().to_batches(batch_size)
            if len(cell_queries)
            else []
        ):
            queries = _to_embedding_matrix(batch)
            query_idx, vector_idx = _select_top_candidates(
                vectors,
                cell_vectors["leaf"].to_numpy(),
                queries,
                batch["leaves"],
                count,
            )
            # Unlike a matrix product, a row-wise sum rounds a pair identically in any batch, so scores match across trees.
            chunks = np.array_split(
                np.arange(len(query_idx)),
                len(query_idx) * vectors.shape[1] // _SCORES_PER_BATCH + 1,
            )
            scores = np.concatenate(
                [
                    (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(axis=1)
                    for chunk in chunks
                ]
            )
            order = np.lexsort((ids[vector_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order))
                - np.searchsorted(query_idx[order], query_idx[order])
                < count
            ]
            results.append(
                (
                    batch["vec_id"].to_numpy()[query_idx[top_k]],
                    ids[vector_idx[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_candidates(
    vectors: np.ndarray,
    vector_leaves: np.ndarray,
    queries: np.ndarray,
    query_leaves: pa.ListArray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector) indices for each query's top ``count`` vectors, including ties.

    Each leaf is scored once, against all the queries that visit it.
    """
    leaves = query_leaves.flatten().to_numpy()
    parent_idx = query_leaves.value_parent_indices().to_numpy()
    top_scores = np.full((len(queries), count), -np.inf)
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for leaf in np.intersect1d(leaves, vector_leaves):
        rows, (start, end) = parent_idx[leaves == leaf], np.searchsorted(
            vector_leaves, [leaf, leaf + 1]
        )
        scores = queries[rows] @ vectors[start:end].T
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], scores]), -count, axis=1
        )[:, -count:]
        row, column = np.nonzero(scores >= top_scores[rows, :1])
        candidates.append((rows[row], start + column, scores[row, column]))
    query_idx, vector_idx, scores = map(np.concatenate, zip(*candidates))
    is_top_k = scores >= top_scores[query_idx, 0]
    return query_idx[is_top_k], vector_idx[is_top_k]
