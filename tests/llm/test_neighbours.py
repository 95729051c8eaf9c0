"""Test approximate nearest neighbour search with a projection forest against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.tables import collect_rows
from tillwork.llm.forest import ProjectionForest
from tillwork.llm.neighbours import (
    VectorIndex,
    build_index,
    build_search_inputs,
    search_index,
)
from tillwork.llm.queries import nearest_embeddings
from tillwork.sources.folders import Folder


def create_vectors_df(spark, rows):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "leaves": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Validate result order and scores, then return mean recall@20. IDs are indices into ``vectors``."""
    recalls, results = [], sorted(results)
    assert len(results) == 20 * len(vectors[::20])
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        query_ids, ranks, neighbour_ids, actual_scores = zip(
            *results[query_id : query_id + 20]
        )
        assert set(query_ids) == {query_id}
        assert ranks == tuple(range(1, 21)) and actual_scores == pytest.approx(
            scores[list(neighbour_ids)], rel=1e-12
        )
        assert list(neighbour_ids) == sorted(
            set(neighbour_ids) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        recalls.append(len(set(neighbour_ids) & set(ground_truth)) / 20)
    return float(np.mean(recalls))


def test_recall_on_sample(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = collect_rows(nearest_embeddings(spark, data_root / "sf0.1"))
    assert recall(results, np.array(table["embedding"].to_pylist())) > 0.92


def test_recall_across_many_cells_with_varying_norms_and_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors[::3] = 5 * vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors))
    build_index(vectors_df, trees=8, leaf_rows=32, sample_rows=500).save(
        Folder(spark, tmp_path)
    )
    index = VectorIndex.load(Folder(spark, tmp_path))
    assert (
        recall(
            collect_rows(
                search_index(index, vectors_df.filter("vec_id % 20 = 0"), cell_rows=40)
            ),
            vectors,
        )
        > 0.92
    )
    assert sorted(
        collect_rows(index.vectors, "vec_id") + collect_rows(index.copies, "vec_id")
    ) == list(zip(range(3000)))


def test_search_scales_linearly_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    shuffle_row_counts = []
    for num_clusters in (100, 400):
        vectors = np.repeat(
            rng.normal(size=(num_clusters, 32)), 60, axis=0
        ) + rng.normal(0, 0.1, (60 * num_clusters, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = create_vectors_df(spark, enumerate(vectors))
        index, queries_df = build_index(vectors_df, leaf_rows=64), vectors_df.filter(
            "vec_id % 20 = 0"
        )
        shuffle_row_counts.append(
            [
                input_df.count()
                for input_df in build_search_inputs(
                    index, queries_df, 21, cell_rows=200
                )
            ]
        )
        assert index.forests[32].leaf_budget * 64 < 600
    assert (np.divide(shuffle_row_counts[1], shuffle_row_counts[0]) < 5.5).all()
    assert (
        recall(collect_rows(search_index(index, queries_df, cell_rows=200)), vectors)
        > 0.92
    )


def test_forest_yields_leaves_of_all_trees_in_margin_cost_order():
    rng = np.random.default_rng(0)
    forest = ProjectionForest.grow(rng.normal(size=(400, 8)), trees=3, depth=4)
    queries = rng.normal(size=(5, 8))

    def compute_margin_cost(query: np.ndarray, leaf: int) -> float:
        tree = leaf // 16
        node = leaf % 16 + 16
        total = 0.0
        while node > 1:
            direction = forest.directions[tree, node // 2, :-1]
            threshold = forest.thresholds[tree, node // 2]
            margin = direction @ query / np.linalg.norm(query) - threshold
            node, total = node // 2, total + margin**2 * ((margin > 0) != node % 2)
        return total

    for query, leaves in zip(queries, np.column_stack(list(forest.leaves(queries)))):
        assert sorted(leaves) == list(range(48))
        assert (
            np.diff([compute_margin_cost(query, leaf) for leaf in leaves]) > -1e-6
        ).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (1, [9, 9]),
        (2, [2, 0]),
        (3, [2, 5]),
        (4, [-1, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, []), (8, [0, -0.0]), (9, [1, None])]
    invalid_rows += [(10, [np.nan, 1]), (11, [-np.inf, 1])]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    results = sorted(collect_rows(search_index(build_index(vectors_df), vectors_df)))
    assert (
        results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
        and len(results) == 12
    )
    assert (
        sorted(
            collect_rows(
                search_index(build_index(vectors_df, sample_rows=1), vectors_df)
            )
        )
        == results
    )
    assert (
        search_index(build_index(create_vectors_df(spark, [])), vectors_df).collect()
        == []
    )
