"""Test SimHash fingerprints and connected components against brute-force reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.tables import collect_row_counts, collect_rows
from tillwork.llm.contraction import merge_groups
from tillwork.llm.hamming import (
    find_close_pairs,
    partition_into_cells,
    hamming_components,
)
from tillwork.llm.queries import near_copy_components
from tillwork.llm.simhash import drop_near_copies, find_near_duplicate_groups, simhash


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_component_ids(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ).tolist() != labels.tolist():
        labels = new_labels
    return labels.tolist()


@pytest.fixture(scope="module")
def crowd() -> np.ndarray:
    """Distinct fingerprints from a dense Hamming ball, a random walk with small steps and a uniform sample."""
    rng = np.random.default_rng(1)
    bits = np.uint64(1) << rng.integers(64, size=(600, 3)).astype(np.uint64)
    hamming_ball = ~np.bitwise_xor.reduce(bits[:400], axis=1)
    random_walk = np.bitwise_xor.accumulate(bits[400:, 0] ^ bits[400:, 1])
    return np.unique(
        np.concatenate(
            [
                hamming_ball,
                random_walk,
                rng.integers(1 << 64, size=200, dtype=np.uint64),
            ]
        )
    )


def test_simhash_matches_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE\x0btwo",
        "a b c",
        "a b c a b c a",
        "É\xa0x\x1cy z w",
        EDGE_CASE_ROWS[-1][1] * 2,
    ]
    actual = collect_rows(documents(spark, enumerate(texts)).select(simhash("text")))
    assert [value % (1 << 64) for (value,) in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_pivot_filtering_finds_all_close_pairs(crowd, max_distance):
    pairs = find_close_pairs(np.zeros(len(crowd)), crowd, max_distance)
    assert (
        sorted(map(sorted, pairs.T.tolist()))
        == np.argwhere(np.triu(build_adjacency_matrix(crowd, max_distance), 1)).tolist()
    )


def test_splitting_oversized_cells_preserves_close_pairs(spark, crowd):
    signed_fingerprints = crowd.view(np.int64)
    cells_df = partition_into_cells(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        2,
        cell_rows=64,
    )
    cell_members = (
        cells_df.toArrow()
        .group_by("cell")
        .aggregate([("fingerprint", "list")])["fingerprint_list"]
        .to_pylist()
    )
    candidate_pairs = {
        pair for cell in cell_members for pair in combinations(sorted(cell), 2)
    }
    close_pairs = {
        tuple(sorted(signed_fingerprints[pair].tolist()))
        for pair in np.argwhere(np.triu(build_adjacency_matrix(crowd, 2), 1))
    }
    assert max(map(len, cell_members)) <= 64 and close_pairs <= candidate_pairs


def test_components_are_merged_across_batches_and_tasks(scattered, crowd):
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    scattered.conf.set("spark.sql.shuffle.partitions", "3")
    signed_fingerprints = crowd.view(np.int64).tolist()
    roots = collect_rows(
        hamming_components(
            scattered.createDataFrame(pa.table({"value": signed_fingerprints})), 2
        )
    )
    labels = list(map(dict(roots).get, signed_fingerprints, signed_fingerprints))
    assert len(roots) == len(dict(roots)) and list(
        map(labels.index, labels)
    ) == reference_component_ids(build_adjacency_matrix(crowd, 2))


def test_two_long_paths_contract_over_several_levels(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "2")
    memberships_df = (
        scattered.range(300)
        .filter("id != 149")
        .selectExpr("explode(array(id, id + 1)) AS node", "id AS group")
    )
    groups = [
        group
        for _, group in sorted(
            collect_rows(merge_groups(memberships_df, task_links=60))
        )
    ]
    assert list(map(groups.index, groups)) == [0] * 150 + [150] * 151


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    retained_rows = [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:6], *EDGE_CASE_ROWS[7:]]
    assert collect_row_counts(drop_near_copies(odd_docs)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )
    expected = Counter(
        (doc_id, 1 if doc_id in (2, 3) else doc_id) for doc_id, _, _ in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            find_near_duplicate_groups(odd_docs), "doc_id", "component_id"
        )
        == expected
    )
    assert drop_near_copies(no_docs).collect() == []


def test_sample_matches_brute_force(spark, sample, sample_docs):
    doc_ids, fingerprints = zip(
        *sorted((row["doc_id"], fingerprint(row["text"])) for row in sample_docs)
    )
    roots = reference_component_ids(
        build_adjacency_matrix(np.array(fingerprints, np.uint64), 2)
    )
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root])
        for doc_id, value, root in zip(doc_ids, fingerprints, roots)
    ]
    assert sorted(collect_rows(near_copy_components(spark, sample))) == expected
