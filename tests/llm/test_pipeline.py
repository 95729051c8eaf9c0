"""Test the output of each pipeline stage on sample, edge-case and empty tables."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_simhash import (
    build_adjacency_matrix,
    fingerprint,
    reference_component_ids,
)
from tests.tables import collect_row_counts
from tillwork.sources.scratch import materialize


def test_each_stage_consumes_previous_stage_output(
    spark, sample, sample_docs, tmp_path
):
    # Synthetic near-duplicates that differ from their originals only in whitespace.
    near_duplicates = [
        row | {"doc_id": -row["doc_id"] - 1, "text": row["text"] + "\n"}
        for row in sample_docs[:20]
    ]
    pq.write_table(
        pa.Table.from_pylist(sample_docs + near_duplicates),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(sample / "labels.parquet"), tmp_path / "labels.parquet"
    )
    stage_outputs = []

    def materialize_and_capture(docs):
        materialized_df = materialize(docs)
        stage_outputs.append(
            materialized_df.toArrow().to_pandas().sort_values("doc_id")
        )
        return materialized_df

    with patch.object(corpus_pipeline, "materialize", materialize_and_capture):
        corpus_pipeline.run(spark, str(tmp_path))
    quality_filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs
    assert all(
        list(output) == pq.read_schema(sample / "documents.parquet").names
        for output in stage_outputs[:-1]
    )
    labels = pq.read_table(sample / "labels.parquet").to_pandas()
    assert (
        labels.doc_id.isin(quality_filtered.doc_id) == (labels.quality == 1)
    ).mean() > 0.98
    assert list(exact_deduped.doc_id) == sorted(
        quality_filtered.groupby("text").doc_id.max()
    )
    roots = reference_component_ids(
        build_adjacency_matrix(
            np.array(list(map(fingerprint, exact_deduped.text)), np.uint64), 2
        )
    )
    assert (
        list(near_deduped.doc_id)
        == list(exact_deduped.doc_id.iloc[sorted(set(roots))])
        != list(exact_deduped.doc_id)
    )
    assert set(mixed.doc_id) < set(near_deduped.doc_id) and set(
        Counter(mixed.doc_id).values()
    ) <= {1, 2, 3}
    assert list(encoded.doc_id) == list(mixed.doc_id) and list(
        encoded.n_tokens
    ) == list(map(len, encoded.token_ids))


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, request, table
):
    docs = request.getfixturevalue(table)
    data_dir = str(data_root / "sf0.001")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = stage(spark, docs, data_dir)
        assert (
            result.dtypes == docs.dtypes
            and collect_row_counts(result).keys() <= collect_row_counts(docs).keys()
        ), name
    assert collect_row_counts(
        encode(spark, docs, data_dir).where("n_tokens >= 0"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")
