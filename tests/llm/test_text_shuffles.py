"""Test how many shuffles include the text column, since it accounts for nearly all of a corpus's bytes."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.shapes import get_query_plan
from tests.tables import collect_row_counts
from tillwork.llm import rows
from tillwork.llm.exact_copies import drop_exact_copies
from tillwork.llm.queries import read_table
from tillwork.llm.simhash import drop_near_copies
from tillwork.sources.scratch import materialize


@pytest.fixture
def unbroadcast(spark, monkeypatch) -> SparkSession:
    """A session with broadcast joins disabled, to simulate joining two large tables."""
    monkeypatch.setattr(rows, "_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def text_shuffles(capsys):
    def count_text_shuffles(df: DataFrame) -> int:
        df.explain("formatted")
        return len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out))

    return count_text_shuffles


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_deduplication_shuffles_text_once_without_broadcast(
    unbroadcast, text_shuffles, drop_copies
):
    docs = materialize(
        unbroadcast.range(30).selectExpr(
            "id % 20 AS doc_id", "concat('text ', id % 5) AS text"
        )
    )
    deduped_df = drop_copies(docs)
    assert text_shuffles(deduped_df) == 1
    assert sorted(row.text for row in deduped_df.collect()) == [
        f"text {i}" for i in range(5)
    ]


@pytest.mark.parametrize("drop_copies", [drop_exact_copies, drop_near_copies])
def test_dropping_few_duplicates_does_not_shuffle_text(
    spark, text_shuffles, drop_copies
):
    deduped_df = drop_copies(
        materialize(
            spark.range(30).selectExpr("id AS doc_id", "concat('text ', id % 25) text")
        )
    )
    assert text_shuffles(deduped_df) == 0
    assert collect_row_counts(deduped_df, "text") == {
        (f"text {i}",): 1 for i in range(25)
    }


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_keeps_same_row_per_duplicate_key_with_and_without_broadcast(
    request, text_shuffles, session
):
    duplicate_key_row = (*EDGE_CASE_ROWS[5][:2], "another source")
    docs = materialize(
        documents(
            request.getfixturevalue(session),
            [*EDGE_CASE_ROWS, duplicate_key_row],
            (*CONFLICTING_COLUMNS, "kept", "rows"),
        )
    )
    key_counts_df = docs.groupBy(rows.row_key().alias("key")).agg(
        F.count("*").alias("rows")
    )
    deduped_df = rows.filter_and_deduplicate(
        docs, key_counts_df.withColumn("kept", F.expr("NOT key.doc_id <=> 2"))
    )
    assert text_shuffles(deduped_df) == 1 and (
        "Broadcast" in get_query_plan(deduped_df)
    ) == (session == "spark")
    expected_rows = [
        EDGE_CASE_ROWS[0],
        *EDGE_CASE_ROWS[2:5],
        duplicate_key_row,
        *EDGE_CASE_ROWS[7:],
    ]
    assert deduped_df.columns == docs.columns and collect_row_counts(deduped_df) == {
        (*row, *CONFLICTING_COLUMNS, "kept", "rows"): 1 for row in expected_rows
    }


def test_training_sample_does_not_shuffle_unsampled_text(
    unbroadcast, text_shuffles, sample, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        rows, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    examples = read_table(unbroadcast, sample, "documents").join(
        read_table(unbroadcast, sample, "labels"), "doc_id"
    )
    assert rows.sample_training_data(examples, "quality", max_rows=20).count() == 20
    assert not any(map(text_shuffles, materialized_dfs[:-1]))
    materialized_dfs[-1].explain()
    assert re.search(
        r"Filter .*INSET.*\n.*FileScan parquet \[doc_id#\w+,text#",
        capsys.readouterr().out,
    )
