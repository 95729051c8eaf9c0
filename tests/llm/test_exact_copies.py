"""Test exact deduplication against direct text comparison."""

import re
from collections import Counter
from itertools import product
from unittest.mock import patch

import duckdb

from tests.compare import assert_same_table
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.shapes import largest_task_share, get_query_plan
from tests.tables import collect_row_counts, collect_rows
from tillwork.llm import exact_copies
from tillwork.llm.exact_copies import drop_exact_copies, mark_exact_duplicates
from tillwork.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_copy_groups


def test_groups_only_identical_texts_regardless_of_block_boundaries(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé\0", repeat=length)
    ] * 2
    marked_df = mark_exact_duplicates(documents(spark, enumerate(texts)), block_bytes=3)
    num_distinct = len(texts) // 2
    expected = [
        (doc_id, doc_id % num_distinct + num_distinct, 2, doc_id >= num_distinct)
        for doc_id in range(len(texts))
    ]
    assert (
        sorted(collect_rows(marked_df, "doc_id", "keep_id", "group_size", "kept"))
        == expected
    )


def test_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (5, LONG_TEXT[:-1] + "!", "web"),
        (6, LONG_TEXT, "web"),
        (0, EDGE_CASE_ROWS[3][1], "web"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows, CONFLICTING_COLUMNS)
    expected_rows = [
        *EDGE_CASE_ROWS[1:3],
        *EDGE_CASE_ROWS[4:6],
        *EDGE_CASE_ROWS[7:],
        extra_rows[0],
        extra_rows[2],
    ]
    assert collect_row_counts(drop_exact_copies(docs, 1 << 16)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )
    marked_counts = collect_row_counts(
        mark_exact_duplicates(docs, 1 << 17), "doc_id", "keep_id", "group_size", "kept"
    )
    assert marked_counts.total() == 13 and marked_counts[4, 4, 2, True] == 2
    assert {
        (1, 2, 2, False),
        (None, 0, 2, False),
        (None, None, 1, True),
        (4, 4, 1, True),
    } <= marked_counts.keys()


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_copies(no_docs).collect() == []


def test_large_duplicate_group_avoids_skew_and_python_udfs(scattered):
    docs = scattered.range(6000).selectExpr(
        "id AS doc_id", "string(if(id % 2 = 0, 0, id)) AS text"
    )
    with patch.object(
        exact_copies, "materialize", wraps=exact_copies.materialize
    ) as materialize_spy:
        marked_df = mark_exact_duplicates(docs)
    assert collect_row_counts(marked_df, "group_size") == {(1,): 3000, (3000,): 3000}
    for (level_df,), _ in materialize_spy.call_args_list:
        assert largest_task_share(level_df) < 0.2 and not re.search(
            "Python|Arrow|Pandas", get_query_plan(level_df)
        )


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert_same_table(
            exact_copy_groups(spark, sample),
            connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table(),
        )
