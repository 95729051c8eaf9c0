"""Test the filter audit against a brute-force run of every filter order on every document."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.tables import collect_row_counts
from tillwork.llm.filter_audit import (
    audit_filters,
    heuristic_filters,
    compute_text_metrics,
)
from tillwork.llm.queries import filter_interactions


def distinct_words(count: int) -> list[str]:
    return [f"w{i}" for i in range(count)]


# Synthetic texts on either side of each filter threshold.
ROWS = [
    *EDGE_CASE_ROWS,
    (10, " ".join(distinct_words(49)), "edge"),
    (11, "\x0b".join(distinct_words(50)), "edge"),
    (12, " ".join(distinct_words(65) + ["w0"] * 35), "edge"),
    (13, " ".join(distinct_words(64) + ["w0"] * 36), "edge"),
    (14, "A" + "\U0001f372" * 19, "edge"),
    (15, "A" + "É" * 18, ""),
    (16, "a b | c", ""),
    (17, "a b | c", "web"),
    (18, generate_text(1, 4), "web"),
    (19, generate_text(3, 4), "edge"),
]


def failed_filters(doc_id: int | None, text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            (row[1] or "") == text and None not in (row[0], doc_id) and row[0] < doc_id
            for row in ROWS
        ),
    }
    return {filter_id for filter_id in fails if fails[filter_id]}


def chain_by_chain(part: str) -> Counter:
    docs = [
        (row[0], failed_filters(row[0], row[1] or ""))
        for row in ROWS
        if (row[2] or "") == part
    ]
    steps, shapley = [], Counter()
    for order in map("".join, permutations("ABCDE")):
        remaining = docs
        for step, filter_id in enumerate(order, 1):
            removed, remaining = [doc for doc in remaining if filter_id in doc[1]], [
                doc for doc in remaining if filter_id not in doc[1]
            ]
            redundant = sum(filter_id in failed for _, failed in docs) - len(removed)
            unique = sum(failed == {filter_id} for _, failed in docs)
            even_ids_removed = sum(
                doc_id is not None and doc_id % 2 == 0 for doc_id, _ in removed
            )
            steps.append(
                (
                    part,
                    order,
                    step,
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    even_ids_removed,
                )
            )
            shapley[filter_id] += len(removed)
    return Counter((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def test_sample_matches_reference_sql(spark, sample):
    assert_same_table(
        filter_interactions(spark, sample),
        run_reference_sql("filter_interactions", sample),
    )


def test_edge_case_rows_match_brute_force(spark):
    docs = documents(
        spark,
        ROWS,
        (
            *CONFLICTING_COLUMNS,
            "words",
            "is_later_copy",
            "part",
            "mask",
            "documents",
            "step",
            "cells",
        ),
    )
    metrics_df = compute_text_metrics(docs)
    audit_df = audit_filters(
        metrics_df, heuristic_filters(), {"even lost": F.col("doc_id") % 2 == 0}
    )
    assert collect_row_counts(audit_df) == sum(
        map(chain_by_chain, {row[2] or "" for row in ROWS}), Counter()
    )
    assert audit_df.columns[-2:] == ["even lost", "shapley"]
    assert collect_row_counts(metrics_df, "key", "`odd.name`") == {
        ("key", "odd.name"): len(ROWS)
    }


def test_empty_input_returns_no_rows(no_docs):
    assert (
        audit_filters(compute_text_metrics(no_docs), heuristic_filters()).collect()
        == []
    )


def test_many_groups_do_not_hit_cte_recursion_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "100")
    filters = {"x": F.col("id") % 2 == 0, "y": F.lit(None).cast("boolean")}
    audit_df = audit_filters(session.range(300), filters, part="id")
    assert collect_row_counts(
        audit_df.filter("filter_order = 'yx'"), "step", "kept", "shapley"
    ) == {
        (1, 1, 0): 300,
        (2, 1, 0): 150,
        (2, 0, 2): 150,
    }


@pytest.mark.parametrize("letters", [[], ["AB"], ["'"], "ABCDEFGHI"])
def test_rejects_invalid_filter_count_or_names(no_docs, letters):
    with pytest.raises(ValueError, match="each under one letter"):
        audit_filters(no_docs, dict.fromkeys(letters, F.lit(True)))
