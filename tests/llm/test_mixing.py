"""Test source mixing against hand-computed targets and check the resulting copy counts."""

from collections import Counter
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.shapes import get_query_plan
from tests.tables import collect_row_counts, collect_rows
from tillwork.llm.mixing import (
    mix_sources,
    compute_source_targets,
    with_copy_counts,
    with_cyclic_weights,
    word_count,
)
from tillwork.llm.queries import mixture_shares, compute_production_targets


def reference_source_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights, capped = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped.keys()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped.keys()
            if weights[name] * size_per_weight > 3 * sizes[name]
        }
        if not newly_capped:
            return {
                name: capped.get(name, weights[name] * size_per_weight)
                for name in sizes
            }
        capped |= newly_capped


def draw(doc_id: int, text: str) -> float:
    """Return the chained xxHash64 of seed 0, the document ID and the text, scaled to [0, 1)."""
    hash_value = 42
    for part in (bytes(4), doc_id.to_bytes(8, "little", signed=True), text.encode()):
        hash_value = xxh64_intdigest(part, hash_value)
    return (hash_value >> 11) / 2**53


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = documents(
        spark, enumerate([None, "", " a\tb\nc\x0bd\x0ce\rf ", "a\xa0b\x1cc\x85d e"])
    )
    assert collect_rows(docs.select(word_count())) == [(0,), (0,), (6,), (1,)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "a10", "a2", "～", "\U0001f372", None]
    sources = documents(spark, [(0, "", name) for name in reversed(names)]).select(
        "source"
    )
    assert dict(collect_rows(with_cyclic_weights(sources, [5, 2, 1]))) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5])
    )


@pytest.mark.parametrize(
    ("share", "expected"), [(1, [30, 450, 520, 0, 0]), (9, [30, 450, 2490, 0, 0])]
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share, expected):
    values_sql = (
        "('a', 10, 5), ('b', 150, 2), ('c', 830, 1), ('d', 0, 5), ('e', 10, NULL)"
    )
    targets = compute_source_targets(
        spark.sql(f"VALUES {values_sql} AS sources (source, source_size, weight)"),
        share,
    )
    assert [row.target for row in targets.orderBy("source").collect()] == pytest.approx(
        expected
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id % 3 = 0, 'a', NULL) AS source"
    )
    targets = compute_production_targets(docs)
    mixed_df = mix_sources(docs, targets)
    copy_counts = collect_row_counts(mixed_df, "doc_id", "source")
    assert {(source, count) for (_, source), count in copy_counts.items()} == {
        ("a", 2),
        ("a", 3),
        (None, 1),
    }
    source_counts = Counter(source for _, source in copy_counts.elements())
    assert source_counts == pytest.approx(
        {"a": 12_000 * 5 / 7, None: 12_000 * 2 / 7}, rel=0.03
    )
    assert copy_counts == collect_row_counts(
        mix_sources(docs.repartition(3), targets), "doc_id", "source"
    )
    assert copy_counts != collect_row_counts(
        mix_sources(docs, targets, seed=1), "doc_id", "source"
    )
    assert "hashpartitioning" not in get_query_plan(mixed_df)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    targets = compute_production_targets(odd_docs)
    mixed_counts = collect_row_counts(mix_sources(odd_docs, targets))
    assert mixed_counts.keys() <= {
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    }
    assert [
        mixed_counts[(*EDGE_CASE_ROWS[i], *CONFLICTING_COLUMNS)] for i in (0, 4, 5, 8)
    ] == [3, 3, 6, 3]
    assert (
        sum(row.copies for row in with_copy_counts(odd_docs, targets).collect())
        == mixed_counts.total()
    )
    assert mix_sources(no_docs, compute_production_targets(no_docs)).collect() == []


def test_sample_mixture_allocates_full_word_budget(spark, sample, sample_docs):
    shares = mixture_shares(spark, sample).toArrow().to_pandas().set_index("doc_id")
    shares["source"] = {row["doc_id"]: row["source"] for row in sample_docs}
    assert shares["size"].to_dict() == {
        row["doc_id"]: len(row["text"].encode().split()) for row in sample_docs
    }
    sources = shares.groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert (sources["size"] == sources.source_size).all() and (
        shares.taken <= 3 * shares["size"]
    ).all()
    assert sources.target.sum() == pytest.approx(shares["size"].sum())
    assert (sources.taken - sources.target).abs().sum() < 0.15 * sources.target.sum()

    assert sources.target.to_dict() == pytest.approx(
        reference_source_targets(sources["size"].to_dict())
    )
    rates = shares.target / shares.source_size
    draws = {row["doc_id"]: draw(row["doc_id"], row["text"]) for row in sample_docs}
    assert (shares.copies == rates // 1 + (shares.index.map(draws) < rates % 1)).all()
    std_devs = (shares["size"] ** 2 * (rates % 1) * (1 - rates % 1)).groupby(
        shares.source
    ).sum() ** 0.5
    assert ((sources.taken - sources.target).abs() <= 3.5 * std_devs + 1e-6).all()
