"""Test the source divergence audit against plain Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, run_reference_sql
from tests.shapes import get_query_plan
from tests.tables import collect_row_counts
from tillwork.llm import divergence
from tillwork.llm.divergence import audit_sources
from tillwork.llm.queries import source_divergences
from tillwork.sources.scratch import materialize

COLUMNS = "lang string, source string, text string"


def reference_source_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> Counter:
    term_counts = defaultdict(dict)
    doc_freqs = defaultdict(Counter)
    result = Counter()
    for lang, source, text in ((value or "" for value in row) for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang].setdefault(source, Counter()).update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, sources in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        source_freqs = {
            source: smoothed_frequencies(counts, vocabulary)
            for source, counts in sources.items()
        }
        overall_freqs = smoothed_frequencies(
            sum(sources.values(), Counter()), vocabulary
        )
        for source, freqs in source_freqs.items():
            other_sources = source_freqs.keys() - {source}
            pairs = [
                (
                    -sum(
                        chi_square_term(freqs[term], source_freqs[other][term])
                        for term in vocabulary
                    ),
                    other,
                )
                for other in other_sources
            ]
            overrepresented = [
                term
                for term in vocabulary
                if sources[source][term] and freqs[term] > overall_freqs[term]
            ]
            terms = sorted(
                (-chi_square_term(freqs[term], overall_freqs[term]), term)
                for term in overrepresented
            )[:top_terms]
            for part, items in (("pair", sorted(pairs)), ("term", terms)):
                result.update(
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                )
    return result


def smoothed_frequencies(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def chi_square_term(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Synthetic rows with nulls, ties, source skew, a source without terms and a language with an empty vocabulary."""
    rng = Random(3)
    words = [
        a + b
        for a in ("É", "é", "Ka", "ka", "字", "\U0001f372", "～", "z_", "q9", " ")
        for b in "abcdefgH"
    ]
    sources = ["hot"] * 6 + ["a", "b", "c", "d", "Ü", "", None]
    random_rows = [
        (
            rng.choice(["en", "en", "", None]),
            rng.choice(sources),
            " ".join(rng.choices(words, k=i % 30)),
        )
        for i in range(300)
    ]
    tied_rows = [
        ("tie", "one", " ".join(words)),
        ("tie", "two", "other"),
        ("tie", "three", "other"),
    ] * 3
    rare_rows = [
        ("rare", "a", "once"),
        ("rare", "b", None),
        ("alone", "a", "word word"),
    ]
    return [
        *random_rows,
        *tied_rows,
        *rare_rows,
        ("en", "mute", "123 ..."),
        ("en", "long", LONG_TEXT),
        ("en", "a", LONG_TEXT),
    ] * 2


def test_sample_matches_reference_sql(spark, sample):
    assert_same_table(
        source_divergences(spark, sample),
        run_reference_sql("source_divergences", sample),
    )


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"digest_bits": 7},
        {"tile_sources": 2, "cell_shares": 300},
        {"digest_bits": 7, "sieve_rows": 1},
    ],
    ids=["plain", "collisions", "tiles", "full sieve"],
)
def test_edge_case_rows_match_reference(spark, rows, shape):
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "group",
        "language",
        "term",
        "digest",
        "part",
        "item",
        "value",
        "rank",
    )
    docs = spark.createDataFrame(rows, COLUMNS).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    assert collect_row_counts(
        audit_sources(docs, min_documents=3, top_terms=4, **shape)
    ) == reference_source_audit(rows, 3, 4)


def test_empty_input_returns_no_rows(spark):
    audit_df = audit_sources(spark.createDataFrame([], COLUMNS))
    assert audit_df.collect() == [] and audit_df.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_only_collision_check_shuffles_term_strings_before_final_join(
    spark, rows, monkeypatch, broadcast_bytes
):
    plans, session = [], spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    monkeypatch.setattr(
        divergence,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    audit_sources(session.createDataFrame(rows[:50], COLUMNS))
    shuffle_inputs = [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]
    assert not [
        columns for columns in shuffle_inputs if re.search(r"\b(term|text)#", columns)
    ]
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"digest#.*min#.*max#", columns)
            ]
        )
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests = spark.range(-25_000, 25_000).selectExpr("shiftleft(id, 6) AS digest")
    target_digests = digests.filter("digest % 640 = 0")
    matches = collect_row_counts(
        divergence._apply_bloom_filter(digests, target_digests, sieve_rows=500)
    )
    assert (
        collect_row_counts(target_digests) <= matches
        and matches.total() - 5_000 < 45_000 / 10
    )


def test_smoothed_frequency_is_exact_when_bigint_would_overflow(spark):
    large_counts_df = spark.sql(
        "SELECT 7000000000001 AS count, 90000000000007 AS size, 11L AS terms"
    )
    assert (
        large_counts_df.select(divergence._smoothed_frequency("count", "size")).first()[
            0
        ]
        == 1 + 10**9 * 7000000000003 // 90000000000029
    )
