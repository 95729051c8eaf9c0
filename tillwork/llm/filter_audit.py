"""Measure what each filter in a chain removes, for every permutation of the chain.

Each document is reduced to a bitmask of the filters it fails, so the corpus is aggregated once, into at most
one cell per part and mask. A recursive CTE then extends every filter prefix with each unused filter, tracks
the bits applied so far, and computes that step's metrics from the part's cells.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.batches import Words, apply_in_slices, offsets_to_parent_indices
from tillwork.llm.rows import unused_column_name, text_or_empty
from tillwork.operators.joins import isolated_lookup
from tillwork.sources.scratch import materialize

# Eight filters already have 40,320 permutations.
MAX_FILTERS = 8

# Characters that indicate markup or code.
_SYMBOLS = b"#$%&*|"
_TEXT_METRICS = ("words", "distinct_words", "capitals", "symbols", "code_points")

# Predicates selecting the masks each metric counts, at the step that adds filter ``bit`` to those already ``applied``.
_REMOVED_AT_STEP = "cell.mask & (applied | bit) = bit"
_MASK_PREDICATES = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": _REMOVED_AT_STEP,
    "redundant": "cell.mask & bit != 0 AND cell.mask & applied != 0",
    "unique_fails": "cell.mask = bit",
}
# LIMIT ALL disables Spark's row limit for recursive CTEs. The recursion terminates once every filter is applied.
_FILTER_STEPS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, {names}) AS (
    SELECT part, '', 0, {zeros} FROM {{masks}}
    UNION ALL
    SELECT steps.part, prefix || letter, applied | bit, {figures}
    FROM steps JOIN {{masks}} AS masks ON masks.part = steps.part
    LATERAL VIEW inline(array({filters})) AS letter, bit
    WHERE applied & bit = 0
)
SELECT * FROM steps LIMIT ALL
"""


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    losses: Mapping[str, Column] | None = None,
    part: str = "source",
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps single-letter labels to failure conditions. Each row counts the part's documents that are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this filter but were removed earlier), and
    ``unique_fails`` (fail only this filter). Each entry in ``losses`` adds a column counting the removed
    documents that match its condition. ``shapley`` sums the filter's removals over all permutations; divide
    it by the number of permutations to get the filter's Shapley value.

    A null part is treated as an empty string, and a null condition as false. Duplicate rows are all counted,
    and empty input produces no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        len(label) == 1 and label.isalpha() for label in filters
    ):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters, each under one letter")
    losses = losses or {}
    steps = materialize(
        _steps(
            _count_failure_masks(docs, filters, losses, part),
            list(filters),
            len(losses),
        )
    )
    permutations = (
        steps.filter(F.length("prefix") == len(filters))
        .selectExpr(
            "part",
            "prefix AS filter_order",
            f"explode(sequence(1, {len(filters)})) AS step",
        )
        .withColumn("prefix", F.expr("left(filter_order, step)"))
    )
    shapley = F.sum("removed").over(
        Window.partitionBy("part", F.expr("right(prefix, 1)"))
    )
    loss_columns = (
        F.col(f"loss_{index}").alias(name) for index, name in enumerate(losses)
    )
    return permutations.join(steps, ["part", "prefix"]).select(
        "part",
        "filter_order",
        "step",
        *_MASK_PREDICATES,
        *loss_columns,
        shapley.alias("shapley"),
    )


def heuristic_filters(
    min_words: int = 50, min_distinct_percent: int = 65, max_capital_percent: int = 5
) -> dict[str, Column]:
    """Return five failure conditions over the output of ``compute_text_metrics``.

    They flag text that is too short, is repetitive, has excessive uppercase, contains symbols, or is a later duplicate.
    """
    word_count = F.col("words")
    return {
        "A": word_count < min_words,
        "B": 100 * F.col("distinct_words") < min_distinct_percent * word_count,
        "C": 100 * F.col("capitals") > max_capital_percent * F.col("code_points"),
        "D": F.col("symbols") > 0,
        "E": F.col("is_later_copy"),
    }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with per-document metrics. The text is read once and never shuffled.

    The metrics count ``words`` (split on ASCII whitespace), ``distinct_words``, ``capitals`` (A-Z), markup
    ``symbols`` and ``code_points``. ``is_later_copy`` is true if a row with a smaller id has text with the same
    SHA-256. Rows with equal ids do not flag each other, and a row with a null id is never flagged and flags no other.
    """
    digest_col = unused_column_name(docs)
    metrics_col = f"{digest_col}facts"
    first_id_col = f"{digest_col}first"
    schema = f"struct<{', '.join(f'{name}: bigint' for name in _TEXT_METRICS)}>"
    doc_metrics = materialize(
        docs.withColumns(
            {
                digest_col: F.unhex(F.sha2(text_or_empty(), 256)),
                metrics_col: apply_in_slices("text", _count, schema),
            }
        )
        .withColumns({name: F.col(metrics_col)[name] for name in _TEXT_METRICS})
        .drop("text", metrics_col)
    )
    # Keep a first id only for texts with a later duplicate, so Spark can broadcast the lookup when there are few.
    first_id = F.when(F.min("doc_id") < F.max("doc_id"), F.min("doc_id"))
    first_ids = (
        doc_metrics.groupBy(digest_col).agg(first_id.alias(first_id_col)).dropna()
    )
    joined = isolated_lookup(doc_metrics, first_ids, digest_col, "left")
    return joined.withColumn(
        "is_later_copy", (F.col("doc_id") > F.col(first_id_col)).eqNullSafe(True)
    ).drop(digest_col, first_id_col)


def _count(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    text_word_keys = np.sort(
        offsets_to_parent_indices(words.bounds) << 32 | words.distinct()[1]
    )

    def count_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))

    counts = [
        np.diff(words.bounds),
        count_per_text(np.diff(text_word_keys, prepend=-1), words.bounds),
        count_per_text(
            (words.data >= ord("A")) & (words.data <= ord("Z")), words.text_bounds
        ),
        count_per_text(
            np.logical_or.reduce([words.data == symbol for symbol in _SYMBOLS]),
            words.text_bounds,
        ),
        pc.utf8_length(texts).fill_null(0).cast(pa.int64()),
    ]
    return pa.StructArray.from_arrays(counts, _TEXT_METRICS)


def _count_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, Column],
    losses: Mapping[str, Column],
    part: str,
) -> DataFrame:
    """Return one row per part, whose ``cells`` hold document counts for each observed failure mask (at most 256)."""
    mask = sum(
        F.when(fails, 1 << index).otherwise(0)
        for index, fails in enumerate(filters.values())
    )
    loss_conditions = {
        f"loss_{index}": condition for index, condition in enumerate(losses.values())
    }
    part_name = F.coalesce(F.col(part).cast("string"), F.lit(""))
    mask_counts = docs.groupBy(part_name.alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("documents"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ),
    )
    return materialize(
        mask_counts.groupBy("part").agg(
            F.collect_list(F.struct("mask", "documents", *loss_conditions)).alias(
                "cells"
            )
        )
    )


def _steps(masks: DataFrame, labels: Sequence[str], num_losses: int) -> DataFrame:
    """Compute per-part metrics for the last step of every ``prefix`` of distinct filter labels."""
    metrics = {
        name: ("documents", predicate) for name, predicate in _MASK_PREDICATES.items()
    }
    metrics |= {
        f"loss_{index}": (f"loss_{index}", _REMOVED_AT_STEP)
        for index in range(num_losses)
    }
    query = _FILTER_STEPS_SQL.format(
        names=", ".join(metrics),
        zeros=", ".join(["0L"] * len(metrics)),
        figures=", ".join(
            f"aggregate(cells, 0L, (n, cell) -> n + if({predicate}, cell.{field}, 0))"
            for field, predicate in metrics.values()
        ),
        filters=", ".join(
            f"struct('{label}', {1 << index})" for index, label in enumerate(labels)
        ),
    )
    return masks.sparkSession.sql(query, masks=masks)
