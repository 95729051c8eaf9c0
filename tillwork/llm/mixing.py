"""Mixing sources to target weights by upsampling and downsampling their documents.

The sources table is never collected, so it scales to any number of sources. It is materialized before the
join so that Spark knows its size: if it is small it is broadcast, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.rows import (
    left_join_by_key,
    unused_column_name,
    hash_to_uniform,
    text_or_empty,
)
from tillwork.operators.ordering import number_rows
from tillwork.sources.scratch import materialize


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. A null source forms its own group."""
    return materialize(
        docs.groupBy("source").agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
        )
    )


def with_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Add ``weight`` by cycling through ``pattern``, with source names sorted by code point, nulls last."""
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "weight", after=-1)
    return numbered.withColumn(
        "weight",
        F.lit(list(map(float, pattern)))[(F.col("weight") % len(pattern)).cast("int")],
    )


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Allocate ``share`` of the total size by ``weight``. Return ``source``, ``source_size``, ``target`` and ``rate``.

    Each target is capped at ``max_rate`` times its source's size. The excess is redistributed by weight until no
    source exceeds its cap, or all are capped. A source with zero size or no positive weight gets a target of 0.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = size * float(max_rate)
    # The target per unit of weight never decreases, and converges once an iteration caps no additional source.
    unit_target, prev_num_capped = 0.0, None
    while True:
        is_capped = cap < weight * unit_target
        remaining = share * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0.0))
        num_capped, new_unit_target = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if num_capped == prev_num_capped or new_unit_target is None:
            break
        unit_target = max(unit_target, new_unit_target)
        prev_num_capped = num_capped
    target = F.least(cap, weight * unit_target)
    rate = F.least(
        F.coalesce(F.try_divide(target, size), F.lit(0.0)), F.lit(float(max_rate))
    )
    return materialize(
        sources.select("source", size, target.alias("target"), rate.alias("rate"))
    )


def with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Left join ``targets`` on source and add ``copies``, the number of times ``mix_sources`` emits the row."""
    return left_join_by_key(docs, F.col("source"), targets).withColumn(
        "copies", _sample_copy_count(F.col("rate"), seed)
    )


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Resample rows at their source's rate: floor(rate) exact copies, plus one more with probability frac(rate).

    Sampling uses a hash of ``seed``, id and text, so it is deterministic across reruns and task retries. Rows
    whose source is missing from ``targets`` are dropped.
    """
    rate_col = unused_column_name(docs)
    joined = left_join_by_key(
        docs, F.col("source"), targets.select("source", F.col("rate").alias(rate_col))
    )
    return joined.withColumn(
        rate_col,
        F.explode(F.array_repeat(F.lit(0), _sample_copy_count(F.col(rate_col), seed))),
    ).drop(rate_col)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    has_extra_copy = hash_to_uniform(
        F.lit(seed), "doc_id", text_or_empty()
    ) < rate - F.floor(rate)
    return F.coalesce(F.floor(rate) + has_extra_copy.cast("int"), F.lit(0)).cast("int")
