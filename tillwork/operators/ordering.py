"""Row numbers and running aggregates over sequences of any length.

A window function sorts each window partition in a single task. These operators instead split the rows into
similarly sized range partitions (slices), process each independently, and combine them using one summary row
per slice. Spark picks the range boundaries by sampling, so the rows are materialized once to keep them stable.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize

_SLICE = "_slice"


def max_key(rows: DataFrame, key: str) -> Column:
    """Return a scalar subquery for the maximum value of ``key``, or 0 if there are no rows."""
    return rows.agg(F.coalesce(F.max(key), F.lit(0))).scalar()


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    after: Column | int = 0,
) -> DataFrame:
    """Set column ``name`` to consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties."""
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
        .withColumn("_after", F.lit(after))
    )
    # This collects one row per slice, so it is bounded by the number of shuffle partitions.
    partition_stats = (
        sorted_df.groupBy(_SLICE).agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = np.zeros(
        1 + max((row[_SLICE] for row in partition_stats), default=0), np.int64
    )
    next_number = 1
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offset = F.lit(offsets)[F.col(_SLICE)]
    return sorted_df.withColumn(name, F.col("_place") + offset + F.col("_after")).drop(
        _SLICE, "_place", "_after"
    )


def compute_range_bounds(rows: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return inclusive upper bounds that split an integer ``key`` into ``num_ranges`` ranges of similar row count.

    Returns fewer bounds if the key has too few distinct values, and an empty list if there are no rows.
    """
    probabilities = [i / (10 * num_ranges) for i in range(1, 10 * num_ranges)]
    quantiles, max_value = rows.agg(
        F.percentile_approx(key, probabilities, 1000), F.max(key)
    ).first()
    if max_value is None:
        return []
    bounds = sorted({bound for bound in quantiles if bound < max_value} | {max_value})
    return sorted(
        {bounds[(len(bounds) * i - 1) // num_ranges] for i in range(1, num_ranges + 1)}
    )


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results for two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate that defaults to 0 when there are no values."""
    return MergeableAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right, F.lit(0)),
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a max aggregate, which is null when there are no non-null values."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    """Build a min aggregate, which is null when there are no non-null values."""
    return MergeableAggregate(value, F.min, F.least)


def with_rolling_aggregates(
    rows: DataFrame,
    position_col: str,
    window_size: int,
    block_rows: int = 10_000,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate over the trailing ``window_size`` rows, dropping rows with incomplete windows.

    ``position_col`` must hold consecutive positive integers. Rows are partitioned into blocks that each overlap
    the end of the previous block, so no window partition is larger than a block plus that overlap.
    """
    block_size = max(block_rows, window_size)
    block_ids_sql = f"sequence(`{position_col}` div {block_size}, (`{position_col}` + {window_size - 1}) div {block_size})"
    blocks = rows.withColumn("_block", F.explode(F.expr(block_ids_sql)))
    window = (
        Window.partitionBy("_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    agg_exprs = {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
    }
    full_windows = blocks.withColumns(
        {**agg_exprs, "_seen": F.count("*").over(window)}
    ).filter(F.col("_seen") == window_size)
    return full_windows.drop("_block", "_seen")


@dataclass(frozen=True)
class OrderedScan:
    """Computes running aggregates per ``within`` group, sorted ascending by ``order_by``, which must have no ties.

    Call ``slice`` on the input once. The result can then be filtered or given new columns, and scanned with
    ``before`` and ``after`` any number of times.
    """

    order_by: Sequence[str]
    within: Sequence[str] = ()

    def slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and tag each with its slice id. A large group spans multiple slices."""
        partitioned_df = rows.repartitionByRange(*self.within, *self.order_by)
        return materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))

    def before(self, sliced_df: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the strictly preceding rows in the group."""
        return self._scan(sliced_df, aggs, F.asc)

    def after(self, sliced_df: DataFrame, **aggs: MergeableAggregate) -> DataFrame:
        """Add one column per aggregate, computed over the strictly following rows in the group."""
        return self._scan(sliced_df, aggs, F.desc)

    def _scan(
        self,
        sliced_df: DataFrame,
        aggs: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        partition_cols = [*self.within, _SLICE]
        row_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, self.order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = (
            Window.partitionBy(*self.within)
            .orderBy(direction(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local_df = sliced_df.withColumns(
            {
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggs.items()
            }
        )
        carryover_df = (
            sliced_df.groupBy(*partition_cols)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                *partition_cols,
                F.count("*").over(slice_window).alias("_passed"),
                *(
                    agg.aggregate(name).over(slice_window).alias(f"_carried_{name}")
                    for name, agg in aggs.items()
                ),
            )
            .filter(F.col("_passed") > 0)
        )
        # Safe to broadcast: only one group can span each slice boundary, so there are fewer carryover rows than slices.
        return (
            lookup(
                local_df,
                F.broadcast(carryover_df),
                partition_cols,
                "left",
                match_nulls=True,
            )
            .withColumns(
                {
                    name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                    for name, agg in aggs.items()
                }
            )
            .drop("_passed", *(f"_carried_{name}" for name in aggs))
        )
