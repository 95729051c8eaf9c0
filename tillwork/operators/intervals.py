"""Per-group operations on half-open intervals ``[start, finish)`` of any length, without self-joins.

All of them rely on a running maximum (``reach``): the latest finish among the intervals that start earlier.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.operators.ordering import OrderedScan, max_aggregate, lowest


def merge_intervals(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals. ``merged`` is the number of input rows in each result."""
    scan = OrderedScan(["start"], group_cols)
    is_new_interval = F.col("reach").isNull() | (F.col("start") > F.col("reach"))
    flagged_df = _with_previous_max_finish(intervals, scan).withColumn(
        "opening", F.when(is_new_interval, F.col("start"))
    )
    return (
        scan.before(flagged_df, last_opening=max_aggregate("opening"))
        .groupBy(*group_cols, F.coalesce("opening", "last_opening").alias("start"))
        .agg(F.max("finish").alias("finish"), F.sum("merged").alias("merged"))
    )


def make_intervals_disjoint(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Trim intervals to remove overlaps while preserving their coverage.

    Cheaper than merging when only the covered length matters, since adjacent intervals stay separate.
    """
    return (
        _with_previous_max_finish(intervals, OrderedScan(["start"], group_cols))
        .select(*group_cols, F.greatest("start", "reach").alias("start"), "finish")
        .filter(F.col("start") < F.col("finish"))
    )


def find_uncovered_points(
    points: DataFrame,
    intervals: DataFrame,
    group_cols: Sequence[str],
    at: str,
    key: str,
) -> DataFrame:
    """Return the points, identified by ``key``, whose ``at`` value is outside every interval in their group.

    Adds the surrounding ``previous_finish`` and ``next_start``, each null if there is no such interval.
    """
    deduped_intervals = intervals.groupBy(*group_cols, "start").agg(
        F.max("finish").alias("finish")
    )
    # Intervals have a null key and nulls sort first, so an interval starting at a point precedes that point.
    scan = OrderedScan([at, key], group_cols)
    timeline = scan.slice(
        union_all([points, deduped_intervals.withColumn(at, F.col("start"))])
    )
    uncovered_df = scan.before(
        timeline, previous_finish=max_aggregate("finish")
    ).filter(
        F.col(key).isNull()
        | F.col("previous_finish").isNull()
        | (F.col("previous_finish") <= F.col(at))
    )
    return (
        scan.after(uncovered_df, next_start=lowest("start"))
        .filter(F.col(key).isNotNull())
        .select(*points.columns, "previous_finish", "next_start")
    )


def _with_previous_max_finish(intervals: DataFrame, scan: OrderedScan) -> DataFrame:
    deduped_intervals = intervals.groupBy(*scan.within, "start").agg(
        F.max("finish").alias("finish"), F.count("*").alias("merged")
    )
    return scan.before(scan.slice(deduped_intervals), reach=max_aggregate("finish"))
