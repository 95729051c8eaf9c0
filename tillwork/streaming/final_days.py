"""Finalize and publish each day's revenue exactly once from a stream of bills.

Spark's built-in watermark tracks the maximum event time and drops late data, so one incorrect clock could close
every day. The custom watermark here advances only as far as several consecutive bills all confirm, and late bills
are retained. It advances per bill rather than per batch, so results do not depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.functions.times import truncate_to_day
from tillwork.operators.joins import lookup, union_all
from tillwork.operators.ordering import (
    max_key,
    lowest,
    number_rows,
    with_rolling_aggregates,
)
from tillwork.sources.batch_tables import AppendTable, count_committed_batches
from tillwork.sources.database import Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS
from tillwork.sources.scratch import materialize
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.sinks import LiveJob, materialize_batch
from tillwork.streaming.totals import aggregate_revenue_by_day

_DAILY_TOTALS_DDL = f"bill_day date, bill_count bigint, revenue {AMOUNT_TYPE}"

FINAL_DAYS = AppendTable("final_days", f"{_DAILY_TOTALS_DDL}, closed_by bigint")
CORRECTIONS = AppendTable(
    "corrections", f"{BILLS.ddl}, bill_day date, closed_by bigint"
)
UNDATED_BILLS = AppendTable("undated_bills", BILLS.ddl)
# Each batch writes a full snapshot of the next three tables: at most one row per calendar day, or `witnesses` rows.
OPEN_DAYS = AppendTable("open_days", _DAILY_TOTALS_DDL)
_WATERMARKS = AppendTable(
    "watermarks", "final_through date, place bigint, bill_id bigint"
)
_LATEST_BILLS = AppendTable(
    "latest_bills", "place bigint, bill_id bigint, bill_day date"
)


def build_final_days_job(
    out: Folder, witnesses: int = 10, delay_days: int = 2
) -> LiveJob:
    """Build a job that finalizes a day once ``witnesses`` consecutive bills are dated at least ``delay_days`` later.

    The day's total then moves permanently from ``open_days`` to ``final_days``, and its late bills go to
    ``corrections``. Bills are ordered by batch, then by ``bill_id``. Bills with a null date do not affect
    the watermark and go to ``undated_bills``.
    """
    if witnesses < 1 or delay_days < 1:
        raise ValueError("witnesses and delay_days must be at least 1")

    def finalize_days(batch_df: DataFrame, batch: int) -> None:
        bills = materialize_batch(out, batch_df)
        latest_bills = _read_previous_batch(_LATEST_BILLS, out, batch)
        dated = bills.dropna(subset=["date_paid"]).withColumn(
            "bill_day", truncate_to_day("date_paid")
        )
        dated = number_rows(dated, ["bill_id"], "place", max_key(latest_bills, "place"))
        numbered_bills = latest_bills.unionByName(dated.select(*latest_bills.columns))
        watermarks = union_all(
            [
                _read_previous_batch(_WATERMARKS, out, batch),
                _compute_candidate_watermarks(numbered_bills, witnesses, delay_days),
            ]
        )
        watermarks = _WATERMARKS.append(
            out, _filter_advancing_watermarks(watermarks), batch
        )

        open_totals = _read_previous_batch(OPEN_DAYS, out, batch)
        finalized_days = materialize(
            _find_finalized_days(
                open_totals.select("bill_day").union(dated.select("bill_day")),
                watermarks,
            )
        )
        enriched = lookup(dated, finalized_days, "bill_day", "left")
        is_late = F.expr("(place > closed_at) IS TRUE")
        totals = union_all(
            [open_totals, aggregate_revenue_by_day(enriched.filter(~is_late))]
        ).groupBy("bill_day")
        totals = totals.agg(
            F.sum("bill_count").alias("bill_count"), F.sum("revenue").alias("revenue")
        )
        totals = materialize(totals.join(finalized_days, "bill_day", "left"))
        run_concurrently(
            out.spark,
            partial(
                FINAL_DAYS.append, out, totals.filter(F.isnotnull("closed_at")), batch
            ),
            partial(OPEN_DAYS.append, out, totals.filter(F.isnull("closed_at")), batch),
            partial(CORRECTIONS.append, out, enriched.filter(is_late), batch),
            partial(
                UNDATED_BILLS.append, out, bills.filter(F.isnull("date_paid")), batch
            ),
            partial(
                _LATEST_BILLS.append,
                out,
                numbered_bills.orderBy(F.desc("place")).limit(witnesses),
                batch,
            ),
        )

    return LiveJob(out, BILLS, lambda bills: bills, finalize_days)


def open_days(out: Folder) -> DataFrame:
    """Return the running totals for days that are not yet finalized."""
    return _read_previous_batch(OPEN_DAYS, out, count_committed_batches(out))


def stream_final_days(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
    witnesses: int = 10,
    delay_days: int = 2,
) -> DataFrame:
    """Publish each day's final revenue exactly once and record late-arriving bills as corrections.

    A day is finalized once ``witnesses`` consecutive bills are all dated at least ``delay_days`` after it.
    Returns each day's totals, the bill that finalized it (``closed_by``), if any, and its correction totals.
    """
    db, out = open_run(
        stream_final_days,
        spark,
        source,
        out_dir,
        inbox is not None,
        options=(witnesses, delay_days),
    )
    run_with_backfill(
        build_final_days_job(out, witnesses, delay_days), db, F.col("bill_id"), inbox
    )
    late_bills = CORRECTIONS.read(out).selectExpr(
        "bill_day", "closed_by", "1 AS late_count", "paid_amount AS late_revenue"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("bill_count", "revenue", "late_count", "late_revenue")
    )
    by_day = union_all([FINAL_DAYS.read(out), open_days(out), late_bills]).groupBy(
        "bill_day"
    )
    return by_day.agg(F.max("closed_by").alias("closed_by"), *sums).fillna(
        0, ["bill_count", "late_count"]
    )


def _read_previous_batch(table: AppendTable, out: Folder, batch: int) -> DataFrame:
    return table.read_batches(out, [batch - 1] if batch else [])


def _compute_candidate_watermarks(
    numbered_bills: DataFrame, witnesses: int, delay_days: int
) -> DataFrame:
    """Return each bill's candidate watermark: the rolling minimum of ``bill_day`` minus ``delay_days``."""
    rolling_min = with_rolling_aggregates(
        numbered_bills, "place", witnesses, earliest=lowest("bill_day")
    )
    return rolling_min.select(
        F.date_sub("earliest", delay_days).alias("final_through"), "place", "bill_id"
    )


def _filter_advancing_watermarks(watermarks: DataFrame) -> DataFrame:
    """Keep only the watermarks that exceed all earlier ones."""
    first_occurrences = watermarks.groupBy("final_through").agg(
        F.min("place").alias("place"), F.expr("min_by(bill_id, place) bill_id")
    )
    return first_occurrences.withColumn(
        "first", F.min("place").over(_current_and_following_days_window())
    ).filter("place = first")


def _find_finalized_days(days: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the finalized ``days``, each with the position and ID of the first bill whose watermark reached it."""
    candidate_days = days.distinct().withColumn("final_through", F.col("bill_day"))
    closing_bill = F.min(
        F.when(F.isnotnull("place"), F.struct("place", "bill_id"))
    ).over(_current_and_following_days_window())
    finalized_days = (
        union_all([watermarks, candidate_days])
        .select("bill_day", closing_bill.alias("first"))
        .dropna()
    )
    return finalized_days.selectExpr(
        "bill_day", "first.place AS closed_at", "first.bill_id AS closed_by"
    )


def _current_and_following_days_window() -> WindowSpec:
    """Return an unpartitioned window, latest day first. The number of calendar days bounds its single task's input."""
    return Window.orderBy(F.desc("final_through"))
