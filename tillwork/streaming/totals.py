"""Streaming aggregates updated incrementally from bills and order lines, no matter how late they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE, GROSS_TYPE, line_gross, net_amount
from tillwork.functions.times import truncate_to_day
from tillwork.operators.joins import lookup
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.orders.pricing import with_price, with_rate
from tillwork.plans.reports.staff import rank_by_revenue
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.batch_tables import KeyedTable
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, LINES
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.sinks import LiveJob, materialize_batch

DAILY_REVENUE = KeyedTable(
    "daily_revenue",
    f"bill_day date, bill_count bigint, revenue {AMOUNT_TYPE}",
    key=["bill_day"],
    small=True,
)
WAITER_REVENUE = KeyedTable(
    "waiter_revenue",
    f"employee_id bigint, bill_count bigint, revenue {AMOUNT_TYPE}",
    key=["employee_id"],
)
OPEN_ORDER_TOTALS = KeyedTable(
    "open_order_totals",
    f"order_id bigint, line_count bigint, gross {GROSS_TYPE}, net {AMOUNT_TYPE}",
    key=["order_id"],
)


def aggregate_revenue_by_day(bills: DataFrame) -> DataFrame:
    """Return ``bill_count`` and ``revenue`` for each calendar day with at least one bill."""
    bills_by_day = bills.dropna(subset=["date_paid"]).groupBy(
        truncate_to_day("date_paid").alias("bill_day")
    )
    return bills_by_day.agg(
        F.count("*").alias("bill_count"), F.sum("paid_amount").alias("revenue")
    )


def add_to_daily_revenue(out: Folder, bills: DataFrame, batch: int) -> None:
    DAILY_REVENUE.accumulate(
        out, aggregate_revenue_by_day(bills), batch, bill_count=F.sum, revenue=F.sum
    )


def build_daily_revenue_job(out: Folder) -> LiveJob:
    """Build a job that incrementally updates ``daily_revenue``."""

    def select_bill_columns(bills: DataFrame) -> DataFrame:
        return bills.select("bill_id", "paid_amount", "date_paid")

    return LiveJob(out, BILLS, select_bill_columns, partial(add_to_daily_revenue, out))


def build_waiter_revenue_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that incrementally updates ``waiter_revenue``."""

    def accumulate_batch(batch_df: DataFrame, batch: int) -> None:
        revenue_df = _join_orders(
            materialize_batch(out, batch_df), db.orders.select("order_id", "waiter")
        ).selectExpr(
            "waiter AS employee_id", "1 AS bill_count", "paid_amount AS revenue"
        )
        WAITER_REVENUE.accumulate(
            out, revenue_df, batch, bill_count=F.sum, revenue=F.sum
        )

    return LiveJob(out, BILLS, lambda bills: bills.drop("date_paid"), accumulate_batch)


def build_open_order_totals_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that incrementally updates ``open_order_totals``.

    Identical lines are separate servings and are not deduplicated. Negative quantities reduce the amounts.
    """
    order_discounts_df = db.orders.filter(db.rules.is_open()).select(
        "order_id", "discount"
    )

    def accumulate_batch(batch_df: DataFrame, batch: int) -> None:
        priced_lines_df = with_price(
            db,
            with_rate(
                db,
                _join_orders(materialize_batch(out, batch_df), order_discounts_df),
                "left",
            ),
        ).withColumns(
            {
                "line_count": F.lit(1),
                "gross": line_gross(),
                "net": net_amount(line_gross(), F.col("rate")),
            }
        )
        OPEN_ORDER_TOTALS.accumulate(
            out, priced_lines_df, batch, line_count=F.sum, gross=F.sum, net=F.sum
        )

    return LiveJob(
        out, LINES, lambda lines: lines.dropna(subset=["qty"]), accumulate_batch
    )


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Stream bills through the daily revenue job and return the billed total for each calendar day."""
    db, out = open_run(
        stream_daily_revenue, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_daily_revenue_job(out), db, F.col("bill_id"), inbox)
    return DAILY_REVENUE.read(out)


def stream_staff_rating(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Stream bills through the waiter revenue job and return staff ranked by revenue."""
    db, out = open_run(
        stream_staff_rating, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_waiter_revenue_job(db, out), db, F.col("bill_id"), inbox)
    return rank_by_revenue(
        get_employee_names(db).join(WAITER_REVENUE.read(out), "employee_id")
    )


def stream_open_order_totals(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Stream order lines through the open order totals job and return the running total for each open order."""
    db, out = open_run(
        stream_open_order_totals, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(
        build_open_order_totals_job(db, out), db, F.hash(*LINES.columns), inbox
    )
    return OPEN_ORDER_TOTALS.read(out)


def _join_orders(batch_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    return lookup(
        batch_df, orders_df.filter(build_range_filter(batch_df, "order_id")), "order_id"
    )
