"""Incremental waiter totals: a correction that reassigns an order transfers its bills between waiters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.ordering import OrderedScan, max_aggregate
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.reports.staff import rank_by_revenue
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.batch_tables import KeyedTable
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.live_tables import ORDER_STATE
from tillwork.sources.runs import open_run
from tillwork.sources.schema import ORDERS
from tillwork.sources.scratch import materialize
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.orders import LATE_COMMANDS, build_order_job
from tillwork.streaming.sinks import LiveJob

# amount_count distinguishes a waiter whose bills sum to 0 from one with no non-null amounts left.
_BILL_TOTALS_DDL = f"bill_count bigint, amount_count bigint, revenue {AMOUNT_TYPE}"
_SUM_COLUMNS = ("bills_in", "bills_out", "bill_count", "amount_count", "revenue")

WAITER_TOTALS = KeyedTable(
    "waiter_totals",
    f"employee_id bigint, bills_in bigint, bills_out bigint, {_BILL_TOTALS_DDL}",
    key=["employee_id"],
)

_ORDER_BILLS = "order_bills"
_SCAN_BY_ORDER = OrderedScan(["seq"], within=["order_id"])


def build_waiter_corrections_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that reassigns orders and their bills on waiter edits, without checking status or role.

    The first run seeds ``waiter_totals`` and writes ``guest_orders`` and per-order bill totals, sorted by order ID.
    Each batch then reads only the orders it references and writes only changed ``order_state`` rows and totals.
    A correction that arrives after a later one for the same order goes to ``late_commands``.
    """
    if not out.table(WAITER_TOTALS.name).names():
        _write_initial_state(db, out)
    stored_orders = out.table(ORDERS.name).read(ORDERS.ddl)
    bill_totals = out.table(_ORDER_BILLS).read(f"order_id bigint, {_BILL_TOTALS_DDL}")

    def apply_corrections(edits: DataFrame, batch: int) -> None:
        corrections = edits.filter(F.array_contains("set_cols", "waiter"))
        order_ids = corrections.select("order_id").distinct()
        in_range = build_range_filter(corrections, "order_id")
        state = ORDER_STATE.read_keys(out, order_ids, batch)
        initial_state, order_totals = (
            isolated_lookup(df.filter(in_range), order_ids, "order_id", "left_semi")
            for df in (stored_orders, bill_totals)
        )
        orders = union_all(
            [state, initial_state.join(state, "order_id", "left_anti")]
        ).join(order_totals, "order_id", "left")
        orders = materialize(orders.withColumn("has_bill", F.isnotnull("bill_count")))

        assignments = orders.selectExpr(
            *bill_totals.columns, "waiter AS holder", "last_seq"
        )
        enriched = lookup(corrections, assignments, "order_id")
        is_late = F.expr("(seq < last_seq) IS TRUE")
        latest = enriched.filter(~is_late).groupBy("order_id")
        latest = latest.agg(
            F.max_by("waiter", "seq").alias("waiter"), F.max("seq").alias("last_seq")
        )
        run_concurrently(
            out.spark,
            partial(
                ORDER_STATE.upsert,
                out,
                orders.drop("waiter", "last_seq").join(latest, "order_id"),
                batch,
            ),
            partial(LATE_COMMANDS.append, out, enriched.filter(is_late), batch),
            lambda: WAITER_TOTALS.accumulate(
                out,
                _compute_deltas(enriched.filter(~is_late)),
                batch,
                **dict.fromkeys(_SUM_COLUMNS, F.sum),
            ),
        )

    return build_order_job(db, out, apply_corrections, "update")


def read_corrected_totals(
    db: Database, out: Folder, before: int | None = None
) -> DataFrame:
    """Return totals for each employee ever assigned a bill, optionally as of just ``before`` the given batch."""
    totals = WAITER_TOTALS.read(out, before).join(
        db.employees, "employee_id", "left_semi"
    )
    revenue = F.when(F.col("amount_count") > 0, F.col("revenue"))
    return totals.select(
        "employee_id", "bills_in", "bills_out", "bill_count", revenue.alias("revenue")
    )


def compute_corrected_rating(db: Database, out: Folder) -> DataFrame:
    """Compute the ``staff_rating`` report for the corrected orders from the pre-aggregated totals."""
    totals_with_names = (
        read_corrected_totals(db, out)
        .filter("bill_count > 0")
        .join(get_employee_names(db), "employee_id")
    )
    return rank_by_revenue(totals_with_names.select("revenue", "full_name").distinct())


def correct_waiter_totals(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Incrementally update each waiter's billed total as corrections reassign orders.

    The stored feed is backfilled in consecutive ``seq`` ranges. Returns, for each employee ever assigned a bill,
    the number of bills transferred in and out, and their current bill count and revenue.
    """
    db, out = open_run(
        correct_waiter_totals, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_waiter_corrections_job(db, out), db, F.col("seq"), inbox)
    return read_corrected_totals(db, out)


def _write_initial_state(db: Database, out: Folder) -> None:
    bill_totals = db.bills.groupBy("order_id").agg(
        F.count("*").alias("bill_count"),
        F.count("paid_amount").alias("amount_count"),
        F.sum("paid_amount").alias("revenue"),
    )
    written = out.write_tables(
        {
            ORDERS.name: db.orders.orderBy("order_id"),
            _ORDER_BILLS: bill_totals.orderBy("order_id"),
        }
    )
    archived = db.archived_revenue.withColumn(
        "amount_count", F.expr("if(isnull(revenue), 0, bill_count)")
    )
    assigned = union_all(
        [written[_ORDER_BILLS].join(written[ORDERS.name], "order_id"), archived]
    ).dropna(subset=["waiter"])
    by_waiter = assigned.withColumns(
        {"bills_in": F.lit(0), "bills_out": F.lit(0)}
    ).groupBy(F.expr("waiter AS employee_id"))
    WAITER_TOTALS.seed(
        out,
        by_waiter.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).orderBy(
            "employee_id"
        ),
    )


def _compute_deltas(corrections: DataFrame) -> DataFrame:
    """Return signed delta rows for the previous and new waiter of each reassigned order that has bills."""
    billed = corrections.dropna(subset=["bill_count"])
    projected = billed.select(
        "order_id", "seq", "waiter", "holder", "bill_count", "amount_count", "revenue"
    )
    reassignments = (
        _SCAN_BY_ORDER.before(
            _SCAN_BY_ORDER.slice(projected),
            previous=max_aggregate(F.struct("seq", "waiter")),
        )
        .withColumn("giver", F.expr("if(previous IS NULL, holder, previous.waiter)"))
        .filter("NOT giver <=> waiter")
    )
    outgoing = "giver, 0L, bill_count, -bill_count, -amount_count, -revenue"
    incoming = "waiter, bill_count, 0L, bill_count, amount_count, revenue"
    deltas = reassignments.select(
        F.expr(f"stack(2, {outgoing}, {incoming})").alias("employee_id", *_SUM_COLUMNS)
    )
    return deltas.dropna(subset=["employee_id"])
