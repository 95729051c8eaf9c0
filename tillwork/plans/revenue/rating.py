"""Incremental refresh of the staff rating, applying signed deltas from patches instead of a full recompute.

The totals are a sum over bills joined to orders. When both tables change, the join delta is the bill deltas
joined to the current orders, plus the previous bills joined to the order deltas. Orders are compared only on
ID and waiter, so closing an order or editing its other columns produces no delta.
"""

from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.operators.joins import lookup, union_all
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.orders.billing import join_bills_to_waiters
from tillwork.plans.reports.staff import rating_report
from tillwork.sources.database import Database, Layer, Source, folder_version
from tillwork.sources.differences import needs_full_comparison, compute_row_deltas
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, ORDERS
from tillwork.sources.scratch import materialize

# The two counts distinguish a waiter with no remaining bills, or only null amounts, from one whose amounts sum to 0.
_TOTALS_SCHEMA = (
    f"waiter bigint, bill_count bigint, amount_count bigint, revenue {AMOUNT_TYPE}"
)


def refresh_staff_rating(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Refresh the staff rating by applying patch deltas since the last refresh to the stored totals.

    Always reuse the same ``out_dir``, and pass the input and all previous outputs. Handles new bills, changes to
    an order's waiter or ID, and deleted orders. Writes a ``waiter_totals`` snapshot for each version of the orders
    and bills it runs on. Totals are fully recomputed only on the first run, if earlier files have changed, or
    after a job or stream that wrote no patch. Returns the same result as ``staff_rating``.
    """
    db, out = open_run(refresh_staff_rating, spark, source, out_dir, incremental=True)
    totals = union_all([waiter_totals(db, out / "waiter_totals"), db.archived_revenue])
    revenues = totals.groupBy(F.col("waiter").alias("employee_id")).agg(
        F.sum("revenue").alias("revenue")
    )
    return rating_report(db, revenues)


def waiter_totals(db: Database, snapshot_root: Folder) -> DataFrame:
    """Return unarchived bill counts and revenue per waiter, updated from the latest snapshot in ``db``'s lineage."""
    snapshots = _get_snapshot_folders(db, snapshot_root)
    if not snapshots:
        return _sum_revenue_entries(_all_entries(db))
    if not snapshots[-1].exists():
        snapshots[-1].write(_sum_revenue_entries(_load_revenue_entries(db, snapshots)))
    return snapshots[-1].read(_TOTALS_SCHEMA)


def get_bill_deltas(layer: Layer) -> DataFrame:
    """Return the bills a layer added or removed for each ``waiter``, with ``paid_amount`` and a signed ``delta``."""
    bill_deltas = materialize(
        compute_row_deltas(layer, BILLS, ["order_id", "paid_amount"])
    )
    order_deltas = materialize(
        compute_row_deltas(layer, ORDERS, ["order_id", "waiter"])
    )
    current_orders = layer.after.orders.filter(
        build_range_filter(bill_deltas, "order_id")
    ).select("order_id", "waiter")
    previous_bills = layer.before.bills.filter(
        build_range_filter(order_deltas, "order_id")
    ).select("order_id", "paid_amount")
    return union_all(
        [
            lookup(bill_deltas, current_orders, "order_id"),
            lookup(previous_bills, order_deltas, "order_id"),
        ]
    )


def _get_snapshot_folders(db: Database, snapshot_root: Folder) -> list[Folder]:
    """Return the snapshot folders for the base version and each layer, or an empty list for unversioned tables."""

    def compute_next_version(version: str, layer: Layer) -> str:
        return sha256(
            repr(
                (version, folder_version(layer.folder, [ORDERS.name, BILLS.name]))
            ).encode()
        ).hexdigest()

    base_version = (db.layers[0].before if db.layers else db).version()
    return (
        []
        if base_version is None
        else [
            snapshot_root / version[:32]
            for version in accumulate(
                db.layers, compute_next_version, initial=base_version
            )
        ]
    )


def _load_revenue_entries(db: Database, snapshots: list[Folder]) -> DataFrame:
    """Load the latest snapshot followed only by patches, plus their deltas. Fall back to all bills if none exists."""
    for start in reversed(range(len(db.layers))):
        if any(
            needs_full_comparison(db.layers[start], table) for table in (ORDERS, BILLS)
        ):
            break
        if snapshots[start].exists():
            deltas = (
                _to_revenue_entries(get_bill_deltas(layer))
                for layer in db.layers[start:]
            )
            return union_all([snapshots[start].read(_TOTALS_SCHEMA), *deltas])
    return _all_entries(db)


def _all_entries(db: Database) -> DataFrame:
    return _to_revenue_entries(
        join_bills_to_waiters(db, db.bills).withColumn("delta", F.lit(1))
    )


def _to_revenue_entries(bills: DataFrame) -> DataFrame:
    revenue_expr = f"CAST(paid_amount * delta AS {AMOUNT_TYPE}) AS revenue"
    return bills.selectExpr(
        "waiter",
        "delta AS bill_count",
        "nvl2(paid_amount, delta, 0) AS amount_count",
        revenue_expr,
    )


def _sum_revenue_entries(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("waiter").agg(
        *(F.sum(name).alias(name) for name in entries.columns[1:])
    )
    return totals.filter("bill_count > 0").withColumn(
        "revenue", F.expr("if(amount_count > 0, revenue, NULL)")
    )
