"""Bill generation. Each order gets one bill, which stores its net total and freezes the order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.operators.ordering import max_key, number_rows
from tillwork.plans.orders.audit_log import build_audit_rows
from tillwork.plans.orders.commands import get_pending_changes, with_has_bill
from tillwork.plans.orders.pricing import get_order_lines, price_orders
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.counters import last_used_id
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILL_AMOUNT, BILLS, FRAUDS, ORDERS
from tillwork.sources.scratch import materialize


def get_bill_requests(db: Database) -> DataFrame:
    """Return the bill requests in the change feed, including duplicates."""
    return db.changes.filter(F.col("op") == "bill").select(
        "seq", "ts", "actor", "order_id"
    )


def get_pending_requests(db: Database) -> DataFrame:
    """Return unprocessed bill requests. A request with outcome ``closed`` has no bill yet and is still pending."""
    billing_db = db.replace(outcomes=db.outcomes.filter(F.col("outcome") != "closed"))
    return get_pending_changes(billing_db, "bill").select(
        "seq", "ts", "actor", "order_id"
    )


def get_first_requests(requests: DataFrame) -> DataFrame:
    """Return the request with the lowest ``seq`` for each order."""
    return requests.groupBy("order_id").agg(
        F.min("seq").alias("seq"),
        F.min_by("ts", "seq").alias("ts"),
        F.min_by("actor", "seq").alias("actor"),
    )


def get_requested_orders(db: Database, requests: DataFrame) -> DataFrame:
    """Materialize the stored orders referenced by ``requests``, each with its first request and ``has_bill``."""
    return materialize(
        with_has_bill(db, get_first_requests(requests).join(db.orders, "order_id"))
    )


def orders_due(requested_orders: DataFrame) -> DataFrame:
    """Return the requested orders that have no bill yet, regardless of status."""
    return requested_orders.filter(~F.col("has_bill"))


def issue_bills(db: Database, due: DataFrame, after: Column | None = None) -> DataFrame:
    """Build one bill per order in ``due``, priced with its ``discount`` and dated ``ts``.

    Bill ids are assigned in ``seq`` order, continuing from ``after``, which defaults to the last used bill id.
    """
    requested_orders = due.select(
        "order_id", "seq", "discount", F.col("ts").alias("date_paid")
    )
    numbered = number_rows(
        requested_orders,
        ["seq"],
        "bill_id",
        last_used_id(db, BILLS) if after is None else after,
    )
    return price_orders(db, numbered, get_order_lines(db, numbered)).select(
        "order_id",
        "seq",
        "bill_id",
        "discount",
        F.col("net").cast(BILL_AMOUNT).alias("paid_amount"),
        "date_paid",
    )


def resolve_bill_requests(
    requests: DataFrame, requested_orders: DataFrame, new_bills: DataFrame
) -> DataFrame:
    """Deduplicate requests and add the outcome (``no_order``, ``duplicate`` or ``issued``) and the bill, if any."""
    order_bills = requested_orders.select("order_id", F.lit(True).alias("stored")).join(
        new_bills.withColumnRenamed("seq", "issued_seq"), "order_id", "left"
    )
    is_issued = F.col("seq") == F.col("issued_seq")
    return isolated_lookup(
        requests.select("seq", "order_id").distinct(), order_bills, "order_id", "left"
    ).select(
        "seq",
        "order_id",
        F.when(is_issued, "issued")
        .when(F.col("stored"), "duplicate")
        .otherwise("no_order")
        .alias("outcome"),
        *(
            F.when(is_issued, F.col(name)).alias(name)
            for name in ("bill_id", "paid_amount", "date_paid")
        ),
    )


def get_already_frozen_orders(db: Database, due: DataFrame) -> DataFrame:
    """Return the orders in ``due`` to audit: those already frozen, unless the same request froze them."""
    return due.filter(db.rules.is_billed()).join(db.outcomes, "seq", "left_anti")


def build_request_outcomes(
    db: Database, requests: DataFrame, requested_orders: DataFrame
) -> DataFrame:
    """Build the ``outcomes`` rows that a billing job writes for ``requests``."""
    closed_requests = db.outcomes.select("seq", F.lit(True).alias("closed_by_it"))
    first_outcome = F.when(
        db.rules.is_billed() & F.isnull("closed_by_it"), "issued_audited"
    ).otherwise("issued")
    order_outcomes = requested_orders.join(closed_requests, "seq", "left").select(
        "order_id",
        F.when(~F.col("has_bill"), F.col("seq")).alias("issued_seq"),
        first_outcome.alias("first"),
    )
    outcome = F.when(F.col("seq") == F.col("issued_seq"), F.col("first")).when(
        F.isnotnull("first"), "duplicate"
    )
    return isolated_lookup(
        requests.select("seq", "order_id").distinct(),
        order_outcomes,
        "order_id",
        "left",
    ).select(
        "seq",
        "order_id",
        F.lit("bill").alias("op"),
        outcome.otherwise("no_order").alias("outcome"),
    )


def compute_closing_effects(db: Database, new_bills: DataFrame) -> DataFrame:
    """Return all stored orders after applying ``new_bills``, with ``old_status``, the bill columns and ``effect``.

    Closing counts as a regular edit, so closing an already frozen order has the effect ``audited``.
    """
    has_new_bill = F.col("has_new_bill").isNotNull()
    effect = (
        F.when(~has_new_bill, "unchanged")
        .when(db.rules.is_billed(), "audited")
        .otherwise("closed")
    )
    status = F.when(has_new_bill, db.rules.billed_status).otherwise(F.col("status"))
    return (
        db.orders.join(
            new_bills.withColumn("has_new_bill", F.lit(True)), "order_id", "left"
        )
        .withColumns(
            {"old_status": F.col("status"), "effect": effect, "status": status}
        )
        .drop("has_new_bill")
    )


def closing(db: Database, new_bills: DataFrame) -> Change:
    """Build the ``Change`` that closes the orders in ``new_bills``. Expects at most one bill per order."""
    billed_ids = new_bills.select("order_id")

    def close_orders(orders: DataFrame) -> DataFrame:
        return compute_closing_effects(
            db.replace(guest_orders=orders), billed_ids
        ).select(*ORDERS.columns)

    return Change(keys=billed_ids, edit=close_orders)


def bill_totals(bills: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``bills`` into ``bill_count`` and ``paid_total`` by order id and any additional ``keys``."""
    grouped = bills.groupBy("order_id", *keys)
    return grouped.agg(
        F.count("*").alias("bill_count"), F.sum("paid_amount").alias("paid_total")
    )


def join_bills_to_waiters(db: Database, bills: DataFrame) -> DataFrame:
    """Add the order's ``waiter`` to each bill, dropping bills with no stored order."""
    return lookup(bills, db.orders.select("order_id", "waiter"), "order_id")


def revenue_by_waiter(db: Database) -> DataFrame:
    """Sum live and archived bills into all-time ``revenue`` per waiter, including unknown ``employee_id`` values."""
    live_bills = join_bills_to_waiters(db, db.bills).select("waiter", "paid_amount")
    bills = live_bills.union(db.archived_revenue.select("waiter", "revenue"))
    return bills.groupBy(F.col("waiter").alias("employee_id")).agg(
        F.sum("paid_amount").alias("revenue")
    )


def make_bills(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Issue one bill per requested order for its exact net total.

    The amount is null if the order has no priced line or no known rate. Writes ``bills`` (in full or as a
    ``patch``), ``rejected_requests`` and ``outcomes``. Returns every request with its outcome.
    """
    db, out = open_run(make_bills, spark, source, out_dir, options=patch_option(patch))
    requests = get_pending_requests(db)
    requested_orders = get_requested_orders(db, requests)
    resolved = materialize(
        resolve_bill_requests(
            requests, requested_orders, issue_bills(db, orders_due(requested_orders))
        )
    )
    is_issued = F.col("outcome") == "issued"
    side_outputs = {
        "rejected_requests": resolved.filter(~is_issued).select(
            "seq", "order_id", "outcome"
        ),
        "outcomes": build_request_outcomes(db, requests, requested_orders),
    }
    write_changes(
        db, out, {BILLS: Change(resolved.filter(is_issued))}, patch, side_outputs
    )
    return resolved


def close_billed_orders(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Set the billed status on every order due for billing, and audit those that were already frozen.

    Writes ``guest_orders`` and ``frauds`` (in full or as a ``patch``) and ``outcomes``, where the requests stay
    ``closed`` until a job issues their bills. Returns every order with its ``effect``.
    """
    db, out = open_run(
        close_billed_orders, spark, source, out_dir, options=patch_option(patch)
    )
    due = orders_due(get_requested_orders(db, get_pending_requests(db))).join(
        db.outcomes, "seq", "left_anti"
    )
    effects = compute_closing_effects(db, due.select("order_id", "actor", "ts"))
    changes = {
        ORDERS: closing(db, due),
        FRAUDS: Change(
            lambda: build_audit_rows(db, get_already_frozen_orders(db, due))
        ),
    }
    outcomes = due.selectExpr("seq", "order_id", "'bill' AS op", "'closed' AS outcome")
    write_changes(db, out, changes, patch, {"outcomes": outcomes})
    return effects.selectExpr(
        "order_id",
        "old_status",
        "status",
        "effect",
        "actor AS closed_by",
        "ts AS closed_at",
    )


def bill_and_rate_staff(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Bill and close the requested orders, then report bill counts and revenue per waiter.

    Writes ``bills``, ``guest_orders`` and ``frauds`` (in full or as a ``patch``) and ``outcomes``. The report is
    computed from the written tables.
    """
    db, out = open_run(
        bill_and_rate_staff, spark, source, out_dir, options=patch_option(patch)
    )
    requests = get_pending_requests(db)
    requested_orders = get_requested_orders(db, requests)
    due = orders_due(requested_orders)
    changes = {
        BILLS: Change(lambda: issue_bills(db, due)),
        ORDERS: closing(db, due),
        FRAUDS: Change(
            lambda: build_audit_rows(db, get_already_frozen_orders(db, due))
        ),
    }
    written = write_changes(
        db,
        out,
        changes,
        patch,
        {"outcomes": build_request_outcomes(db, requests, requested_orders)},
    )
    updated_db = db.replace(**written)
    bills = updated_db.bills.withColumn(
        "is_new", F.col("bill_id") > max_key(db.bills, "bill_id")
    )
    return (
        join_bills_to_waiters(updated_db, bills)
        .groupBy(F.col("waiter").alias("employee_id"))
        .agg(
            F.count_if(~F.col("is_new")).alias("stored_bills"),
            F.count_if("is_new").alias("new_bills"),
            F.sum("paid_amount").alias("revenue"),
        )
        .join(get_employee_names(db), "employee_id")
        .select("employee_id", "full_name", "stored_bills", "new_bills", "revenue")
    )
