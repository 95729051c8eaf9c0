"""Replay of the point-of-sale change log of edits and bill requests, in one batch or incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup
from tillwork.operators.mutations import append_rows
from tillwork.operators.ordering import compute_range_bounds
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.orders.audit_log import append_to_audit_log, build_audit_rows
from tillwork.plans.orders.billing import bill_totals, issue_bills
from tillwork.plans.orders.commands import (
    EFFECTIVE_OUTCOMES,
    ISSUED_OUTCOMES,
    audited_attempts,
    decode_commands,
    evaluate_commands,
    evaluate_pending_commands,
    compute_next_order_state,
    orders_after,
    build_outcome_rows,
    get_pending_changes,
    get_order_flags,
    with_has_bill,
    filter_by_outcome,
)
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.counters import last_used_id
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, FRAUDS, ORDERS, OUTCOMES
from tillwork.sources.scratch import materialize
from tillwork.sources.snapshots import SnapshotStore


def bills_issued_by(
    db: Database,
    judged: DataFrame,
    final_orders: DataFrame,
    after: Column | None = None,
) -> DataFrame:
    """Build the bills for evaluated commands. Uses the final discount card, since no edit applies after a bill."""
    requests = filter_by_outcome(judged, *ISSUED_OUTCOMES).select(
        "order_id", "seq", "ts"
    )
    return issue_bills(
        db,
        requests.join(final_orders.select("order_id", "discount"), "order_id"),
        after,
    )


def prune_to_order_ranges(db: Database, commands: DataFrame) -> Database:
    """Return ``db`` with orders, lines and bills pruned at scan time to the order id ranges in ``commands``."""
    range_filter = build_range_filter(commands, "order_id")
    return db.restricted(
        lambda table, df: df.filter(range_filter) if "order_id" in table.columns else df
    )


def apply_change_log(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Replay edits and bill requests in ``seq`` order, enforcing all order rules.

    Writes ``guest_orders``, ``bills``, ``frauds`` and ``outcomes``, and returns the outcomes.
    """
    db, out = open_run(apply_change_log, spark, source, out_dir)
    evaluated = materialize(evaluate_pending_commands(db))
    orders = out.table("guest_orders").write(orders_after(db.orders, evaluated))
    written = out.write_tables(
        {
            "bills": lambda: append_rows(
                db.bills, bills_issued_by(db, evaluated, orders)
            ),
            "frauds": lambda: append_to_audit_log(
                db, audited_attempts(evaluated, orders)
            ),
            "outcomes": build_outcome_rows(evaluated),
        }
    )
    return written["outcomes"]


def patch_from_change_log(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Replay edits and bill requests like ``apply_change_log``, with I/O proportional to the size of the log.

    Only the ``guest_orders`` files that contain a changed order are rewritten. They are committed atomically
    with the new bills, audit rows and outcomes as one ``patch``; to read it, list ``out_dir`` after the input.
    ``compact_tables`` lays out tables so that few files are rewritten. Returns each changed order with its
    bill totals, read from the patched tables.
    """
    db, out = open_run(patch_from_change_log, spark, source, out_dir)
    commands = materialize(
        decode_commands(db, get_pending_changes(db, "update", "bill"))
    )
    pruned_db = prune_to_order_ranges(db, commands)
    targets = materialize(
        with_has_bill(
            pruned_db,
            pruned_db.orders.join(commands.select("order_id").distinct(), "order_id"),
        )
    )
    evaluated = materialize(
        evaluate_commands(pruned_db, commands, get_order_flags(db, targets))
    )
    orders = materialize(orders_after(targets, evaluated))
    changed_ids = (
        filter_by_outcome(evaluated, *EFFECTIVE_OUTCOMES).select("order_id").distinct()
    )
    changes = {
        ORDERS: Change(keys=changed_ids, edit=lambda df: orders_after(df, evaluated)),
        BILLS: Change(
            lambda: bills_issued_by(
                pruned_db, evaluated, orders, last_used_id(db, BILLS)
            )
        ),
        FRAUDS: Change(
            lambda: build_audit_rows(db, audited_attempts(evaluated, orders))
        ),
        OUTCOMES: Change(evaluated),
    }
    write_changes(db, out, changes, patch=True)
    updated_db = db.after(out.path)
    totals = bill_totals(
        isolated_lookup(updated_db.bills, changed_ids, "order_id", "left_semi")
    )
    return (
        updated_db.orders.join(changed_ids, "order_id")
        .join(totals, "order_id", "left")
        .fillna(0, ["bill_count"])
    )


def bills_from_change_log(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Bill each order using its discount card as of the bill request.

    Writes ``bills`` (in full or as a ``patch``). Returns the new bills with their discount card and request ``seq``.
    """
    db, out = open_run(
        bills_from_change_log, spark, source, out_dir, options=patch_option(patch)
    )
    evaluated = materialize(evaluate_pending_commands(db))
    new_bills = materialize(
        bills_issued_by(db, evaluated, orders_after(db.orders, evaluated))
    )
    write_changes(db, out, {BILLS: Change(new_bills)}, patch)
    return new_bills.drop("bill_id")


def apply_changes_in_increments(
    spark: SparkSession, source: Source, out_dir: Location | None = None, runs: int = 3
) -> DataFrame:
    """Apply the change log to the orders incrementally, in ``runs`` consecutive ranges of ``seq``.

    Each run starts from the latest snapshot in ``order_state`` and reads only commands above its ``seq`` watermark,
    so the job resumes after an interruption and picks up new log entries. A late-arriving command with
    a lower ``seq`` requires a full replay. Returns the current orders with ``has_bill``.
    """
    db, out = open_run(
        apply_changes_in_increments, spark, source, out_dir, incremental=True
    )
    state_store = SnapshotStore(
        out / "order_state", initial=with_has_bill(db, db.orders)
    )
    change_log = get_pending_changes(db, "update", "bill")

    def merge_batch(orders: DataFrame, changes: DataFrame) -> DataFrame:
        return compute_next_order_state(
            orders,
            evaluate_commands(
                db, decode_commands(db, changes), get_order_flags(db, orders)
            ),
        )

    for upper_bound in compute_range_bounds(change_log, F.col("seq"), runs):
        state_store.advance(change_log, "seq", upper_bound, merge_batch)
    return state_store.current()
