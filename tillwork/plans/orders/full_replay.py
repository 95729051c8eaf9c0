"""Replay of all five command types as a single sequence against the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.mutations import delete_keys, move_keys
from tillwork.operators.pruning import transform_prefiltered, prefilter_by_keys
from tillwork.plans.orders.audit_log import build_audit_rows
from tillwork.plans.orders.billing import bill_totals, issue_bills
from tillwork.plans.orders.commands import EDITABLE_COLUMNS, get_pending_changes
from tillwork.plans.orders.lifecycle import (
    get_referenced_ids,
    prepare_commands,
    replay_commands,
    with_stored_state,
)
from tillwork.sources.changes import Change, write_changes
from tillwork.sources.counters import (
    to_counter_rows,
    to_key_row,
    update_counters,
    get_last_allocated_id,
)
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    BILLS,
    COMMANDS,
    FRAUDS,
    ID_COUNTERS,
    LINES,
    ORDERS,
    ORDER_ORIGINS,
    OUTCOMES,
)
from tillwork.sources.scratch import materialize


def replay_all_commands(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Replay inserts, edits, bill requests, deletes and rekeys together, in ``seq`` order.

    Each command sees the effect of all earlier ones: a new order can be edited and billed, a freed id can be
    reused, and an insert fails if a rekey took its id first. An order inherits any orphaned lines and bills
    that reference its new id.

    Writes ``guest_orders``, ``orders_details``, ``bills`` and ``frauds`` (in full or as a ``patch``). Later runs
    resume from ``outcomes``, ``id_counters`` and ``order_origins``. Returns the final orders, each with its
    original id, line count, bill totals and number of audited attempts.
    """
    db, out = open_run(replay_all_commands, spark, source, out_dir, options=(patch,))
    _replay(db, out, patch)
    updated_db = db.after(out.path)
    orders = (
        orders_with_history(updated_db)
        .join(bill_totals(updated_db.bills), "order_id", "left")
        .fillna(0, ["bill_count"])
    )
    return orders.select(
        "order_id",
        "first_id",
        *EDITABLE_COLUMNS,
        "line_count",
        "bill_count",
        "paid_total",
        "audited_count"
    )


def trace_order_commands(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Report the target order and outcome of every command in ``order_commands``.

    Works like ``replay_all_commands`` and writes the same tables, but an insert in this feed may specify its own
    id, so a freed id can be reused for a new order. Explicit ids do not advance the generated id sequence.

    Returns each command with its explicit or generated id, its outcome and its bill amount. The target order
    is identified by its original ``stored_id`` or by the ``opened_seq`` of its insert.
    """
    commands_db = open_database(spark, source).following(COMMANDS)
    db, out = open_run(
        trace_order_commands, spark, commands_db, out_dir, options=(patch,)
    )
    return _replay(db, out, patch)


def orders_with_history(db: Database) -> DataFrame:
    """Return every order with its ``first_id``, ``opened_seq``, ``audited_count`` and ``line_count``."""
    return (
        db.orders.join(db.origins, "order_id", "left")
        .join(
            db.lines.groupBy("order_id").agg(F.count("*").alias("line_count")),
            "order_id",
            "left",
        )
        .withColumn("first_id", F.coalesce("first_id", "order_id"))
        .fillna(0, ["audited_count", "line_count"])
    )


def _replay(db: Database, out: Folder, patch: bool) -> DataFrame:
    pending = get_pending_changes(db)
    if db.feed is not COMMANDS:
        pending = pending.withColumn(
            "order_id", F.when(F.col("op") != "insert", F.col("order_id"))
        )
    commands, last_id = prepare_commands(db, pending, get_last_allocated_id(db, ORDERS))
    replay = replay_commands(
        db,
        commands,
        materialize(with_stored_state(db, materialize(get_referenced_ids(commands)))),
    )
    effects = replay.changed_ids(), replay.line_moves(), replay.orders_due()
    changed, key_mapping, due = run_concurrently(
        db.spark, *(partial(materialize, df) for df in effects)
    )
    changed_ids = changed.select("order_id")
    upserts = changed.filter("held")
    delete_changed = partial(delete_keys, keys=changed_ids, key="order_id")
    rekey = partial(move_keys, moves=key_mapping, key="order_id")
    billable_lines = prefilter_by_keys(
        db.lines,
        key_mapping.select("order_id").union(due.select("order_id")),
        "order_id",
    )
    bills = materialize(
        issue_bills(db.replace(orders_details=rekey(billable_lines)), due)
    )
    has_history = F.expr(
        "first_id != order_id OR opened_seq IS NOT NULL OR audited_count > 0"
    )
    changes = {
        ORDERS: Change(upserts, changed_ids, delete_changed),
        ORDER_ORIGINS: Change(upserts.filter(has_history), changed_ids, delete_changed),
        LINES: Change(
            keys=key_mapping.select("order_id"),
            edit=lambda lines: transform_prefiltered(
                lines, key_mapping, "order_id", rekey
            ),
        ),
        BILLS: Change(bills),
        FRAUDS: Change(lambda: build_audit_rows(db, replay.attempts())),
    }
    counter_rows = to_counter_rows(ORDERS, to_key_row(db, ORDERS, last_id))
    side_outputs = {
        OUTCOMES.name: replay.trace(bills),
        ID_COUNTERS.name: update_counters(db, counter_rows),
    }
    return write_changes(db, out, changes, patch, side_outputs)[OUTCOMES.name]
