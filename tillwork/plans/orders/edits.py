"""Jobs that merge edits into orders, with and without blocking edits to billed orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.mutations import update_by_key
from tillwork.plans.orders.audit_log import build_audit_rows
from tillwork.plans.orders.commands import (
    EDITABLE_COLUMNS,
    get_attempts_on_stored_orders,
    evaluate_pending_edits,
    orders_after,
    build_outcome_rows,
    read_commands,
    filter_by_outcome,
)
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.database import Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import FRAUDS, ORDERS
from tillwork.sources.scratch import materialize


def keyed_update(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Merge edits into orders without enforcing the order rules, using last-write-wins per column.

    Writes ``guest_orders`` (in full or as a ``patch``). Returns the merged orders with a ``changed`` flag.
    """
    db, out = open_run(
        keyed_update, spark, source, out_dir, options=patch_option(patch)
    )
    values = F.struct(*EDITABLE_COLUMNS)
    merge = partial(
        update_by_key,
        changes=read_commands(db, "update"),
        key="order_id",
        columns=EDITABLE_COLUMNS,
    )
    merged = merge(db.orders.withColumn("stored", values)).withColumn(
        "changed", values != F.col("stored")
    )
    write_changes(
        db,
        out,
        {ORDERS: Change(keys=merged.filter("changed").select("order_id"), edit=merge)},
        patch,
    )
    return merged.drop("stored")


def guard_updates(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Apply edits in ``seq`` order, rejecting invalid edits and all edits to already billed orders.

    Writes ``guest_orders`` (in full or as a ``patch``), ``refused_updates`` and ``outcomes``. Blocked edits are
    left out of ``outcomes`` until they are audited. Returns the final orders with edit counts by outcome.
    """
    db, out = open_run(
        guard_updates, spark, source, out_dir, options=patch_option(patch)
    )
    evaluated = materialize(evaluate_pending_edits(db))
    updated_ids = filter_by_outcome(evaluated, "applied").select("order_id")
    side_outputs = {
        "refused_updates": filter_by_outcome(
            evaluated, "blocked", "invalid", "late"
        ).drop("op", "new_order_id"),
        "outcomes": build_outcome_rows(evaluated.filter(F.col("outcome") != "blocked")),
    }
    changes = {
        ORDERS: Change(keys=updated_ids, edit=partial(orders_after, judged=evaluated))
    }
    written = write_changes(db, out, changes, patch, side_outputs)
    conditions = {
        f"{outcome}_count": F.col("outcome") == outcome
        for outcome in ("applied", "blocked", "invalid")
    }
    outcome_counts = evaluated.groupBy("order_id").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return (
        written["guest_orders"]
        .join(outcome_counts, "order_id", "left")
        .fillna(0, list(conditions))
    )


def audit_blocked(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Log every edit to a billed order with its actor, timestamp and full attempted row.

    Writes ``frauds`` (in full or as a ``patch``) and the ``outcomes`` of the logged edits. Returns all of ``frauds``.
    """
    db, out = open_run(
        audit_blocked, spark, source, out_dir, options=patch_option(patch)
    )
    evaluated = materialize(evaluate_pending_edits(db))
    changes = {
        FRAUDS: Change(
            lambda: build_audit_rows(db, get_attempts_on_stored_orders(db, evaluated))
        )
    }
    return write_changes(
        db,
        out,
        changes,
        patch,
        {"outcomes": build_outcome_rows(filter_by_outcome(evaluated, "blocked"))},
    )["frauds"]
