"""Order deletes and rekeys. Both cascade to order lines and are rejected if the order has a bill."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup
from tillwork.operators.mutations import change_keys, delete_keys
from tillwork.plans.orders.audit_log import build_audit_rows
from tillwork.plans.orders.commands import (
    get_pending_changes,
    with_has_bill,
    with_late_flag,
)
from tillwork.plans.orders.pricing import count_order_lines
from tillwork.plans.orders.succession import cascading
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.database import Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import FRAUDS
from tillwork.sources.scratch import materialize


def cascade_delete(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Delete orders and their lines, rejecting deletes of orders that have a bill.

    Writes ``guest_orders`` and ``orders_details`` (in full or as a ``patch``) and ``outcomes``. Returns each
    command's outcome and the number of lines it removed.
    """
    db, out = open_run(
        cascade_delete, spark, source, out_dir, options=patch_option(patch)
    )
    commands = get_pending_changes(db, "delete").select("seq", "order_id")
    first_commands = commands.groupBy("order_id").agg(F.min("seq").alias("first_seq"))
    targets = materialize(
        with_has_bill(db, first_commands.join(db.orders, "order_id", "left_semi"))
    )
    to_delete = targets.filter(~F.col("has_bill"))

    is_deleted = ~F.col("has_bill") & (F.col("seq") == F.col("first_seq"))
    targets_with_counts = targets.join(
        count_order_lines(db, to_delete, "lines"), "order_id", "left"
    )
    outcomes = isolated_lookup(
        commands.distinct(), targets_with_counts, "order_id", "left"
    ).select(
        "seq",
        "order_id",
        F.lit("delete").alias("op"),
        F.when(is_deleted, "deleted")
        .when(F.col("has_bill"), "refused")
        .otherwise("no_order")
        .alias("outcome"),
        F.coalesce(F.when(is_deleted, F.col("lines")), F.lit(0)).alias("lines_removed"),
    )
    apply_deletes = partial(delete_keys, keys=to_delete, key="order_id")
    written = write_changes(
        db, out, cascading(db, to_delete, apply_deletes), patch, {"outcomes": outcomes}
    )
    return written["outcomes"].drop("op")


def cascade_rekey(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Rekey orders and their lines with a single key mapping, keeping order ids unique.

    All commands are evaluated against the stored tables: only the first command per order counts, and a stored
    id stays unavailable even if its order is rekeyed. Writes ``guest_orders``, ``orders_details`` and ``frauds``
    (in full or as a ``patch``) and ``outcomes``. Returns each command's outcome and the number of lines it moved.
    """
    db, out = open_run(
        cascade_rekey, spark, source, out_dir, options=patch_option(patch)
    )
    commands = with_late_flag(db, get_pending_changes(db, "rekey"))
    first_by_seq = F.min(F.struct("seq", "new_order_id", "ts", "actor", "late"))
    first_commands = (
        commands.groupBy("order_id")
        .agg(first_by_seq.alias("first"))
        .select("order_id", "first.*")
    )
    skip_reason = (
        F.when(F.col("late"), "late")
        .when(db.rules.is_billed(), "blocked")
        .when(F.col("new_order_id").isNull(), "null_key")
        .when(F.col("new_order_id") == F.col("order_id"), "unchanged")
        .when(F.col("has_bill"), "refused")
    )
    targets = materialize(
        with_has_bill(db, first_commands.join(db.orders, "order_id")).withColumn(
            "obstacle", skip_reason
        )
    )
    key_mapping = materialize(
        targets.filter(F.col("obstacle").isNull())
        .groupBy("new_order_id")
        .agg(F.min_by("order_id", "seq").alias("order_id"))
        .join(
            db.orders.select(F.col("order_id").alias("new_order_id")),
            "new_order_id",
            "left_anti",
        )
        .select("order_id", "new_order_id")
    )
    blocked_attempts = targets.filter(F.col("obstacle") == "blocked").withColumn(
        "order_id", F.col("new_order_id")
    )

    order_outcomes = (
        targets.select("order_id", F.col("seq").alias("first_seq"), "obstacle")
        .join(
            key_mapping.select("order_id", F.lit("moved").alias("success")),
            "order_id",
            "left",
        )
        .join(count_order_lines(db, key_mapping, "lines"), "order_id", "left")
    )
    is_first = F.col("seq") == F.col("first_seq")
    outcome = F.when(is_first, F.coalesce("obstacle", "success", F.lit("taken"))).when(
        ~is_first, "repeated"
    )
    distinct_commands = commands.select("seq", "order_id", "new_order_id").distinct()
    outcomes = isolated_lookup(
        distinct_commands, order_outcomes, "order_id", "left"
    ).select(
        "seq",
        "order_id",
        F.lit("rekey").alias("op"),
        "new_order_id",
        outcome.otherwise("no_order").alias("outcome"),
        F.coalesce(F.when(is_first, F.col("lines")), F.lit(0)).alias("lines_moved"),
    )
    rekey = partial(change_keys, mapping=key_mapping, key="order_id")
    changes = {
        **cascading(db, key_mapping, rekey),
        FRAUDS: Change(lambda: build_audit_rows(db, blocked_attempts)),
    }
    return write_changes(db, out, changes, patch, {"outcomes": outcomes})[
        "outcomes"
    ].drop("op")
