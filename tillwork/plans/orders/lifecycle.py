"""Replay of all five command types, for a full change log or a single streaming micro-batch.

Ids can be reassigned, so the replay tracks *orders*. It resolves which order holds each id over time, maps every
command to its target order, and then evaluates edits and bill requests exactly as if no id had ever changed. Only
the ids referenced by the commands are processed.

An order's *surrogate key* is the ``seq`` of its first command: its insert or, for a stored order, the first command
that targets its id. That command finds the id occupied, so it cannot create another order with the same key.

Orphaned lines and bills attach to the first order that takes their id. The lines then follow that order through
rekeys, while a bill pins the order to the id permanently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup, union_all
from tillwork.operators.ordering import OrderedScan, max_aggregate, number_rows
from tillwork.operators.pruning import prefilter_by_keys
from tillwork.plans.orders.admission import validate_new_orders
from tillwork.plans.orders.commands import (
    MUTATING_OUTCOMES,
    AUDITED_OUTCOMES,
    EDITABLE_COLUMNS,
    ISSUED_OUTCOMES,
    audited_attempts,
    check_commands,
    decode_commands,
    evaluate_checked_commands,
    compute_next_order_state,
    get_order_flags,
    with_has_bill,
    filter_by_outcome,
)
from tillwork.plans.orders.succession import (
    BILLED,
    FROZEN,
    MOVABLE,
    VACANT,
    build_rekey_steps,
    resolve_order_steps,
)
from tillwork.sources.database import Database
from tillwork.sources.folders import run_concurrently
from tillwork.sources.scratch import materialize

KNOWN_OPS = ("insert", "update", "bill", "delete", "rekey")

# A command has a null tenure, so it sorts before the ownership change that it causes.
_BY_NAMED_ID = OrderedScan(["seq", "tenure"], within=["named_id"])


@dataclass(frozen=True)
class ReplayResult:
    """The evaluated commands (``judged``) and their target ``orders``, both with the surrogate key as ``order_id``.

    ``succeeded`` holds the steps that assigned an id to an order, released it, or changed whether the order may move.
    """

    judged: DataFrame
    orders: DataFrame
    succeeded: DataFrame

    def changed_ids(self) -> DataFrame:
        """Return each id with a mutating or audited command, its ``last_seq``, and its current order if ``held``."""
        both_ids = F.array(
            "named_id", F.when(F.col("outcome") == "moved", F.col("new_order_id"))
        )
        events = filter_by_outcome(
            self.judged, *MUTATING_OUTCOMES, *AUDITED_OUTCOMES
        ).select("seq", F.explode(both_ids).alias("order_id"))
        affected_ids = (
            events.dropna().groupBy("order_id").agg(F.max("seq").alias("last_seq"))
        )
        remaining_orders = self.orders.dropna(subset=["final_id"]).withColumn(
            "order_id", F.col("final_id")
        )
        id_states = affected_ids.join(
            remaining_orders.withColumn("held", F.lit(True)), "order_id", "left"
        )
        return id_states.fillna(False, ["held", "has_bill"])

    def line_moves(self) -> DataFrame:
        """Map the ``order_id`` of rekeyed or deleted lines to their ``final_id``, which is null if deleted."""
        stored = self.orders.filter("stored").selectExpr(
            "start_id AS to_id", "final_id"
        )
        first_holders = self.succeeded.filter("first_there").selectExpr(
            "to_id", "holder AS order_id"
        )
        owners = union_all(
            [
                stored,
                lookup(
                    first_holders,
                    self.orders.select("order_id", "final_id"),
                    "order_id",
                ),
            ]
        )
        return owners.filter("NOT to_id <=> final_id").selectExpr(
            "to_id AS order_id", "final_id"
        )

    def orders_due(self) -> DataFrame:
        """Return the requests to bill. Billing locks an order's id, card and lines, so their final values apply."""
        requests = filter_by_outcome(self.judged, *ISSUED_OUTCOMES).select(
            "order_id", "seq", "ts"
        )
        return requests.join(self.orders, "order_id").selectExpr(
            "final_id AS order_id", "seq", "ts", "discount"
        )

    def attempts(self) -> DataFrame:
        """Return the row that each audited command tried to write, under the id that it would have had."""
        attempted_id = F.when(F.col("op") == "rekey", F.col("new_order_id")).otherwise(
            F.col("named_id")
        )
        return audited_attempts(self.judged, self.orders).withColumn(
            "order_id", attempted_id
        )

    def trace(self, new_bills: DataFrame) -> DataFrame:
        """Return every command with its outcome, its order's ``stored_id`` or ``opened_seq``, and its bill amount."""
        origins = self.orders.selectExpr(
            "order_id", "nvl2(opened_seq, NULL, first_id) AS stored_id", "opened_seq"
        )
        with_origins = lookup(self.judged, origins, "order_id", "left")
        return with_origins.join(
            new_bills.select("seq", "paid_amount"), "seq", "left"
        ).selectExpr(
            "seq",
            "op",
            "named_id AS order_id",
            "outcome",
            "stored_id",
            "opened_seq",
            "paid_amount",
        )


def prepare_commands(
    db: Database, changes: DataFrame, last_id: int
) -> tuple[DataFrame, int]:
    """Deduplicate ``changes`` and validate each in isolation. Return the commands and the last allocated id.

    Inserts without an ``order_id`` are allocated one after ``last_id``, in ``seq`` order, even if they are rejected.
    """
    decoded = decode_commands(db, changes)
    is_insert = F.col("op") == "insert"
    inserts = validate_new_orders(
        db, decoded.filter(is_insert), "op", "order_id"
    ).withColumnRenamed("outcome", "admission")
    checked = union_all(
        [check_commands(db, decoded.filter(~is_insert)), inserts.distinct()]
    )
    is_valid_update = F.col("valid") & (F.col("op") == "update")
    commands = materialize(
        checked.withColumn("valid", is_valid_update).fillna(False, ["late"])
    )
    needs_id = is_insert & F.isnull("order_id")
    numbered = number_rows(commands.filter(needs_id), ["seq"], "order_id", last_id)
    return commands.filter(~needs_id).unionByName(numbered), last_id + numbered.count()


def get_referenced_ids(commands: DataFrame) -> DataFrame:
    """Return each ``order_id`` referenced by prepared commands, with ``hands`` set if its owner could change.

    ``first_seq`` is the first command that targets the id, and is null for an id that is only a rekey destination.
    """
    op = F.col("op")
    stacked_ids = F.expr(
        "stack(2, order_id, seq, if(op = 'rekey', new_order_id, NULL), NULL)"
    ).alias("order_id", "seq")
    references = (
        commands.filter(op.isin(*KNOWN_OPS))
        .select(stacked_ids, "op")
        .dropna(subset=["order_id"])
    )
    may_change_owner = F.bool_or(op.isin("insert", "delete", "rekey"))
    return references.groupBy("order_id").agg(
        may_change_owner.alias("hands"), F.min("seq").alias("first_seq")
    )


def with_stored_state(db: Database, referenced_ids: DataFrame) -> DataFrame:
    """Add the ``has_bill`` and ``held`` flags and the stored order, if any, to each of ``referenced_ids``."""
    orders, bills, origins = (
        prefilter_by_keys(df, referenced_ids, "order_id")
        for df in (db.orders, db.bills, db.origins)
    )
    stored_orders = orders.join(origins, "order_id", "left").withColumns(
        {"held": F.lit(True), "first_id": F.coalesce("first_id", "order_id")}
    )
    id_states = referenced_ids.join(stored_orders, "order_id", "left").fillna(
        {"held": False, "audited_count": 0}
    )
    return with_has_bill(db.replace(bills=bills), id_states)


def replay_commands(
    db: Database, commands: DataFrame, id_states: DataFrame
) -> ReplayResult:
    """Replay prepared ``commands`` in ``seq`` order from ``id_states``, a materialized ``with_stored_state`` result."""
    id_states = id_states.withColumn(
        "resident", F.when(F.col("held"), F.col("first_seq"))
    )
    id_lookup = id_states.select(
        "order_id", "hands", "resident", F.col("has_bill").alias("at_bill")
    )
    enriched = materialize(
        lookup(commands, id_lookup, "order_id", "left").fillna(False, ["hands"])
    )
    succeeded = materialize(
        resolve_order_steps(
            db, _steps(db, enriched.filter("NOT late")), id_states.filter("hands")
        )
    )
    initial_orders, resolved = run_concurrently(
        db.spark,
        lambda: materialize(_get_affected_orders(enriched, id_states, succeeded)),
        lambda: _resolve_target_orders(
            enriched.withColumnRenamed("order_id", "named_id"), succeeded
        ),
    )
    evaluated = evaluate_checked_commands(
        db, resolved, get_order_flags(db, initial_orders)
    ).withColumn("outcome", _final_outcome())
    inserted_key = F.when(F.col("done"), F.col("seq"))
    target_key = F.when(F.col("op") == "insert", inserted_key).when(
        F.col("op").isin(*KNOWN_OPS), F.col("order_id")
    )
    evaluated = materialize(
        evaluated.withColumn("order_id", target_key).drop(
            "valid", "late", "admission", "at_bill", "done"
        )
    )

    audit_counts = (
        filter_by_outcome(evaluated, *AUDITED_OUTCOMES)
        .groupBy("order_id")
        .agg(F.count("*").alias("audits"))
    )
    orders = compute_next_order_state(initial_orders, evaluated).join(
        audit_counts, "order_id", "left"
    )
    orders = orders.withColumn(
        "audited_count", F.expr("audited_count + coalesce(audits, 0)")
    ).drop("audits")
    return ReplayResult(evaluated, materialize(orders), succeeded)


def _steps(db: Database, commands: DataFrame) -> DataFrame:
    """Build steps from commands that move an order or affect whether it can move, for ids whose owner may change."""
    op = F.col("op")
    freezes_order = F.col("valid") & db.rules.is_billed()
    in_place_steps = commands.filter(
        F.col("hands") & (op.isin("bill", "delete") | freezes_order)
    ).select(
        "seq",
        F.col("order_id").alias("from_id"),
        F.when(freezes_order, FROZEN).otherwise(BILLED).alias("needs_below"),
        F.when(freezes_order, FROZEN)
        .when(op == "bill", BILLED)
        .otherwise(VACANT)
        .alias("leaves"),
    )
    initial_state = F.when(db.rules.is_billed(), FROZEN).otherwise(MOVABLE)
    inserts = commands.filter(F.col("admission") == "admitted")
    insert_steps = inserts.select(
        "seq", F.col("order_id").alias("to_id"), initial_state.alias("arrives")
    )
    return union_all(
        [
            build_rekey_steps(db, commands.filter(op == "rekey")),
            in_place_steps,
            insert_steps,
        ]
    )


def _get_affected_orders(
    commands: DataFrame, id_states: DataFrame, succeeded: DataFrame
) -> DataFrame:
    """Return the initial state of stored and inserted orders, with their ``final_id``, which is null if deleted.

    An order that moves to an id with an orphaned bill cannot have had an earlier bill request, or it could not have
    moved. It is therefore safe to treat that bill as the order's from the start.
    """
    start_id = F.col("order_id").alias("start_id")
    seq = F.col("seq")
    history_columns = ("has_bill", "first_id", "opened_seq", "audited_count")
    stored_orders = id_states.dropna(subset=["resident"]).select(
        F.col("resident").alias("order_id"),
        start_id,
        *EDITABLE_COLUMNS,
        *history_columns,
        F.lit(True).alias("stored")
    )
    successful_inserts = commands.filter(F.col("op") == "insert").join(
        succeeded, "seq", "left_semi"
    )
    new_orders = successful_inserts.select(
        seq.alias("order_id"),
        start_id,
        *EDITABLE_COLUMNS,
        F.col("order_id").alias("first_id"),
        seq.alias("opened_seq")
    )
    final_states = succeeded.groupBy(F.col("holder").alias("order_id")).agg(
        F.max_by("to_id", F.when(F.isnotnull("to_id"), seq)).alias("last_id"),
        F.bool_or(F.col("vacates") & F.isnull("to_id")).alias("deleted"),
        F.bool_or("meets_bill").alias("meets_bill"),
    )
    derived_columns = {
        "final_id": F.expr("if(deleted, NULL, coalesce(last_id, start_id))"),
        "has_bill": F.expr("has_bill IS TRUE OR meets_bill IS TRUE"),
    }
    orders = (
        union_all([stored_orders, new_orders])
        .join(final_states, "order_id", "left")
        .withColumns(derived_columns)
    )
    return orders.fillna(0, ["audited_count"]).drop("last_id", "deleted", "meets_bill")


def _resolve_target_orders(commands: DataFrame, succeeded: DataFrame) -> DataFrame:
    """Add to each command the order that held its ``named_id`` at the time, and whether its step was ``done``.

    Only commands on ids whose owner may change need an as-of lookup against the ownership history. A command with
    no matching order is keyed by its own ``seq``, which is an order's surrogate key only if the command creates one.
    """
    unresolved = commands.filter("hands")
    stacked_holders = F.expr(
        "stack(2, if(vacates, from_id, NULL), NULL, to_id, holder)"
    ).alias("named_id", "holder")
    ownership_changes = succeeded.select("seq", stacked_holders).dropna(
        subset=["named_id"]
    )
    ownership_changes = ownership_changes.select(
        "named_id", "seq", F.struct("seq", "holder").alias("tenure")
    )
    timeline = _BY_NAMED_ID.slice(
        union_all([unresolved.select("named_id", "seq"), ownership_changes])
    )
    scanned = _BY_NAMED_ID.before(timeline, latest=max_aggregate("tenure"))
    latest_holders = scanned.filter("tenure IS NULL AND latest IS NOT NULL").select(
        "seq", "latest"
    )
    resolved = unresolved.join(latest_holders, "seq", "left").join(
        succeeded.selectExpr("seq", "true AS done"), "seq", "left"
    )
    resolved = resolved.withColumn(
        "resident", F.expr("nvl2(latest, latest.holder, resident)")
    ).drop("latest")
    all_commands = union_all(
        [commands.filter("NOT hands"), materialize(resolved)]
    ).fillna(False, ["done"])
    return all_commands.withColumn("order_id", F.coalesce("resident", "seq")).drop(
        "hands", "resident"
    )


def _final_outcome() -> Column:
    """Derive the final outcome from the guard's, which treats every command as an edit.

    The guard's outcome is kept for edits, bill requests and rekeys of frozen orders.
    """
    op = F.col("op")
    guard_outcome = F.col("outcome")
    done = F.col("done")
    admission = F.col("admission")
    new_id = F.col("new_order_id")
    return (
        F.when(~op.isin(*KNOWN_OPS), "ignored")
        .when(F.col("late"), "late")
        .when(
            (op == "insert")
            & ~done
            & (admission != "wrong_role")
            & (guard_outcome != "no_order"),
            "taken",
        )
        .when(op == "insert", admission)
        .when(guard_outcome == "no_order", guard_outcome)
        .when(op == "delete", F.when(done, "deleted").otherwise("refused"))
        .when((op != "rekey") | (guard_outcome == "blocked"), guard_outcome)
        .when(new_id.isNull(), "null_key")
        .when(new_id == F.col("named_id"), "unchanged")
        .when(F.col("at_bill"), "refused")
        .when(done, "moved")
        .otherwise("taken")
    )
