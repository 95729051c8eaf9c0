"""Set-based evaluation of point-of-sale edits and bill requests, equivalent to processing them sequentially.

An order is frozen permanently by its first bill or by the first valid edit that sets the billed status.
Both cutoffs are a minimum ``seq`` over the order's commands, and every outcome follows from comparing a
command's ``seq`` with them. Replaying a log therefore takes an aggregation and a join, and even a skewed
order with millions of commands is aggregated in parallel.

Jobs record processed commands in ``outcomes`` so that later jobs skip them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import flag_key_exists, isolated_lookup
from tillwork.operators.mutations import assignment_flag, update_by_key
from tillwork.sources.database import Database
from tillwork.sources.schema import OUTCOMES

EDITABLE_COLUMNS = ("waiter", "order_date", "discount", "status")

EFFECTIVE_OUTCOMES = ("applied", "issued")
ISSUED_OUTCOMES = ("issued", "issued_audited")
AUDITED_OUTCOMES = ("blocked", "issued_audited")
# Outcomes that change an order's values or which order an id refers to.
MUTATING_OUTCOMES = (*EFFECTIVE_OUTCOMES, "closed", "admitted", "moved", "deleted")


def decode_commands(db: Database, changes: DataFrame) -> DataFrame:
    """Decode change feed rows, adding a ``sets_<column>`` flag per editable column and nulling unassigned columns.

    A bill request is decoded as an edit that assigns the billed status.
    """
    is_write = F.col("op").isin("insert", "update")
    is_bill = F.col("op") == "bill"
    is_assigned = {
        name: (is_write & F.array_contains("set_cols", name)).eqNullSafe(True)
        for name in EDITABLE_COLUMNS
    }
    values = {name: F.when(is_assigned[name], F.col(name)) for name in EDITABLE_COLUMNS}
    is_assigned["status"] |= is_bill
    values["status"] = values["status"].when(is_bill, db.rules.billed_status)
    return changes.select(
        "seq",
        "ts",
        "actor",
        "op",
        "order_id",
        "new_order_id",
        *(flag.alias(f"sets_{name}") for name, flag in is_assigned.items()),
        *(value.alias(name) for name, value in values.items()),
    )


def get_pending_changes(db: Database, *ops: str) -> DataFrame:
    """Return change feed rows with no recorded outcome, including duplicates, optionally filtered to ``ops``."""
    changes = db.changes.filter(F.col("op").isin(*ops)) if ops else db.changes
    return changes.join(db.outcomes, "seq", "left_anti")


def read_commands(db: Database, *ops: str) -> DataFrame:
    """Return the decoded pending commands for ``ops``, including duplicate deliveries."""
    return decode_commands(db, get_pending_changes(db, *ops))


def with_valid_flag(db: Database, commands: DataFrame) -> DataFrame:
    """Add ``valid``: an assigned waiter must be an employee, and an assigned discount card must exist or be null."""
    checked = flag_key_exists(
        commands,
        "waiter",
        db.employees.select("employee_id"),
        "known_waiter",
        row_id="seq",
    )
    checked = flag_key_exists(
        checked,
        "discount",
        db.discounts.select("discount_id"),
        "known_card",
        row_id="seq",
    )
    is_valid = (~assignment_flag("waiter") | F.col("known_waiter")) & (
        F.col("discount").isNull() | F.col("known_card")
    )
    return checked.withColumn("valid", is_valid).drop("known_waiter", "known_card")


def with_late_flag(db: Database, commands: DataFrame) -> DataFrame:
    """Add ``late``: true for an edit or rekey whose order was modified at a higher ``seq`` in a previous run.

    Applying it would overwrite the newer change, or be wrongly audited although the order was open when it was sent.
    """
    last_modified = (
        filter_by_outcome(db.outcomes, *MUTATING_OUTCOMES)
        .groupBy("order_id")
        .agg(F.max("seq").alias("altered_at"))
    )
    is_late = (
        F.col("op").isin("update", "rekey") & (F.col("seq") < F.col("altered_at"))
    ).eqNullSafe(True)
    return (
        isolated_lookup(commands, last_modified, "order_id", "left")
        .withColumn("late", is_late)
        .drop("altered_at")
    )


def check_commands(db: Database, commands: DataFrame) -> DataFrame:
    """Add the ``valid`` and ``late`` flags and deduplicate commands by ``seq``."""
    checked = with_late_flag(db, with_valid_flag(db, commands))
    # Pack the columns into one struct so that all downstream consumers get the same subplan and share one scan.
    return (
        checked.groupBy("seq")
        .agg(F.any_value(F.struct(*checked.columns)).alias("command"))
        .select("command.*")
    )


def with_has_bill(db: Database, orders: DataFrame) -> DataFrame:
    """Add ``has_bill``. It is independent of the status, which can be set manually."""
    billed_orders = db.bills.groupBy("order_id").agg(F.lit(True).alias("has_bill"))
    return orders.join(billed_orders, "order_id", "left").fillna(False, ["has_bill"])


def get_order_flags(db: Database, orders: DataFrame) -> DataFrame:
    """Return the ``frozen`` and ``has_bill`` flags used to evaluate commands. ``orders`` must include ``has_bill``."""
    return orders.select("order_id", db.rules.is_billed().alias("frozen"), "has_bill")


def evaluate_commands(
    db: Database, commands: DataFrame, order_flags: DataFrame
) -> DataFrame:
    """Deduplicate commands and add each ``outcome``, as if they ran in ``seq`` order starting from ``order_flags``.

    * ``no_order``: the order is null or unknown.
    * A bill request is a ``duplicate`` if the order has a bill, ``issued_audited`` if the order was
      frozen without one, and otherwise ``issued``, which freezes the order.
    * An edit is ``blocked`` if the order is frozen, even if the edit is invalid or a no-op.
      Otherwise it is ``invalid`` or ``applied``. A ``late`` edit has no effect and is not audited.
    """
    return evaluate_checked_commands(
        db, check_commands(db, commands), order_flags
    ).drop("valid", "late")


def evaluate_checked_commands(
    db: Database, checked: DataFrame, order_flags: DataFrame
) -> DataFrame:
    """Like ``evaluate_commands``, but takes the output of ``check_commands``. ``order_id`` may have any type."""
    seq = F.col("seq")
    is_bill = F.col("op") == "bill"
    is_on_time = ~F.col("late")
    freeze_cutoffs = (
        checked.groupBy("order_id")
        .agg(
            F.min(F.when(is_on_time & is_bill, seq)).alias("first_request"),
            F.min(
                F.when(
                    is_on_time & ~is_bill & F.col("valid") & db.rules.is_billed(), seq
                )
            ).alias("closed_by_hand"),
        )
        .join(order_flags, "order_id")
        .select(
            "order_id",
            "frozen",
            "closed_by_hand",
            F.when(~F.col("has_bill"), F.col("first_request")).alias("issued"),
        )
    )
    is_frozen = F.col("frozen") | (seq > F.least("issued", "closed_by_hand"))
    outcome = (
        F.when(F.col("frozen").isNull(), "no_order")
        .when(F.col("late"), "late")
        .when(is_bill & ~seq.eqNullSafe(F.col("issued")), "duplicate")
        .when(is_bill & is_frozen, "issued_audited")
        .when(is_bill, "issued")
        .when(is_frozen, "blocked")
        .when(F.col("valid"), "applied")
        .otherwise("invalid")
    )
    commands_with_cutoffs = isolated_lookup(checked, freeze_cutoffs, "order_id", "left")
    return commands_with_cutoffs.select(*checked.columns, outcome.alias("outcome"))


def evaluate_pending_edits(db: Database) -> DataFrame:
    """Return deduplicated pending edits with their outcomes, ignoring bill requests."""
    order_flags = get_order_flags(db, db.orders.withColumn("has_bill", F.lit(False)))
    return evaluate_commands(db, read_commands(db, "update"), order_flags)


def evaluate_pending_commands(db: Database) -> DataFrame:
    """Return deduplicated pending edits and bill requests with their outcomes."""
    order_flags = get_order_flags(db, with_has_bill(db, db.orders))
    return evaluate_commands(db, read_commands(db, "update", "bill"), order_flags)


def filter_by_outcome(judged: DataFrame, *outcomes: str) -> DataFrame:
    """Return the commands whose outcome is in ``outcomes``."""
    return judged.filter(F.col("outcome").isin(*outcomes))


def build_outcome_rows(judged: DataFrame) -> DataFrame:
    """Build the ``outcomes`` rows that mark commands as processed."""
    return judged.select(*OUTCOMES.columns)


def orders_after(orders: DataFrame, judged: DataFrame) -> DataFrame:
    """Merge the commands that took effect into ``orders``."""
    return update_by_key(
        orders,
        filter_by_outcome(judged, *EFFECTIVE_OUTCOMES),
        "order_id",
        EDITABLE_COLUMNS,
    )


def compute_next_order_state(orders: DataFrame, judged: DataFrame) -> DataFrame:
    """Like ``orders_after``, but also updates ``has_bill``, giving the full starting state for the next batch."""
    effective_commands = filter_by_outcome(
        judged, "applied", *ISSUED_OUTCOMES
    ).withColumns({"sets_has_bill": F.col("op") == "bill", "has_bill": F.lit(True)})
    return update_by_key(
        orders, effective_commands, "order_id", (*EDITABLE_COLUMNS, "has_bill")
    )


def build_attempted_rows(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the full row each command tried to write, filling unassigned columns from its order."""
    stored = orders.select(
        "order_id", *(F.col(name).alias(f"stored_{name}") for name in EDITABLE_COLUMNS)
    )
    attempted = {
        name: F.when(assignment_flag(name), F.col(name)).otherwise(
            F.col(f"stored_{name}")
        )
        for name in EDITABLE_COLUMNS
    }
    return (
        isolated_lookup(commands, stored, "order_id")
        .withColumns(attempted)
        .select(*commands.columns)
    )


def audited_attempts(judged: DataFrame, final_orders: DataFrame) -> DataFrame:
    """Return the row each audited command tried to write. The order was already frozen, so its final state applies."""
    return build_attempted_rows(
        filter_by_outcome(judged, *AUDITED_OUTCOMES), final_orders
    )


def get_attempts_on_stored_orders(db: Database, judged: DataFrame) -> DataFrame:
    """Like ``audited_attempts``, but derives the final state from the stored orders, for audited orders only."""
    audited_ids = (
        filter_by_outcome(judged, *AUDITED_OUTCOMES).select("order_id").distinct()
    )
    return audited_attempts(
        judged, orders_after(db.orders.join(audited_ids, "order_id"), judged)
    )
