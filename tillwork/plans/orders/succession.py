"""Resolves which order holds each id as commands release and claim ids in sequence."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.chains import aggregate_ancestors
from tillwork.operators.joins import flag_key_exists, isolated_lookup
from tillwork.operators.mutations import change_keys, delete_keys
from tillwork.operators.sequences import resolve_steps
from tillwork.plans.orders.commands import (
    build_outcome_rows,
    get_pending_changes,
    with_has_bill,
)
from tillwork.plans.orders.pricing import count_order_lines, get_order_lines
from tillwork.sources.changes import Change, Changes, patch_option, write_changes
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import LINES, ORDERS, ORDER_ORIGINS
from tillwork.sources.scratch import materialize

# The state of an id. A frozen order cannot be rekeyed, and one with a bill cannot be deleted either.
MOVABLE, FROZEN, BILLED, VACANT = range(4)


def resolve_order_steps(
    db: Database, steps: DataFrame, id_states: DataFrame | None = None
) -> DataFrame:
    """Return the steps that succeed when run in ``seq`` order, each with its order as ``holder``.

    A step applies to the order at ``from_id`` if that id's state is below ``needs_below``, and sets the
    state to ``leaves``. It also requires ``to_id`` to be vacant, and assigns it to the order in state
    ``arrives``. A new order has no ``from_id``, and a step that moves nothing has no ``to_id``.

    A stored order is identified by its id's ``resident``, and a new one by the ``seq`` of its first step. The result
    also flags whether a step releases its source id (``vacates``), is the first to claim its target id
    (``first_there``), and finds an existing bill there (``meets_bill``).
    """
    steps = steps.select("seq", "from_id", "needs_below", "leaves", "to_id", "arrives")
    met_requirements = resolve_steps(
        materialize(build_step_requirements(db, steps, id_states))
    ).succeeded
    # The order at an id comes from the last successful step on that id or, if there is none, is its initial holder.
    is_source = F.col("departs")
    next_state = F.col("leaves")
    succeeded = materialize(
        met_requirements.groupBy(F.col("step").alias("seq")).agg(
            F.max(F.when(is_source, F.col("provider"))).alias("parent"),
            F.max(F.when(is_source, F.col("resident"))).alias("resident"),
            F.max(F.when(is_source, F.col("thing"))).alias("from_id"),
            F.max(F.when(~is_source, F.col("thing"))).alias("to_id"),
            F.bool_or(is_source & (next_state == VACANT)).alias("vacates"),
            F.bool_or(~is_source & F.isnull("provider")).alias("first_there"),
            F.bool_or(~is_source & (next_state == BILLED)).alias("meets_bill"),
        )
    )
    links = succeeded.selectExpr(
        "seq AS node", "parent", "coalesce(resident, seq) AS value"
    )
    holders = aggregate_ancestors(links, lambda value, ancestor_value: ancestor_value)
    return succeeded.drop("parent", "resident").join(
        holders.toDF("seq", "holder"), "seq"
    )


def build_step_requirements(
    db: Database, steps: DataFrame, id_states: DataFrame | None = None
) -> DataFrame:
    """Build each step's preconditions on its source id (``departs`` is true) and its target id.

    For each ``order_id``, ``id_states`` gives whether it is ``held``, its ``resident`` order and ``status``, and
    whether it ``has_bill``, which pins any order that moves to it. Defaults to the stored orders, each identified
    by its id, and their own bills.
    """
    source_sql = "true, from_id, shiftleft(1, needs_below) - 1, leaves"
    target_sql = f"false, to_id, {1 << VACANT}, arrives"
    endpoints = F.expr(f"stack(2, {source_sql}, {target_sql})")
    requirements = steps.select(
        F.col("seq").alias("step"),
        endpoints.alias("departs", "thing", "accepts", "leaves"),
    )
    if id_states is None:
        id_states = with_has_bill(db, db.orders).withColumns(
            {"held": F.lit(True), "resident": F.col("order_id")}
        )
    is_frozen = db.rules.is_billed().alias("frozen")
    states = id_states.select(
        F.col("order_id").alias("thing"), "held", "resident", "has_bill", is_frozen
    )
    occupied_state = (
        F.when(F.col("has_bill"), BILLED)
        .when(F.col("frozen"), FROZEN)
        .otherwise(MOVABLE)
    )
    next_state = F.when(~F.col("departs") & F.col("has_bill"), BILLED).otherwise(
        F.col("leaves")
    )
    return (
        isolated_lookup(requirements.dropna(subset=["thing"]), states, "thing", "left")
        .withColumns(
            {
                "initial": F.when(F.col("held"), occupied_state).otherwise(VACANT),
                "leaves": next_state,
            }
        )
        .drop("held", "has_bill", "frozen")
    )


def build_rekey_steps(db: Database, rekeys: DataFrame | None = None) -> DataFrame:
    """Convert ``rekeys`` (by default the pending ones) to steps, skipping those with a null or unchanged id."""
    return (
        (get_pending_changes(db, "rekey") if rekeys is None else rekeys)
        .filter(F.col("order_id") != F.col("new_order_id"))
        .selectExpr("seq", "order_id AS from_id", "new_order_id AS to_id")
        .distinct()
        .withColumns(
            {
                "needs_below": F.lit(FROZEN),
                "leaves": F.lit(VACANT),
                "arrives": F.lit(MOVABLE),
            }
        )
    )


def cascading(
    db: Database, orders: DataFrame, edit: Callable[[DataFrame], DataFrame]
) -> Changes:
    """Build the changes that cascade ``edit``, a delete or rekey of ``orders``, to their table and its child tables."""
    tables = [ORDERS, LINES] if db.origins.isEmpty() else [ORDERS, LINES, ORDER_ORIGINS]
    return dict.fromkeys(tables, Change(keys=orders.select("order_id"), edit=edit))


def rekey_orders_in_sequence(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Apply successive rekeys to orders and their lines, tracking the ids that each one releases and claims.

    Writes ``guest_orders`` and ``orders_details`` under the final ids, in full or as a ``patch``, and ``outcomes``.
    Orphaned lines under an id to which an order has moved go to ``dangling_lines`` instead. Returns the rekeyed
    orders.
    """
    db, out = open_run(
        rekey_orders_in_sequence, spark, source, out_dir, options=patch_option(patch)
    )
    succeeded = resolve_order_steps(db, build_rekey_steps(db))
    rekeyed = materialize(
        succeeded.groupBy(F.col("holder").alias("order_id")).agg(
            F.max_by("to_id", "seq").alias("final_id"), F.count("*").alias("move_count")
        )
    )
    apply_rekeys = partial(
        change_keys, mapping=rekeyed.select("order_id", "final_id"), key="order_id"
    )
    newly_used_ids = materialize(
        rekeyed.selectExpr("final_id AS order_id").join(
            db.orders, "order_id", "left_anti"
        )
    )
    commands = (
        get_pending_changes(db, "rekey").select("seq", "order_id", "op").distinct()
    )
    evaluated = flag_key_exists(commands, "seq", succeeded.select("seq"), "done")
    affected_ids = rekeyed.select("order_id").union(newly_used_ids)
    lines_change = Change(
        keys=affected_ids,
        edit=lambda df: apply_rekeys(delete_keys(df, newly_used_ids, "order_id")),
    )
    side_outputs = {
        "dangling_lines": get_order_lines(db, newly_used_ids),
        "outcomes": build_outcome_rows(
            evaluated.withColumn("outcome", F.expr("if(done, 'moved', 'refused')"))
        ),
    }
    write_changes(
        db,
        out,
        {**cascading(db, rekeyed, apply_rekeys), LINES: lines_change},
        patch,
        side_outputs,
    )
    return (
        rekeyed.join(count_order_lines(db, rekeyed, "line_count"), "order_id", "left")
        .fillna(0, ["line_count"])
        .withColumnRenamed("order_id", "original_id")
    )
