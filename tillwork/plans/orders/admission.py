"""Validate and insert new orders, which only waiters and administrators may open."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import flag_key_exists
from tillwork.operators.mutations import assignment_flag
from tillwork.operators.ordering import number_rows
from tillwork.plans.orders.commands import (
    EDITABLE_COLUMNS,
    build_outcome_rows,
    read_commands,
    filter_by_outcome,
)
from tillwork.plans.staff.directory import servers
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.counters import to_counter_rows, update_counters, last_used_id
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import ORDERS, get_column_defaults


def with_defaults(db: Database, inserts: DataFrame) -> DataFrame:
    """Fill the omitted columns of decoded inserts with their defaults. Explicit nulls are preserved."""
    defaults = get_column_defaults(ORDERS, db.rules, now=F.col("ts"))
    return inserts.withColumns(
        {
            name: F.when(assignment_flag(name), F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def validate_new_orders(
    db: Database, inserts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Validate decoded inserts, returning ``seq``, ``extra_columns``, their values with defaults, and ``outcome``.

    The outcome is ``wrong_role`` if the waiter is not allowed to take orders, ``unknown_discount`` if the
    discount card does not exist, and ``admitted`` otherwise.
    """
    checked = flag_key_exists(
        with_defaults(db, inserts), "waiter", servers(db), "may_serve"
    )
    checked = flag_key_exists(
        checked, "discount", db.discounts.select("discount_id"), "known_card"
    )
    outcome = (
        F.when(~F.col("may_serve"), "wrong_role")
        .when(F.col("discount").isNotNull() & ~F.col("known_card"), "unknown_discount")
        .otherwise("admitted")
    )
    return checked.select(
        "seq", *extra_columns, *EDITABLE_COLUMNS, outcome.alias("outcome")
    )


def assign_new_order_ids(db: Database) -> DataFrame:
    """Validate the pending inserts and assign ids in ``seq`` order. Rejected orders also consume an id."""
    validated = validate_new_orders(db, read_commands(db, "insert")).distinct()
    numbered = number_rows(validated, ["seq"], "order_id", last_used_id(db, ORDERS))
    return numbered.select("seq", *ORDERS.columns, "outcome")


def admit_orders(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Assign defaults and ids to new orders, and insert those that pass the waiter role and discount checks.

    Writes ``guest_orders``, in full or as a ``patch``, plus ``rejected_orders``, ``outcomes`` and ``id_counters``.
    Returns every new order with its outcome.
    """
    db, out = open_run(
        admit_orders, spark, source, out_dir, options=patch_option(patch)
    )
    validated = assign_new_order_ids(db)
    side_outputs = {
        "rejected_orders": validated.filter(F.col("outcome") != "admitted"),
        "outcomes": build_outcome_rows(validated.withColumn("op", F.lit("insert"))),
        "id_counters": update_counters(db, to_counter_rows(ORDERS, validated)),
    }
    write_changes(
        db,
        out,
        {ORDERS: Change(filter_by_outcome(validated, "admitted"))},
        patch,
        side_outputs,
    )
    return validated
