"""Staff reports: directory, revenue rating and fraud log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.operators.ranking import amount_bucket, sorted_with_rank, minute_bucket
from tillwork.plans.orders.audit_log import audit_text
from tillwork.plans.orders.billing import revenue_by_waiter
from tillwork.plans.orders.commands import (
    AUDITED_OUTCOMES,
    EFFECTIVE_OUTCOMES,
    get_attempts_on_stored_orders,
    evaluate_pending_commands,
    filter_by_outcome,
)
from tillwork.plans.staff.directory import get_employee_names, join_staff_to_positions
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.schema import ORDERS
from tillwork.sources.scratch import materialize


def employee_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """The staff directory: id, full name and job title of everyone who has a position."""
    return join_staff_to_positions(open_database(spark, source)).selectExpr(
        "employee_id", "full_name", "title_name AS title"
    )


def staff_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time billed revenue per waiter, highest first, deduplicated on full name and revenue."""
    db = open_database(spark, source)
    return rating_report(db, revenue_by_waiter(db))


def rating_report(db: Database, revenues: DataFrame) -> DataFrame:
    """Build the staff rating from ``revenue`` per ``employee_id``, dropping IDs with no matching employee."""
    revenues_with_names = revenues.join(get_employee_names(db), "employee_id")
    return rank_by_revenue(
        revenues_with_names.select("revenue", "full_name").distinct()
    )


def rank_by_revenue(df: DataFrame) -> DataFrame:
    """Sort by ``revenue`` descending, nulls first, and add the rank as ``sort_pos``."""
    return sorted_with_rank(
        df, [F.col("revenue")], "sort_pos", F.desc_nulls_first, amount_bucket("revenue")
    )


def staff_fraud(spark: SparkSession, source: Source, pending: bool = True) -> DataFrame:
    """Return every attempt to modify a billed order, oldest first.

    Includes the audit table and, if ``pending`` is true, the rows that unapplied feed commands would add to it.
    An edit sent before its order was billed does not count as an attempt, regardless of which job billed it.
    """
    db = open_database(spark, source)
    return fraud_report(
        db, materialize(get_pending_attempts(db, materialize)) if pending else None
    )


def get_pending_attempts(
    db: Database, materialize_fn: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return the rows pending commands will try to write. ``materialize_fn`` can persist the evaluated commands."""
    evaluated_commands = materialize_fn(
        filter_by_outcome(
            evaluate_pending_commands(db), *EFFECTIVE_OUTCOMES, *AUDITED_OUTCOMES
        )
    )
    return get_attempts_on_stored_orders(db, evaluated_commands).select(
        "ts", "actor", *ORDERS.columns
    )


def fraud_report(db: Database, attempts: DataFrame | None) -> DataFrame:
    """Union the audit table with ``attempts`` into a report ranked by time. Attempt text is built after ranking."""
    audit_entries = db.frauds.selectExpr(
        "date_action AS ts", "fraud_user AS actor", "action_text"
    )
    action_text = F.col("action_text")
    if attempts is not None:
        audit_entries = union_all([audit_entries, attempts])
        action_text = F.when(F.isnull("order_id"), action_text).otherwise(
            audit_text(db.rules)
        )
    ranked_entries = sorted_with_rank(
        audit_entries, [F.col("ts")], "sort_pos", band=minute_bucket("ts")
    )
    return ranked_entries.select(
        F.col("ts").alias("action_time"),
        "actor",
        action_text.alias("action_text"),
        "sort_pos",
    )
