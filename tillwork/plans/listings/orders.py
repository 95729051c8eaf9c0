"""Order and order command extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.row_text import row_to_text
from tillwork.functions.times import seconds_between
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.operators.mutations import append_rows
from tillwork.plans.orders.admission import assign_new_order_ids, with_defaults
from tillwork.plans.orders.billing import revenue_by_waiter
from tillwork.plans.orders.commands import (
    EDITABLE_COLUMNS,
    read_commands,
    filter_by_outcome,
)
from tillwork.plans.reports.staff import employee_sheet
from tillwork.sources.database import Source, open_database
from tillwork.sources.schema import ORDERS, TIME


def order_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders with their declared schema."""
    return open_database(spark, source).orders


def frozen_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed orders, which can no longer be edited."""
    db = open_database(spark, source)
    return db.orders.filter(db.rules.is_billed())


def orders_with_a_card(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with a non-default discount card. Orders with a null discount are excluded."""
    db = open_database(spark, source)
    return db.orders.filter(F.col("discount") != db.rules.default_discount)


def orders_with_status_like(
    spark: SparkSession, source: Source, pattern: str | None = None
) -> DataFrame:
    """Return orders whose status matches a case-sensitive ``LIKE`` pattern.

    The default pattern matches the billed status plus a non-empty suffix. Such statuses do not lock an order.
    """
    db = open_database(spark, source)
    return db.orders.filter(
        F.col("status").like(
            f"{db.rules.billed_status}_%" if pattern is None else pattern
        )
    )


def orders_by_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by the report their status maps to; ``report`` is null for orders in neither report."""
    db = open_database(spark, source)
    reports = spark.sql(
        "VALUES (:open, 'open_orders'), (:billed, 'close_orders') AS reports (status, report)",
        args={"open": db.rules.open_status, "billed": db.rules.billed_status},
    )
    return (
        lookup(db.orders, reports, "status", "left")
        .groupBy("report")
        .agg(F.count("*").alias("order_count"))
    )


def open_order_snapshot(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return open orders with a shared snapshot timestamp and each order's age in seconds at that time.

    The timestamp is ``as_of``, defaulting to the session's local time when the query runs.
    """
    db = open_database(spark, source)
    snapshot_ts = (
        F.localtimestamp() if as_of is None else F.lit(as_of.isoformat()).cast(TIME)
    )
    return (
        db.orders.filter(db.rules.is_open())
        .select("order_id", "order_date", snapshot_ts.alias("as_of"))
        .withColumn("seconds_open", seconds_between("order_date", "as_of"))
    )


def orders_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each order in the audit message format, for comparison with the audit table."""
    text = row_to_text([F.col(name) for name in ORDERS.columns])
    return open_database(spark, source).orders.select(
        "order_id", text.alias("row_text")
    )


def orders_with_waiter_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose waiter is in the staff directory, with the waiter's full name."""
    db = open_database(spark, source)
    directory = employee_sheet(spark, db).withColumnRenamed("employee_id", "waiter")
    return lookup(db.orders, directory, "waiter").select(
        "order_id", "order_date", "waiter", "full_name"
    )


def orders_with_waiter_title(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its waiter's current job title, or null, to review who takes orders."""
    db = open_database(spark, source)
    directory = employee_sheet(spark, db).withColumnRenamed("employee_id", "waiter")
    return lookup(db.orders, directory, "waiter", "left").select(
        "order_id", "waiter", "title"
    )


def orders_with_waiter_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its waiter's all-time revenue."""
    db = open_database(spark, source)
    revenue = revenue_by_waiter(db).toDF("waiter", "waiter_revenue")
    return isolated_lookup(
        db.orders.select("order_id", "waiter"), revenue, "waiter", "left"
    )


def pending_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed's new orders with defaults applied, before validation."""
    db = open_database(spark, source)
    return (
        with_defaults(db, read_commands(db, "insert"))
        .select("seq", *EDITABLE_COLUMNS)
        .distinct()
    )


def orders_after_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the orders table with the feed's valid new orders appended."""
    db = open_database(spark, source)
    return append_rows(
        db.orders, filter_by_outcome(assign_new_order_ids(db), "admitted")
    )


def commands_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct commands by account and operation. A null account defaults to the session user."""
    return (
        open_database(spark, source)
        .changes.withColumn("account", F.coalesce("actor", F.current_user()))
        .groupBy("account", "op")
        .agg(F.count_distinct("seq").alias("command_count"))
    )
