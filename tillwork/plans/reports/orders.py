"""Open orders and daily closing reports.

Both reports include only orders with a matching discount card, a matching meal and a waiter who has a position.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.labels import format_percent
from tillwork.functions.money import discount_amount, line_gross, net_amount
from tillwork.functions.times import truncate_to_day
from tillwork.operators.joins import flag_key_exists, isolated_lookup, lookup
from tillwork.plans.orders.pricing import get_order_lines, order_gross, with_rate
from tillwork.plans.staff.directory import join_staff_to_positions
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.scratch import materialize

# Default report day for Python callers. Fixed rather than read from the clock, so reruns are deterministic.
CLOSING_DAY = date(2024, 4, 26)


def open_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the priced lines of every open order, with its waiter name and discount label.

    Identical lines are deduplicated in the report, although each of them is billed.
    """
    db = open_database(spark, source)
    discount_label = F.concat(
        format_percent(F.col("discount_sum")),
        F.lit(db.rules.discount_infix),
        "discount_name",
    )
    discounts = db.discounts.select("discount_id", "discount_sum", discount_label).toDF(
        "discount", "rate", "discount_label"
    )
    orders = lookup(
        _with_waiter_name(db, db.orders.filter(db.rules.is_open())),
        discounts,
        "discount",
    )
    return (
        lookup(lookup(db.lines, orders, "order_id"), db.meals, "meal_id")
        .withColumn("net", net_amount(line_gross(), F.col("rate")))
        .select(
            "order_id",
            "order_date",
            "waiter_name",
            "discount_label",
            "meal_name",
            "qty",
            "net",
        )
        .distinct()
    )


def close_orders(
    spark: SparkSession, source: Source, day: date = CLOSING_DAY
) -> DataFrame:
    """Return the closing report for ``day``: totals for each order billed that day, plus the daily revenue.

    Order totals are computed at current prices, while revenue sums the stored amounts of all the day's bills,
    so the two may differ.
    """
    db = open_database(spark, source)
    # Materialize the day's bills so Spark sees their small size and can join orders and lines without a shuffle.
    daily_bills = materialize(db.bills.filter(truncate_to_day("date_paid") == day))
    return closing_report(db.replace(bills=daily_bills), day).drop("bill_day")


def closing_report(db: Database, day: date | None) -> DataFrame:
    """Build the closing report for ``day``, or all days if ``None``, with ``bill_day`` as the first column."""
    bills = db.bills.withColumn("bill_day", truncate_to_day("date_paid"))
    bills = bills.filter(
        F.col("bill_day").isNotNull() if day is None else F.col("bill_day") == day
    )
    order_bill_days = bills.select("order_id", "bill_day").distinct()
    daily_revenue = bills.groupBy("bill_day").agg(
        F.sum("paid_amount").alias("day_revenue")
    )

    order_totals = order_gross(
        db, db.lines if day is None else get_order_lines(db, order_bill_days)
    )
    orders = (
        db.orders.filter(db.rules.is_billed())
        .join(order_bill_days, "order_id")
        .join(order_totals, "order_id")
    )
    gross, rate = F.col("gross"), F.col("rate")
    return isolated_lookup(
        with_rate(db, _with_waiter_name(db, orders), "inner"), daily_revenue, "bill_day"
    ).select(
        "bill_day",
        "order_id",
        "order_date",
        "waiter_name",
        gross,
        discount_amount(gross, rate).alias("discount"),
        net_amount(gross, rate).alias("net"),
        "day_revenue",
    )


def orders_hidden_from_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders excluded from both reports, with the first matching reason and the gross amount."""
    db = open_database(spark, source)
    staff = flag_key_exists(
        db.employees, "job_title", db.positions.select("title_id"), "has_position"
    )
    dated_bill_flags = (
        db.bills.dropna(subset=["date_paid"])
        .groupBy("order_id")
        .agg(F.lit(True).alias("has_dated_bill"))
    )
    orders = lookup(
        db.orders,
        staff.selectExpr("employee_id AS waiter", "has_position"),
        "waiter",
        "left",
    )
    reason = (
        F.when(~db.rules.is_open() & ~db.rules.is_billed(), "other_status")
        .when(F.col("has_position").isNull(), "unknown_waiter")
        .when(~F.col("has_position"), "no_position")
        .when(~F.col("has_card"), "no_card")
        .when(F.col("has_lines").isNull(), "no_lines")
        .when(db.rules.is_billed() & F.col("has_dated_bill").isNull(), "no_dated_bill")
    )
    return (
        flag_key_exists(
            orders, "discount", db.discounts.select("discount_id"), "has_card"
        )
        .join(
            order_gross(db, db.lines).withColumn("has_lines", F.lit(True)),
            "order_id",
            "left",
        )
        .join(dated_bill_flags, "order_id", "left")
        .select("order_id", reason.alias("reason"), "status", "gross")
        .dropna(subset=["reason"])
    )


def _with_waiter_name(db: Database, orders: DataFrame) -> DataFrame:
    waiter_names = join_staff_to_positions(db).selectExpr(
        "employee_id AS waiter", "full_name AS waiter_name"
    )
    return lookup(orders, waiter_names, "waiter")
