"""Order line extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, discount_amount, line_gross, net_amount
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.plans.orders.pricing import order_gross, with_price, with_rate
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.database import Source, open_database


def distinct_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated order lines, as counted by the open-orders report."""
    return open_database(spark, source).lines.distinct()


def line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross, discount and net for each line with a known order and meal. Discount and net require a rate."""
    db = open_database(spark, source)
    rates = with_rate(db, db.orders, "left").select("order_id", "rate")
    return lookup(with_price(db, db.lines), rates, "order_id").select(
        *db.lines.columns, *_amount_columns(line_gross())
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross, discount and net for each order with at least one known meal, billed or not."""
    db = open_database(spark, source)
    totals = with_rate(db, db.orders, "left").join(
        order_gross(db, db.lines), "order_id"
    )
    return totals.select("order_id", *_amount_columns(F.col("gross")))


def lines_with_order_portions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with its order's total quantity. Lines with a null ``order_id`` form one group."""
    lines = open_database(spark, source).lines
    order_quantities = lines.groupBy("order_id").agg(
        F.sum("qty").alias("order_portions")
    )
    return isolated_lookup(lines, order_quantities, "order_id", match_nulls=True)


def billed_line_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines of orders that have a bill, with the first bill ID and the waiter, discount and meal names."""
    db = open_database(spark, source)
    first_bills = db.bills.groupBy("order_id").agg(F.min("bill_id").alias("bill_id"))
    orders = lookup(
        db.orders.join(first_bills, "order_id"),
        get_employee_names(db).toDF("waiter", "waiter_name"),
        "waiter",
    )
    orders = lookup(
        orders, db.discounts.withColumnRenamed("discount_id", "discount"), "discount"
    )
    return lookup(
        isolated_lookup(db.lines, orders, "order_id"), db.meals, "meal_id"
    ).select("bill_id", "order_id", "waiter_name", "discount_name", "meal_name", "qty")


def _amount_columns(gross: Column) -> list[Column]:
    rate = F.col("rate")
    return [
        gross.cast(GROSS_TYPE).alias("gross"),
        discount_amount(gross, rate).alias("discount"),
        net_amount(gross, rate).alias("net"),
    ]
