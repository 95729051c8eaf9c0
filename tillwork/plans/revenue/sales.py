"""Sales analytics for orders valued at current prices and discount rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, discount_amount, line_gross, net_amount
from tillwork.functions.times import truncate_to_day, truncate_to_month
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.plans.orders.billing import get_bill_requests
from tillwork.plans.orders.pricing import (
    get_order_lines,
    order_gross,
    price_orders,
    with_price,
    with_rate,
)
from tillwork.sources.database import Source, open_database
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.scratch import materialize


def priced_order_lines(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Build the shared fact table of priced order lines, with order totals denormalized onto each line.

    Lines without a matching order, meal or discount card are dropped. Writes and returns ``priced_lines``,
    partitioned by ``order_month`` with undated orders in the null partition.
    """
    db, out = open_run(priced_order_lines, spark, source, out_dir)
    gross, rate = F.col("gross"), F.col("rate")
    orders = with_rate(db, db.orders, "inner").join(
        order_gross(db, db.lines), "order_id"
    )
    orders = orders.select(
        "order_id", "order_date", "waiter", "rate", gross.alias("order_gross")
    )
    lines = with_price(db, isolated_lookup(db.lines, orders, "order_id"))
    lines = lines.withColumn("order_month", truncate_to_month("order_date"))
    # The partitioned write needs each task's rows sorted by month, which is faster before adding the wide decimals.
    priced_lines = lines.sortWithinPartitions("order_month").select(
        "order_id",
        truncate_to_day("order_date").alias("order_day"),
        "waiter",
        "meal_id",
        "qty",
        line_gross().cast(GROSS_TYPE).alias("gross"),
        discount_amount(line_gross(), rate).alias("discount"),
        net_amount(line_gross(), rate).alias("net"),
        "order_gross",
        net_amount(F.col("order_gross"), rate).alias("order_net"),
        "order_month",
    )
    return (
        out.table("priced_lines")
        .write(priced_lines, partition_by=["order_month"])
        .drop("order_month")
    )


def order_receipts(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Build one receipt per order with a bill request, with its line items in a nested array.

    Lines are aggregated per meal first, so the array size is bounded by the number of meals. Writes and
    returns ``receipts``.
    """
    db, out = open_run(order_receipts, spark, source, out_dir)
    requested_ids = materialize(get_bill_requests(db).select("order_id").distinct())
    meal_quantities = (
        get_order_lines(db, requested_ids)
        .dropna(subset=["qty"])
        .groupBy("order_id", "meal_id")
        .agg(F.sum("qty").alias("qty"))
    )
    receipt_items = (
        lookup(meal_quantities, db.meals, "meal_id")
        .withColumn("gross", line_gross().cast(GROSS_TYPE))
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("meal_id", "meal_name", "qty", "gross"))
            ).alias("dishes"),
            F.sum("gross").alias("total_gross"),
        )
    )
    orders = db.orders.join(requested_ids, "order_id").join(
        receipt_items, "order_id", "left"
    )
    receipts = with_rate(db, orders, "left").select(
        "order_id",
        F.coalesce("dishes", F.array()).alias("dishes"),
        "total_gross",
        "rate",
        net_amount(F.col("total_gross"), F.col("rate")).alias("amount_due"),
    )
    return out.table("receipts").write(receipts)


def discount_cost_by_card(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total discount on billed orders by discount card and order month."""
    db = open_database(spark, source)
    gross = F.col("gross")
    rate = F.col("discount_sum")
    monthly_totals = (
        db.orders.filter(db.rules.is_billed() & F.col("order_date").isNotNull())
        .join(order_gross(db, db.lines.dropna(subset=["qty"])), "order_id")
        .groupBy(
            F.col("discount").alias("discount_id"),
            truncate_to_month("order_date").alias("month_start"),
        )
        .agg(F.count("*").alias("order_count"), F.sum(gross).alias("gross"))
    )
    return lookup(
        monthly_totals, db.discounts.filter(rate.isNotNull()), "discount_id"
    ).select(
        "discount_id",
        "month_start",
        "discount_name",
        "order_count",
        gross,
        discount_amount(gross, rate).alias("discount"),
        net_amount(gross, rate).alias("net"),
    )


def open_order_aging(
    spark: SparkSession, source: Source, as_of: date = date(2024, 4, 30)
) -> DataFrame:
    """Return the unbilled amount per waiter, bucketed by each open order's age in days on ``as_of``."""
    db = open_database(spark, source)
    age = F.datediff(F.lit(as_of), truncate_to_day("order_date"))
    age_bucket = (
        F.when(age <= 0, "current")
        .when(age <= 7, "week")
        .when(age <= 30, "month")
        .when(age > 30, "older")
    )
    unbilled_orders = db.orders.filter(db.rules.is_open())
    return (
        price_orders(db, unbilled_orders, get_order_lines(db, unbilled_orders))
        .groupBy("waiter", age_bucket.otherwise("undated").alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("net").isNull()).alias("unpriced_count"),
            F.sum("net").alias("open_net"),
        )
    )
