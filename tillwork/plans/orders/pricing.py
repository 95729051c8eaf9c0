"""Order pricing at current prices and discount rates. Lines store no price, and duplicate lines all count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, line_gross, net_amount
from tillwork.operators.joins import lookup
from tillwork.sources.database import Database


def with_price(db: Database, lines: DataFrame) -> DataFrame:
    """Add ``meal_cost`` to each line, dropping lines with no matching meal."""
    return lookup(lines, db.meals.select("meal_id", "meal_cost"), "meal_id")


def with_rate(
    db: Database, df: DataFrame, how: str, card: str = "discount", name: str = "rate"
) -> DataFrame:
    """Add the rate of each row's discount card. An ``inner`` join drops rows whose card is null or unknown."""
    return lookup(
        df,
        db.discounts.select("discount_id", "discount_sum").toDF(card, name),
        card,
        how,
    )


def get_order_lines(db: Database, orders: DataFrame) -> DataFrame:
    """Return the lines that belong to ``orders``."""
    return lookup(db.lines, orders.select("order_id"), "order_id", "left_semi")


def count_order_lines(db: Database, orders: DataFrame, name: str) -> DataFrame:
    """Count the lines of each of ``orders``, omitting orders that have none."""
    return get_order_lines(db, orders).groupBy("order_id").agg(F.count("*").alias(name))


def order_gross(db: Database, lines: DataFrame) -> DataFrame:
    """Compute the ``gross`` of each order with a known meal in ``lines``; null if all its quantities are null."""
    return (
        with_price(db, lines)
        .groupBy("order_id")
        .agg(F.sum(line_gross()).cast(GROSS_TYPE).alias("gross"))
    )


def price_orders(db: Database, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``gross``, ``rate`` and ``net`` to every order. With no lines or no rate the net is null, not 0.

    When pricing a small subset of orders, pass ``get_order_lines(db, orders)`` to avoid aggregating unrelated lines.
    """
    totals = with_rate(db, orders, "left").join(
        order_gross(db, lines), "order_id", "left"
    )
    return totals.withColumn("net", net_amount(F.col("gross"), F.col("rate")))
