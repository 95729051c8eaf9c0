"""Detect discount fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import discount_amount, net_amount, safe_divide
from tillwork.functions.times import MICROS_PER_MINUTE, seconds_between, to_micros
from tillwork.operators.joins import isolated_lookup
from tillwork.plans.fraud.attempts import extract_attempts
from tillwork.plans.orders.billing import get_bill_requests, get_first_requests
from tillwork.plans.orders.pricing import (
    get_order_lines,
    order_gross,
    price_orders,
    with_rate,
)
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.schema import RATE
from tillwork.sources.scratch import materialize


def discount_raised_before_bill(
    spark: SparkSession, source: Source, within_minutes: int = 10
) -> DataFrame:
    """Find requests to increase a discount just before billing, which the billed-order guard does not cover.

    Only the last discount card change before the order's first bill request is considered.
    """
    db = open_database(spark, source)
    bill_requests = get_first_requests(get_bill_requests(db)).selectExpr(
        "order_id", "seq AS bill_seq", "ts AS bill_ts"
    )
    change = F.struct(
        "seq", "ts", "actor", F.col("discount").alias("card"), "bill_seq", "bill_ts"
    )
    last_changes = (
        isolated_lookup(_card_changes(db), bill_requests, "order_id")
        .filter(F.col("seq") < F.col("bill_seq"))
        .groupBy("order_id")
        .agg(F.max(change).alias("last"))
        .select("order_id", "last.*")
        .filter(
            (to_micros("bill_ts") - to_micros("ts")).between(
                0, within_minutes * MICROS_PER_MINUTE
            )
        )
    )
    unbilled_orders = db.orders.filter(~db.rules.is_billed()).join(
        last_changes, "order_id"
    )
    orders_with_rates = with_rate(
        db,
        with_rate(db, unbilled_orders, "inner", name="old_rate"),
        "inner",
        card="card",
        name="new_rate",
    )
    return orders_with_rates.filter(F.col("new_rate") > F.col("old_rate")).select(
        "order_id",
        "waiter",
        "actor",
        F.col("seq").alias("update_seq"),
        "bill_seq",
        "old_rate",
        "new_rate",
        seconds_between("ts", "bill_ts").alias("seconds_before"),
    )


def blocked_discount_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monetary value of the discount changes each actor attempted on billed orders.

    Each order contributes the actor's most costly attempt on it, floored at zero.
    """
    db = open_database(spark, source)
    attempts = with_rate(
        db, extract_attempts(db, _card_changes(db), "discount"), "inner"
    )
    attempt_stats = materialize(
        with_rate(db, attempts, "inner", card="stored_discount", name="stored_rate")
        .select(
            "seq",
            "actor",
            "order_id",
            (F.col("rate") - F.col("stored_rate")).alias("extra_rate"),
        )
        .dropna(subset=["extra_rate"])
        .groupBy("actor", "order_id")
        .agg(
            F.count_distinct("seq").alias("attempts"),
            F.min("extra_rate").alias("least_extra"),
            F.max("extra_rate").alias("most_extra"),
        )
    )
    # Voided lines can make an order's gross negative, in which case the lowest rate is the most costly.
    discount_amounts = (
        discount_amount(F.col("gross"), F.col(name))
        for name in ("least_extra", "most_extra")
    )
    gross_totals = order_gross(
        db,
        get_order_lines(
            db, materialize(attempt_stats.select("order_id").distinct())
        ).dropna(subset=["qty"]),
    )
    return (
        isolated_lookup(attempt_stats, gross_totals, "order_id")
        .groupBy("actor")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.count("*").alias("order_count"),
            F.sum(F.greatest(*discount_amounts, F.lit(0))).alias("value_at_risk"),
        )
    )


def bills_under_another_card(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills whose amount exactly matches the order total under a different discount card than the stored one.

    This indicates a card swap that bypassed the billed-order guard. ``shortfall`` is the net total under the
    stored card minus the amount paid, and is null if that card has no rate.
    """
    db = open_database(spark, source)
    gross = F.col("gross")
    paid = F.col("paid_amount")
    billed_rate = F.col("billed_rate")
    rates = db.discounts.groupBy(F.col("discount_sum").alias("billed_rate")).agg(
        F.count("*").alias("matching_cards")
    )
    # Solve for the rate to allow an equi-join, then recompute the net amount to exclude matches caused by rounding.
    mismatched_bills = (
        isolated_lookup(db.bills, price_orders(db, db.orders, db.lines), "order_id")
        .withColumn("billed_rate", (1 - safe_divide(paid, gross)).try_cast(RATE))
        .filter(
            (net_amount(gross, billed_rate) == paid)
            & ~billed_rate.eqNullSafe(F.col("rate"))
        )
    )
    return isolated_lookup(mismatched_bills, rates, "billed_rate").select(
        "bill_id",
        "order_id",
        "waiter",
        F.col("rate").alias("stored_rate"),
        "billed_rate",
        "matching_cards",
        (F.col("net") - paid).alias("shortfall"),
    )


def waiter_discount_outliers(
    spark: SparkSession, source: Source, min_orders: int = 30, min_z_score: float = 3.0
) -> DataFrame:
    """Flag waiters whose share of discounted billed orders is far above the chain-wide share.

    The z-score models a waiter's orders as independent Bernoulli trials with the chain-wide probability.
    """
    db = open_database(spark, source)
    waiter_counts = materialize(
        with_rate(db, db.orders.filter(db.rules.is_billed()), "inner")
        .filter(F.col("rate").isNotNull())
        .groupBy("waiter")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("rate") > 0).alias("discounted_count"),
        )
    )
    order_count = F.col("order_count")
    discounted_count = F.col("discounted_count")
    share = F.col("share")
    return (
        waiter_counts.withColumn(
            "share",
            waiter_counts.agg(
                safe_divide(F.sum(discounted_count), F.sum(order_count))
            ).scalar(),
        )
        .withColumn(
            "z_score",
            safe_divide(
                discounted_count - order_count * share,
                F.sqrt(order_count * share * (1 - share)),
            ),
        )
        .withColumn(
            "flagged",
            ((order_count >= min_orders) & (F.col("z_score") > min_z_score)).eqNullSafe(
                True
            ),
        )
        .drop("share")
    )


def _card_changes(db: Database) -> DataFrame:
    return db.changes.filter(
        (F.col("op") == "update") & F.array_contains("set_cols", "discount")
    )
