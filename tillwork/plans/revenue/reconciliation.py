"""Reconciliation and audit checks. Only orders are locked against edits, so lines, prices and bills can diverge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup
from tillwork.operators.ordering import OrderedScan, total
from tillwork.plans.orders.pricing import price_orders
from tillwork.sources.database import Source, open_database


def bill_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills whose stored amount differs from the order total at current prices and discount rates."""
    db = open_database(spark, source)
    paid = F.col("paid_amount")
    repriced = F.col("repriced")
    finding = (
        F.when(paid.isNull(), "amount_missing")
        .when(repriced.isNull(), "cannot_price")
        .when(paid > repriced, "overbilled")
        .otherwise("underbilled")
    )
    repriced_orders = price_orders(db, db.orders, db.lines).selectExpr(
        "order_id", "net AS repriced"
    )
    return (
        isolated_lookup(db.bills, repriced_orders, "order_id")
        .filter(~paid.eqNullSafe(repriced))
        .select(
            "bill_id",
            "order_id",
            paid,
            repriced,
            (paid - repriced).alias("difference"),
            finding.alias("finding"),
        )
    )


def status_bill_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose status and bills are inconsistent, returning one row per finding."""
    db = open_database(spark, source)
    bill_stats = db.bills.groupBy("order_id").agg(
        F.count("*").alias("bill_count"),
        F.sum("paid_amount").alias("billed_total"),
        F.min("date_paid").alias("first_paid"),
    )
    bill_count = F.col("bill_count")
    findings = F.array(
        F.when(db.rules.is_billed() & (bill_count == 0), "billed_without_bill"),
        F.when(~db.rules.is_billed() & (bill_count > 0), "bill_but_editable"),
        F.when(bill_count > 1, "several_bills"),
        F.when(F.col("first_paid") < F.col("order_date"), "bill_before_order"),
    )
    return (
        db.orders.join(bill_stats, "order_id", "left")
        .fillna(0, ["bill_count"])
        .select(
            "order_id",
            F.explode(findings).alias("finding"),
            "status",
            "bill_count",
            "billed_total",
        )
        .dropna(subset=["finding"])
    )


def sample_bills_for_audit(
    spark: SparkSession, source: Source, interval: int = 50_000
) -> DataFrame:
    """Draw a monetary-unit sample: positive bills where the running total by ID reaches a multiple of ``interval``.

    Selection probability grows with the amount, and a bill of ``interval`` or more is always selected.
    """
    db = open_database(spark, source)
    scan = OrderedScan(["bill_id"])
    bills = scan.slice(
        db.bills.filter(F.col("paid_amount") > 0).select("bill_id", "paid_amount")
    )
    hits = F.expr(f"running_total DIV {interval:d} - earlier DIV {interval:d}")
    return (
        scan.before(bills, earlier=total("paid_amount"))
        .withColumn("running_total", F.col("earlier") + F.col("paid_amount"))
        .select("bill_id", "paid_amount", "running_total", hits.alias("hits"))
        .filter(F.col("hits") > 0)
    )
