"""Bill extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day
from tillwork.plans.reports.orders import CLOSING_DAY
from tillwork.sources.database import Source, open_database


def bills_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return bills sorted by payment date ascending, with nulls last."""
    return open_database(spark, source).bills.orderBy(
        F.asc_nulls_last("date_paid"), "bill_id"
    )


def bills_by_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return bills sorted for review: null amounts first, then by amount descending."""
    return open_database(spark, source).bills.orderBy(
        F.desc_nulls_first("paid_amount"), "bill_id"
    )


def bills_of_day(
    spark: SparkSession, source: Source, day: date = CLOSING_DAY
) -> DataFrame:
    """Return the bills paid on ``day``, which make up the revenue in its closing report."""
    return open_database(spark, source).bills.filter(
        truncate_to_day("date_paid") == day
    )


def bill_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the year, month and day to which each bill is booked."""
    day = truncate_to_day("date_paid")
    return open_database(spark, source).bills.select(
        "bill_id",
        F.year(day).alias("bill_year"),
        F.month(day).alias("bill_month"),
        F.dayofmonth(day).alias("day_of_month"),
    )


def total_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total billed amount as a single row; null if no bill has an amount."""
    return open_database(spark, source).bills.agg(
        F.sum("paid_amount").alias("total_revenue")
    )


def bills_with_total_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill with the total revenue across all bills."""
    db = open_database(spark, source)
    return db.bills.select(
        "bill_id",
        "paid_amount",
        total_revenue(spark, db).scalar().alias("total_revenue"),
    )


def days_against_closing_day(
    spark: SparkSession, source: Source, day: date = CLOSING_DAY
) -> DataFrame:
    """Return each day's revenue and its difference from the revenue on the closing ``day``."""
    db = open_database(spark, source)
    closing_revenue = bills_of_day(spark, db, day).agg(F.sum("paid_amount")).scalar()
    daily = db.bills.groupBy(truncate_to_day("date_paid").alias("bill_day")).agg(
        F.sum("paid_amount").alias("revenue")
    )
    return daily.withColumn("above_closing_day", F.col("revenue") - closing_revenue)
