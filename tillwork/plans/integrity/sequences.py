"""Sequence checks for bills and commands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import seconds_between
from tillwork.operators.ordering import OrderedScan, max_aggregate
from tillwork.sources.database import Source, open_database


def bill_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each range of missing bill numbers, with the dates of the preceding and following bills.

    Bills are not protected against deletion, so a gap is the only evidence of a deleted bill.
    """
    scan = OrderedScan(["bill_id"])
    bills = scan.slice(
        open_database(spark, source).bills.select("bill_id", "date_paid")
    )
    return (
        scan.before(bills, previous=max_aggregate(F.struct("bill_id", "date_paid")))
        .filter("bill_id > previous.bill_id + 1")
        .selectExpr(
            "previous.bill_id + 1 AS first_missing",
            "bill_id - 1 AS last_missing",
            "previous.date_paid AS paid_before",
            "date_paid AS paid_after",
        )
    )


def command_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate delivery counts and event-time lag for each account's commands.

    A command lags if one with a lower ``seq``, from any account, has a later timestamp. The maximum lag is
    the minimum watermark delay that the feed requires.
    """
    changes = open_database(spark, source).changes
    scan = OrderedScan(["seq"])
    commands = scan.slice(
        changes.groupBy("seq", "ts", "actor").agg((F.count("*") - 1).alias("copies"))
    )
    return (
        scan.before(commands, latest=max_aggregate("ts"))
        .groupBy("actor")
        .agg(
            F.count("*").alias("command_count"),
            F.sum("copies").alias("copy_count"),
            F.count_if(F.col("ts") < F.col("latest")).alias("lagging_count"),
            F.greatest(F.max(seconds_between("ts", "latest")), F.lit(0)).alias(
                "max_lag_seconds"
            ),
        )
    )
