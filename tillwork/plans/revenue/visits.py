"""Visit duration and concurrency metrics. A visit runs from ``order_date`` to the order's earliest ``date_paid``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day, iso_weekday, seconds_between
from tillwork.operators.joins import isolated_lookup
from tillwork.operators.ordering import OrderedScan, total
from tillwork.sources.database import Database, Source, open_database


def get_visits(db: Database) -> DataFrame:
    """Return orders first paid at or after ``order_date``, adding ``first_paid`` and the ``wait`` in whole seconds."""
    first_bills = db.bills.groupBy("order_id").agg(
        F.min("date_paid").alias("first_paid")
    )
    return (
        db.orders.join(first_bills, "order_id")
        .filter(F.col("order_date") <= F.col("first_paid"))
        .withColumn("wait", seconds_between("order_date", "first_paid"))
    )


def running_orders_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrent orders per day and the time it was first reached.

    Includes orders still active from earlier days. Intervals are half-open: an order is not active at its end time.
    """
    db = open_database(spark, source)
    deltas = (
        get_visits(db)
        .filter(F.col("order_date") < F.col("first_paid"))
        .select(
            F.expr("stack(2, order_date, 1, first_paid, -1)").alias("moment", "change")
        )
        .groupBy("moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
    )
    scan = OrderedScan(["moment"])
    active_count = F.col("already_running") + F.col("change")
    return (
        scan.before(scan.slice(deltas), already_running=total("change"))
        .filter(F.col("started") > 0)
        .groupBy(truncate_to_day("moment").alias("order_day"))
        .agg(
            F.sum("started").alias("started_count"),
            F.max(active_count).alias("peak_running"),
            F.min_by("moment", F.struct(-active_count, "moment")).alias("peak_time"),
        )
    )


def time_to_bill_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the time from order to first bill, by weekday and hour of the order.

    Uses a histogram of wait times to avoid sorting all of an hour's orders in a single partition.
    """
    group_cols = ["iso_weekday", "order_hour"]
    scan = OrderedScan(["wait"], within=group_cols)
    histogram = scan.slice(
        get_visits(open_database(spark, source))
        .groupBy(
            iso_weekday("order_date").alias("iso_weekday"),
            F.hour("order_date").alias("order_hour"),
            "wait",
        )
        .agg(F.count("*").alias("orders"))
    )
    group_sizes = histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count")
    )
    scaled_rank = (F.col("shorter") + F.col("orders")) * 100
    percentiles = (
        F.min(
            F.when(scaled_rank >= F.col("order_count") * percent, F.col("wait"))
        ).alias(f"p{percent}_seconds")
        for percent in (50, 90, 99)
    )
    cumulative = scan.before(histogram, shorter=total("orders"))
    return (
        isolated_lookup(cumulative, group_sizes, group_cols)
        .groupBy(*group_cols, "order_count")
        .agg(*percentiles)
    )
