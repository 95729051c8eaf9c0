"""Revenue reports based on stored bill amounts. Sums are exact, ignore nulls and are null if all amounts are null."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.money import safe_divide
from tillwork.functions.times import truncate_to_day, truncate_to_month
from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.ordering import compute_range_bounds
from tillwork.operators.ranking import amount_bucket, with_rank
from tillwork.plans.orders.billing import join_bills_to_waiters
from tillwork.plans.staff.directory import get_employee_names
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.scratch import materialize
from tillwork.sources.snapshots import SnapshotStore


def bill_revenue_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bill with the waiter, daily and overall revenue totals and its share of the waiter's total."""
    db = open_database(spark, source)
    revenue = F.sum("paid_amount")
    bills_with_day = db.bills.withColumn("bill_day", truncate_to_day("date_paid"))
    bills = lookup(
        bills_with_day, db.orders.select("order_id", "waiter"), "order_id", "left"
    )
    waiter_totals = bills.groupBy("waiter").agg(revenue.alias("waiter_revenue"))
    daily_totals = bills_with_day.groupBy("bill_day").agg(revenue.alias("day_revenue"))
    return isolated_lookup(
        isolated_lookup(bills, waiter_totals, "waiter", "left"),
        daily_totals,
        "bill_day",
        "left",
    ).select(
        "bill_id",
        "paid_amount",
        "waiter",
        "waiter_revenue",
        "day_revenue",
        db.bills.agg(revenue).scalar().alias("total_revenue"),
        safe_divide("paid_amount", "waiter_revenue").alias("waiter_share"),
    )


def revenue_calendar_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up billed revenue by day, month and year, with a row for undated bills and a grand total."""
    db = open_database(spark, source)
    day = F.col("bill_day")
    daily = db.bills.groupBy(truncate_to_day("date_paid").alias("bill_day")).agg(
        F.count("*").alias("bill_count"),
        F.count_if(F.col("paid_amount").isNull()).alias("unpriced_count"),
        F.sum("paid_amount").alias("revenue"),
    )
    aggs = [
        F.coalesce(F.sum("bill_count"), F.lit(0)).alias("bill_count"),
        F.coalesce(F.sum("unpriced_count"), F.lit(0)).alias("unpriced_count"),
        F.sum("revenue").alias("revenue"),
    ]
    has_date = F.col("bill_year").isNotNull()
    periods = (
        daily.withColumns(
            {
                "bill_year": F.year(day),
                "bill_month": F.month(day),
                "day_of_month": F.dayofmonth(day),
            }
        )
        .groupingSets(
            [
                ["bill_year", "bill_month", "day_of_month"],
                ["bill_year", "bill_month"],
                ["bill_year"],
            ],
            "bill_year",
            "bill_month",
            "day_of_month",
        )
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'year' END"
            ).alias("grain"),
            *aggs
        )
        .filter(has_date | (F.col("grain") == "year"))
        .withColumn("grain", F.when(has_date, F.col("grain")).otherwise("undated"))
    )
    return union_all(
        [periods, daily.agg(F.lit("total").alias("grain"), *aggs)]
    ).selectExpr("grain", "* EXCEPT (grain)")


def waiter_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each waiter's daily revenue with a rolling seven-day sum and a running total."""
    db = open_database(spark, source)
    daily = (
        join_bills_to_waiters(db, get_dated_bill_amounts(db))
        .groupBy("waiter", truncate_to_day("date_paid").alias("bill_day"))
        .agg(F.sum("paid_amount").alias("revenue"))
    )
    # Each window partition has at most one row per calendar day, regardless of the waiter's bill volume.
    window = Window.partitionBy("waiter").orderBy(F.unix_date("bill_day"))
    return daily.withColumns(
        {
            "week_revenue": F.sum("revenue").over(window.rangeBetween(-6, 0)),
            "running_revenue": F.sum("revenue").over(window),
            "previous_day": F.lag("bill_day").over(window),
        }
    )


def top_waiters_by_month(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` waiters by revenue, including ties, with their rank in the previous month."""
    db = open_database(spark, source)
    monthly = (
        join_bills_to_waiters(db, get_dated_bill_amounts(db))
        .groupBy(
            truncate_to_month("date_paid").alias("month_start"),
            F.col("waiter").alias("employee_id"),
        )
        .agg(F.sum("paid_amount").alias("revenue"))
    )
    with_names = materialize(lookup(monthly, get_employee_names(db), "employee_id"))
    ranked = materialize(
        with_rank(
            with_names,
            [F.col("revenue")],
            "place",
            F.desc,
            amount_bucket("revenue"),
            ["month_start"],
        )
    )
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "employee_id",
        F.col("place").alias("previous_place"),
    )
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(previous_ranks, ["month_start", "employee_id"], "left")
        .select(
            "month_start",
            "employee_id",
            "full_name",
            "revenue",
            "place",
            "previous_place",
        )
    )


def refresh_waiter_revenue(
    spark: SparkSession, source: Source, out_dir: Location | None = None, runs: int = 3
) -> DataFrame:
    """Incrementally refresh revenue per waiter and month by merging new bills, including late-arriving ones.

    Bills are processed in ``runs`` consecutive ranges of ``bill_id``. Each run starts from the latest snapshot
    under ``waiter_revenue`` and skips the bills it already includes. Returns the current summary.
    """
    db, out = open_run(refresh_waiter_revenue, spark, source, out_dir, incremental=True)

    def summarize(*dfs: DataFrame) -> DataFrame:
        return (
            union_all(dfs)
            .groupBy("waiter", "month_start")
            .agg(
                F.sum("bill_count").alias("bill_count"),
                F.sum("revenue").alias("revenue"),
                F.max("last_paid").alias("last_paid"),
            )
        )

    def to_summary_rows(bills: DataFrame) -> DataFrame:
        return join_bills_to_waiters(db, bills.dropna(subset=["date_paid"])).select(
            "waiter",
            truncate_to_month("date_paid").alias("month_start"),
            F.lit(1).alias("bill_count"),
            F.col("paid_amount").alias("revenue"),
            F.col("date_paid").alias("last_paid"),
        )

    store = SnapshotStore(
        out / "waiter_revenue", initial=summarize(to_summary_rows(db.bills.limit(0)))
    )
    for upper_bound in compute_range_bounds(db.bills, F.col("bill_id"), runs):
        store.advance(
            db.bills,
            "bill_id",
            upper_bound,
            lambda prev, bills: summarize(prev, to_summary_rows(bills)),
        )
    return store.current()


def approx_bill_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts per month and overall (the row with a null ``month_start``).

    Each estimate is an actual bill amount with a relative rank error of at most ``1 / accuracy``.
    """
    db = open_database(spark, source)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount_as_double = F.col("paid_amount").cast("double")
    amounts = get_dated_bill_amounts(db).select(
        F.explode(F.array(truncate_to_month("date_paid"), F.lit(None))).alias(
            "month_start"
        ),
        "paid_amount",
    )
    estimates = amounts.groupBy("month_start").agg(
        F.percentile_approx(amount_as_double, list(quantiles.values()), accuracy).alias(
            "estimates"
        )
    )
    # The quantile sketch stores doubles, so a second pass recovers the exact decimal amount of each estimate.
    exact_amounts = (
        F.min(
            F.when(amount_as_double == F.col("estimates")[index], F.col("paid_amount"))
        ).alias(name)
        for index, name in enumerate(quantiles)
    )
    return (
        isolated_lookup(amounts, estimates, "month_start", match_nulls=True)
        .groupBy("month_start")
        .agg(F.count("*").alias("bill_count"), *exact_amounts)
    )


def get_dated_bill_amounts(db: Database) -> DataFrame:
    """Return bills with a non-null amount and payment date."""
    return db.bills.filter(
        F.col("paid_amount").isNotNull() & F.col("date_paid").isNotNull()
    )
