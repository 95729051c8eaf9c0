"""Productivity reports comparing hours worked and labour cost with revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, safe_divide
from tillwork.functions.times import truncate_to_month
from tillwork.operators.intervals import make_intervals_disjoint
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.plans.orders.billing import revenue_by_waiter
from tillwork.plans.staff.directory import join_staff_to_positions
from tillwork.plans.staff.shifts import minutes_covered, get_valid_shifts
from tillwork.sources.database import Source, open_database


def labour_cost_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly salary cost of each position as a share of that month's revenue.

    An employee's full salary is counted for every month in which they start a shift.
    """
    db = open_database(spark, source)
    active_staff = (
        get_valid_shifts(db)
        .select("employee_id", truncate_to_month("start").alias("month_start"))
        .distinct()
    )
    payroll = (
        lookup(active_staff, join_staff_to_positions(db), "employee_id")
        .groupBy("month_start", "title_id")
        .agg(
            F.count("*").alias("headcount"),
            F.sum("title_salary").cast(GROSS_TYPE).alias("salary_cost"),
        )
    )
    revenue = db.bills.groupBy(truncate_to_month("date_paid").alias("month_start")).agg(
        F.sum("paid_amount").alias("month_revenue")
    )
    return isolated_lookup(payroll, revenue, "month_start", "left").withColumn(
        "cost_share", safe_divide("salary_cost", "month_revenue")
    )


def revenue_per_hour_worked(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each waiter's revenue per hour worked."""
    db = open_database(spark, source)
    worked_minutes = (
        make_intervals_disjoint(get_valid_shifts(db), ["employee_id"])
        .groupBy("employee_id")
        .agg(minutes_covered().alias("worked_minutes"))
    )
    return (
        revenue_by_waiter(db)
        .join(db.employees, "employee_id", "left_semi")
        .join(worked_minutes, "employee_id", "left")
        .fillna(0, ["worked_minutes"])
        .withColumn(
            "revenue_per_hour", safe_divide(F.col("revenue") * 60, "worked_minutes")
        )
    )
