"""Time sheet reports. Time in overlapping or duplicate shifts is never double-counted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import safe_divide
from tillwork.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    truncate_to_day,
    from_micros,
    truncate_to_month,
    to_micros,
    floor_divide,
)
from tillwork.operators.intervals import (
    make_intervals_disjoint,
    merge_intervals,
    find_uncovered_points,
)
from tillwork.operators.joins import flag_key_exists, lookup
from tillwork.plans.staff.directory import join_staff_to_positions, servers
from tillwork.sources.database import Database, Source, open_database

_HOURS_PER_CHUNK = 1024


def get_valid_shifts(db: Database) -> DataFrame:
    """Return shifts with a non-null ``employee_id`` and a ``start`` before their ``finish``."""
    shifts = db.time_sheet.toDF("employee_id", "start", "finish")
    return shifts.filter(
        F.col("employee_id").isNotNull() & (F.col("start") < F.col("finish"))
    )


def minutes_covered() -> Column:
    """Return an aggregate expression for the total duration of disjoint intervals, in whole minutes."""
    return floor_divide(
        F.sum(to_micros("finish") - to_micros("start")), MICROS_PER_MINUTE
    )


def merge_overlapping_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate each employee's shifts and merge overlapping or adjacent ones into continuous intervals."""
    merged_shifts = merge_intervals(
        get_valid_shifts(open_database(spark, source)).distinct(), ["employee_id"]
    )
    return merged_shifts.toDF(
        "employee_id", "spell_start", "spell_finish", "shift_count"
    )


def hours_against_standard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's monthly time worked, overtime and shortfall against their position's standard day.

    A shift is attributed to its start date. Overtime on one day does not offset a shortfall on another.
    """
    db = open_database(spark, source)
    group_cols = ["employee_id", "work_day"]
    daily_minutes = (
        make_intervals_disjoint(
            get_valid_shifts(db).withColumn("work_day", truncate_to_day("start")),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(minutes_covered().alias("minutes"))
    )
    excess_minutes = F.col("minutes") - F.col("work_hours").cast("bigint") * 60
    return (
        lookup(
            daily_minutes,
            join_staff_to_positions(db, "left").select("employee_id", "work_hours"),
            "employee_id",
        )
        .groupBy("employee_id", truncate_to_month("work_day").alias("month_start"))
        .agg(
            F.count("*").alias("days_worked"),
            F.sum("minutes").alias("worked_minutes"),
            F.sum(F.when(excess_minutes < 0, 0).otherwise(excess_minutes)).alias(
                "overtime_minutes"
            ),
            F.sum(F.when(excess_minutes > 0, 0).otherwise(-excess_minutes)).alias(
                "short_minutes"
            ),
        )
    )


def orders_outside_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders taken while their waiter was not clocked in, with the previous and next shifts."""
    db = open_database(spark, source)
    orders = db.orders.select("order_id", "waiter", "order_date").filter(
        F.col("order_date").isNotNull()
    )
    shifts = get_valid_shifts(db).withColumnRenamed("employee_id", "waiter")
    return find_uncovered_points(
        orders, shifts, ["waiter"], at="order_date", key="order_id"
    )


def staffing_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Compare staff on duty with orders taken, for every clock hour that has either."""
    db = open_database(spark, source)
    hour_ranges = get_valid_shifts(db).select(
        "employee_id",
        floor_divide(to_micros("start"), MICROS_PER_HOUR).alias("start"),
        (floor_divide(to_micros("finish") - 1, MICROS_PER_HOUR) + 1).alias("finish"),
    )
    # Pre-aggregate employees with the same hour range before exploding it into one row per hour.
    headcounts = (
        flag_key_exists(
            make_intervals_disjoint(hour_ranges, ["employee_id"]),
            "employee_id",
            servers(db),
            "serves",
        )
        .groupBy("start", "finish")
        .agg(F.count("*").alias("staff"), F.count_if("serves").alias("servers"))
    )
    chunk_start = F.col("stretch")
    last_hour = F.col("finish") - 1
    hourly_staff = (
        headcounts.withColumn(
            "stretch",
            F.explode(F.sequence("start", last_hour, F.lit(_HOURS_PER_CHUNK))),
        )
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _HOURS_PER_CHUNK - 1, last_hour)
                )
            ),
        )
        .groupBy("hour")
        .agg(
            F.sum("staff").alias("staff_on_duty"),
            F.sum("servers").alias("servers_on_duty"),
        )
    )
    hourly_orders = (
        db.orders.filter(F.col("order_date").isNotNull())
        .groupBy(floor_divide(to_micros("order_date"), MICROS_PER_HOUR).alias("hour"))
        .agg(F.count("*").alias("order_count"))
    )
    return (
        hourly_staff.join(hourly_orders, "hour", "full")
        .fillna(0)
        .select(
            from_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
            "staff_on_duty",
            "servers_on_duty",
            "order_count",
            safe_divide("order_count", "servers_on_duty").alias("orders_per_server"),
        )
    )
