"""Approximate demand metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_month
from tillwork.operators.joins import lookup, union_all
from tillwork.sources.database import Source, open_database
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run

_MERGE_GROUPS = 256


def approx_orders_per_meal(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    precision: int = 13,
) -> DataFrame:
    """Estimate the distinct order count for each meal, per month and overall (rows with a null month).

    Writes ``meal_order_sketches``, one HyperLogLog sketch of ``2 ** precision`` registers per meal and
    month, and computes the result from that table alone. The standard error at precision 13 is about 1%.
    """
    db, out = open_run(approx_orders_per_meal, spark, source, out_dir)
    order_months = db.orders.select(
        "order_id", truncate_to_month("order_date").alias("month_start")
    ).filter("month_start IS NOT NULL")
    sketches = (
        lookup(db.lines.filter(F.col("qty") > 0), order_months, "order_id")
        .groupBy("meal_id", "month_start")
        .agg(
            F.hll_sketch_agg("order_id", precision).alias("sketch"),
            F.count("*").alias("line_count"),
        )
    )
    monthly_sketches = out.table("meal_order_sketches").write(sketches)
    overall_sketches = monthly_sketches.groupBy("meal_id").agg(
        F.hll_union_agg("sketch").alias("sketch"),
        F.sum("line_count").alias("line_count"),
    )
    return union_all([monthly_sketches, overall_sketches]).select(
        "meal_id",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("approx_orders"),
        "line_count",
    )


def approx_heavy_waiter_meals(
    spark: SparkSession, source: Source, one_in: int = 2000
) -> DataFrame:
    """Find heavy hitters in a single pass: (waiter, meal) pairs with at least ``1 / one_in`` of all order lines.

    Counts come from a frequent-items sketch whose error is below a quarter of that share. A threshold at
    three quarters of the share therefore keeps every pair that reaches it and none below half of it.
    """
    db = open_database(spark, source)
    max_items_tracked = 16 * one_in
    lines = lookup(db.lines, db.orders.select("order_id", "waiter"), "order_id").select(
        F.concat_ws(" ", "waiter", "meal_id").alias("pair"),
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    # Merge sketches in two stages so the final task reads a bounded number of them. The final merge
    # groups by a constant because Spark cannot combine sketches over empty input.
    merged_sketch = (
        lines.groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("lines").alias("lines"),
        )
    )
    pair_ids = F.split("item", " ").cast("array<bigint>")
    return (
        merged_sketch.select(
            "lines", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .filter(F.col("count") * one_in * 4 >= F.col("lines") * 3)
        .select(
            pair_ids[0].alias("waiter"),
            pair_ids[1].alias("meal_id"),
            F.col("count").alias("approx_lines"),
        )
    )
