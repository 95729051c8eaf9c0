"""Sales by meal, category and menu. Order lines are aggregated per meal before the join to menu placements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.money import GROSS_TYPE, line_gross, safe_divide
from tillwork.functions.times import truncate_to_month
from tillwork.operators.joins import flag_key_exists, isolated_lookup, lookup
from tillwork.operators.ordering import OrderedScan, total
from tillwork.plans.orders.pricing import with_price
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.scratch import materialize


def menu_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales by category, by menu and overall. A meal with multiple placements counts once per group."""
    db = open_database(spark, source)
    rollup_levels = F.expr(
        "stack(3, 'category', menu_l1_id, category, 'menu', menu_l1_id, NULL, 'total', NULL, NULL)"
    )
    meal_groups = (
        _get_menu_placements(db)
        .select("meal_id", rollup_levels.alias("grain", "menu_l1_id", "category"))
        .distinct()
    )
    return (
        isolated_lookup(meal_groups, _aggregate_meal_sales(db), "meal_id")
        .groupBy("grain", "menu_l1_id", "category")
        .agg(
            F.count("*").alias("meal_count"),
            F.sum("portions").alias("portions"),
            F.sum("gross").alias("gross"),
        )
    )


def top_meals_per_category(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` meals by portions sold for each menu category and month, including ties."""
    db = open_database(spark, source)
    monthly_sales = _aggregate_meal_sales(
        db, truncate_to_month("order_date").alias("month_start")
    ).filter(F.col("month_start").isNotNull() & (F.col("portions") > 0))
    partition_cols = ["month_start", "menu_l1_id", "category"]
    # A window partition has at most one row per meal, and Spark only shuffles each task's top-ranked rows.
    rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("portions"))
    )
    return (
        monthly_sales.join(
            _get_menu_placements(db).dropna(subset=["category"]).distinct(), "meal_id"
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .select(*partition_cols, "meal_id", "portions", F.col("place").cast("bigint"))
    )


def meal_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify meals by the cumulative sales share of higher-grossing meals: A below 80%, B below 95%, else C."""
    meal_sales = materialize(
        _aggregate_meal_sales(open_database(spark, source)).filter(F.col("gross") > 0)
    )
    scan = OrderedScan(["gross"])
    totals_by_gross = scan.slice(
        meal_sales.groupBy("gross").agg(F.sum("gross").alias("tied"))
    )
    preceding_gross = F.col("better")
    total_gross = F.col("overall")
    abc_class = F.when(preceding_gross * 100 < total_gross * a_percent, "A").when(
        preceding_gross * 100 < total_gross * b_percent, "B"
    )
    return (
        isolated_lookup(
            meal_sales, scan.after(totals_by_gross, better=total("tied")), "gross"
        )
        .withColumn("overall", meal_sales.agg(F.sum("gross")).scalar())
        .withColumns(
            {
                "share_before": safe_divide(preceding_gross, total_gross),
                "abc_class": abc_class.otherwise("C"),
            }
        )
        .select("meal_id", "gross", "share_before", "abc_class")
    )


def menu_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find meals that are ordered but not on any menu, on a menu but never ordered, or neither listed nor ordered."""
    db = open_database(spark, source)
    order_meals = (
        db.lines.filter(F.col("qty") > 0).select("order_id", "meal_id").distinct()
    )
    demand = (
        lookup(order_meals, db.orders.select("order_id", "order_date"), "order_id")
        .groupBy("meal_id")
        .agg(
            F.count("*").alias("order_count"), F.max("order_date").alias("last_ordered")
        )
    )
    is_listed = F.col("listed")
    is_ordered = F.col("order_count") > 0
    gap_type = (
        F.when(is_ordered, "ordered_off_menu")
        .when(is_listed, "never_ordered")
        .otherwise("unused")
    )
    return (
        flag_key_exists(
            db.meals,
            "meal_id",
            _get_menu_placements(db).select("meal_id").distinct(),
            "listed",
        )
        .join(demand, "meal_id", "left")
        .fillna(0, ["order_count"])
        .filter(~(is_listed & is_ordered))
        .select(
            "meal_id", "meal_name", gap_type.alias("gap"), "order_count", "last_ordered"
        )
    )


def _get_menu_placements(db: Database) -> DataFrame:
    """Return the placements that reference an existing menu."""
    placements = db.placements.selectExpr(
        "menu_l1 AS menu_l1_id", "menu_l2_name AS category", "meal AS meal_id"
    )
    return lookup(placements, db.menus, "menu_l1_id", "left_semi")


def _aggregate_meal_sales(db: Database, *period_cols: Column) -> DataFrame:
    """Aggregate ``portions`` and ``gross`` per known meal across billed orders, net of voided portions."""
    billed_orders = db.orders.filter(db.rules.is_billed()).select(
        "order_id", "order_date"
    )
    portions = (
        lookup(db.lines.filter(F.col("qty").isNotNull()), billed_orders, "order_id")
        .groupBy("meal_id", *period_cols)
        .agg(F.sum("qty").alias("portions"))
    )
    return with_price(db, portions).withColumn(
        "gross", line_gross("portions").cast(GROSS_TYPE)
    )
