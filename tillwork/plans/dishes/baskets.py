"""Market basket analysis. An order's *basket* is its set of distinct known meals with a positive quantity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import safe_divide
from tillwork.operators.cooccurrence import (
    find_frequent_itemsets,
    find_frequent_pairs,
    drop_infrequent_items,
)
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.scratch import materialize


def order_baskets(db: Database) -> DataFrame:
    """Materialize the ``order_date`` and sorted ``items`` of each stored order with a non-empty basket.

    Basket size is bounded by the number of meals, regardless of how many lines an order has.
    """
    return materialize(
        lookup(db.lines.filter(F.col("qty") > 0), db.meals, "meal_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("meal_id")).alias("items"))
        .join(db.orders.select("order_id", "order_date"), "order_id")
    )


def meal_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Return meal pairs that co-occur in at least ``min_orders`` baskets, with their lift (observed / expected)."""
    baskets = order_baskets(open_database(spark, source))
    expected_count = safe_divide(
        "baskets_a", baskets.groupBy().count().scalar()
    ) * F.col("baskets_b")
    pairs = find_frequent_pairs(baskets, min_orders).withColumn(
        "lift", safe_divide("shared", expected_count)
    )
    return pairs.toDF("meal_a", "meal_b", "pair_orders", "orders_a", "orders_b", "lift")


def frequent_meal_sets(
    spark: SparkSession, source: Source, min_orders: int = 10, one_in: int = 500
) -> DataFrame:
    """Find all frequent itemsets of two or more meals, as candidates for set menus.

    An itemset is frequent if it appears in at least ``min_orders`` baskets and at least ``1 / one_in`` of all
    baskets. It is ``maximal`` if it has no frequent proper superset.
    """
    baskets = order_baskets(open_database(spark, source))
    min_support = max(min_orders, -(-baskets.count() // one_in))
    itemsets = materialize(
        find_frequent_itemsets(
            drop_infrequent_items(baskets, "order_id", min_support), min_support
        )
    )
    subsets = (
        itemsets.select("items", F.explode("items").alias("item"))
        .select(
            F.array_remove("items", F.col("item")).alias("items"),
            F.lit(True).alias("contained"),
        )
        .distinct()
    )
    return itemsets.join(subsets, "items", "left").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("meal_ids"),
        F.array_size("items").alias("set_size"),
        F.col("shared").alias("order_count"),
        F.col("contained").isNull().alias("maximal"),
    )


def set_menu_matches(
    spark: SparkSession, source: Source, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Find orders that contain a complete set menu, since order lines only record individual meals.

    A set menu is a menu category with ``min_size`` to ``max_size`` meals. ``full_sets`` is the number of
    complete sets in the order.
    """
    db = open_database(spark, source)
    set_keys = ["menu_l1", "set_name"]
    placements = (
        db.placements.selectExpr(
            "menu_l1", "menu_l2_name AS set_name", "meal AS meal_id"
        )
        .dropna()
        .distinct()
    )
    set_sizes = placements.groupBy(*set_keys).agg(F.count("*").alias("set_size"))
    set_menus = (
        isolated_lookup(
            placements,
            set_sizes.filter(F.col("set_size").between(min_size, max_size)),
            set_keys,
        )
        .groupBy(*set_keys)
        .agg(
            F.collect_list("meal_id").alias("courses"),
            F.max("meal_id").alias("meal_id"),
        )
    )
    order_portions = (
        isolated_lookup(
            db.lines,
            set_menus.select(F.explode("courses").alias("meal_id")).distinct(),
            "meal_id",
        )
        .groupBy("order_id", "meal_id")
        .agg(F.sum("qty").alias("portions"))
        .filter(F.col("portions") > 0)
        .groupBy("order_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("meal_id", "portions"))).alias(
                "tray"
            )
        )
        .filter(F.size("tray") >= min_size)
        .join(db.orders, "order_id", "left_semi")
    )
    # Use one meal per set menu as the join key, then check the others against the order's map of portions.
    portions = F.transform(
        "courses",
        lambda meal_id: F.coalesce(F.try_element_at("tray", meal_id), F.lit(0)),
    )
    return (
        lookup(
            order_portions.withColumn("meal_id", F.explode(F.map_keys("tray"))),
            set_menus,
            "meal_id",
        )
        .select(
            "order_id",
            *set_keys,
            F.array_size("courses").alias("set_size"),
            F.array_min(portions).alias("full_sets")
        )
        .filter(F.col("full_sets") > 0)
    )
