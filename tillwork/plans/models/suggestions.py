"""Recommend additional dishes for an order using item-to-item co-occurrence.

Each dish in the order scores its top neighbours by the share of its past baskets that also contained the
neighbour. Scores are integers, so their sums are independent of row order. Ties are broken by popularity.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day
from tillwork.operators.cooccurrence import find_frequent_pairs
from tillwork.operators.joins import lookup, union_all
from tillwork.operators.ordering import number_rows
from tillwork.plans.dishes.baskets import order_baskets
from tillwork.sources.database import Source, open_database
from tillwork.sources.scratch import materialize

# Shrinks the scores contributed by dishes that appear in only a few baskets.
_PRIOR_BASKETS = 5


def recommend_meals(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 3, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` additional dishes for each order on or after ``cutoff``, training on earlier orders.

    For evaluation, one dish is held out of each basket of two or more, chosen by the order's id.
    ``hit`` indicates whether the held-out dish was recommended.
    """
    db = open_database(spark, source)
    is_train = truncate_to_day("order_date") < cutoff
    held_out_item = F.col("items")[
        F.pmod("order_id", F.array_size("items")).cast("int")
    ]
    baskets = order_baskets(db)
    test_baskets = baskets.filter(~is_train & (F.array_size("items") > 1)).select(
        "order_id",
        held_out_item.alias("hidden_meal"),
        F.array_remove("items", held_out_item).alias("items"),
    )
    return recommend_dishes(
        test_baskets, baskets.filter(is_train), db.meals.select("meal_id"), count
    ).select(
        "order_id",
        "hidden_meal",
        "suggestions",
        F.array_contains("suggestions", F.col("hidden_meal")).alias("hit"),
    )


def compute_top_neighbours(history: DataFrame, neighbours: int) -> DataFrame:
    """Compute scores (``votes``) for the top ``neighbours`` of each dish (``voter``) from all ``history`` baskets."""
    directed_pairs = F.expr(
        "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b)"
    )
    neighbour_rank = F.row_number().over(
        Window.partitionBy("voter").orderBy(F.desc("shared"), "item")
    )
    return materialize(
        find_frequent_pairs(history)
        .select("shared", directed_pairs.alias("voter", "item", "baskets"))
        .withColumn("strength", neighbour_rank)
        .filter(F.col("strength") <= neighbours)
        .selectExpr(
            "voter",
            "item",
            f"shared * 1000000 DIV (baskets + {_PRIOR_BASKETS}) AS votes",
        )
    )


def recommend_dishes(
    baskets: DataFrame,
    history: DataFrame,
    dishes: DataFrame,
    count: int,
    neighbours: int = 24,
) -> DataFrame:
    """Add ``suggestions``: the top ``count`` of ``dishes`` not already in the basket, highest score first.

    ``baskets`` must have ``order_id`` and ``items`` columns. The cost per basket scales with its size and with
    ``neighbours``, but not with the number of dishes.
    """
    item_counts = (
        history.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("baskets"))
    )
    popularity = dishes.toDF("item").join(item_counts, "item", "left").fillna(0)
    ranks = number_rows(popularity, [F.desc("baskets"), "item"], "place").select(
        "item", "place"
    )
    basket_items = baskets.select("order_id", F.explode("items").alias("item"))
    candidates = lookup(
        basket_items.toDF("order_id", "voter"),
        compute_top_neighbours(history, neighbours),
        "voter",
    )
    # An unscored dish can only be recommended if its popularity rank is at most the basket size plus count.
    fallback_ranks = F.sequence(F.lit(1).cast("bigint"), F.array_size("items") + count)
    fallbacks = lookup(
        baskets.select("order_id", F.explode(fallback_ranks).alias("place")),
        ranks,
        "place",
    )
    scores = (
        union_all(
            [
                candidates,
                fallbacks.withColumn("votes", F.lit(0)),
                basket_items.withColumn("is_held", F.lit(True)),
            ]
        )
        .repartition("order_id")
        .groupBy("order_id", "item")
        .agg(F.sum("votes").alias("votes"), F.max("is_held").alias("is_held"))
        .filter(F.isnull("is_held"))
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct(-F.col("votes"), "place", "item"))
    )["item"]
    top_items = (
        lookup(scores, ranks, "item")
        .groupBy("order_id")
        .agg(F.slice(sorted_items, 1, count).alias("suggestions"))
    )
    return baskets.join(top_items, "order_id", "left").withColumn(
        "suggestions", F.coalesce("suggestions", F.array())
    )
