"""Item co-occurrence counts and frequent itemsets, without exploding baskets into pairs.

Each basket is a row with an ``items`` array of distinct bigint ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.tasks import Batches, map_batches
from tillwork.sources.scratch import materialize

_ITEMS_PER_CHUNK = 2_000_000


def find_frequent_pairs(baskets: DataFrame, min_support_count: int = 1) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_support_count`` baskets.

    ``shared`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are the counts for each item.
    The counts are the Gram matrix of the sparse basket-by-item matrix. Each task computes partial products
    for its own baskets in bounded chunks, and only the entries of those products are shuffled.
    """
    pair_counts = materialize(
        map_batches(
            baskets.select("items"),
            _count_cooccurrences,
            "item_a bigint, item_b bigint, shared bigint",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_support_count)
    )
    item_counts = pair_counts.filter("item_a = item_b").select("item_a", "shared")
    pairs = lookup(
        pair_counts.filter("item_a < item_b"),
        item_counts.toDF("item_a", "baskets_a"),
        "item_a",
    )
    return lookup(pairs, item_counts.toDF("item_b", "baskets_b"), "item_b")


def drop_infrequent_items(
    baskets: DataFrame, key: str, min_support_count: int
) -> DataFrame:
    """Drop items below ``min_support_count``, then baskets (identified by ``key``) with fewer than two items."""
    basket_items = baskets.select(key, F.explode("items").alias("item"))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support_count)
    )
    filtered_df = lookup(basket_items, frequent_items, "item", "left_semi")
    return materialize(
        filtered_df.groupBy(key)
        .agg(F.collect_list("item").alias("items"))
        .filter(F.array_size("items") > 1)
    )


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return each sorted set of two or more ``items`` that meets ``min_support_count``, with its support count.

    Each itemset grows from its rarest item, one item per iteration. Each prefix has a projected database
    (``rest``): the baskets that contain it, reduced to the items that can still extend it, with identical
    projections aggregated. MLlib's FP-growth is unsuitable: its trees are as deep as the largest basket, and
    one basket with a few thousand items overflows the executor's stack.
    """
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    itemset_levels = [
        materialize(
            find_frequent_pairs(baskets, min_support_count).select(
                F.array(
                    F.when(a_is_rarer, F.col("item_a")).otherwise(F.col("item_b"))
                ).alias("prefix"),
                F.when(a_is_rarer, F.col("item_b"))
                .otherwise(F.col("item_a"))
                .alias("item"),
                "shared",
            )
        )
    ]
    projected_df = baskets.selectExpr(
        "explode(items) AS item", "items AS rest"
    ).selectExpr("array(item) AS prefix", "rest", "1 AS shared")
    while not itemset_levels[-1].isEmpty():
        extensions = (
            itemset_levels[-1]
            .groupBy("prefix")
            .agg(F.sort_array(F.collect_list("item")).alias("extensions"))
        )
        projected_df = materialize(
            isolated_lookup(
                projected_df,
                extensions.filter(F.array_size("extensions") > 1),
                "prefix",
            )
            .withColumn("rest", F.array_intersect("extensions", "rest"))
            .groupBy("prefix", "rest")
            .agg(F.sum("shared").alias("shared"))
            .selectExpr("*", "posexplode(rest) AS (place, item)")
            .selectExpr(
                "array_append(prefix, item) AS prefix",
                "slice(rest, place + 2, size(rest)) AS rest",
                "shared",
            )
        )
        support_counts = (
            projected_df.withColumn("item", F.explode("rest"))
            .groupBy("prefix", "item")
            .agg(F.sum("shared").alias("shared"))
        )
        itemset_levels.append(
            support_counts.filter(F.col("shared") >= min_support_count)
        )
    return union_all(itemset_levels).selectExpr(
        "sort_array(array_append(prefix, item)) AS items", "shared"
    )


def _count_cooccurrences(batches: Batches) -> Batches:
    """Yield the co-occurrence matrix's upper triangle by row. Each row counts the items in one item's baskets."""
    for baskets in _iter_basket_chunks(batches):
        flat_items = baskets.flatten().to_numpy()
        sort_order = np.argsort(flat_items)
        items, starts = np.unique(flat_items[sort_order], return_index=True)
        baskets_by_item = np.split(
            baskets.value_parent_indices().to_numpy()[sort_order], starts[1:]
        )
        for item, basket_idx in zip(items, baskets_by_item):
            paired_items, counts = (
                column.to_numpy()
                for column in baskets.take(basket_idx)
                .flatten()
                .value_counts()
                .flatten()
            )
            matrix_row = pa.record_batch(
                {
                    "item_a": np.full_like(paired_items, item),
                    "item_b": paired_items,
                    "shared": counts,
                }
            )
            yield matrix_row.filter(paired_items >= item)


def _iter_basket_chunks(batches: Batches) -> Iterator[pa.ListArray]:
    buffer, item_count = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        item_count += len(batch["items"].values)
        if item_count >= _ITEMS_PER_CHUNK:
            yield pa.concat_arrays(buffer)
            buffer, item_count = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
