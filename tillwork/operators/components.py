"""Connected components, using the alternating star contraction of Kiveris et al. (SoCC 2014).

Each step is a per-node minimum and a lookup join, so a high-degree node's neighbours are never collected in
one task. The number of steps grows with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup
from tillwork.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of non-null node ids and is treated as undirected.
    """
    endpoints = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    directed_edges = materialize(
        endpoints.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has no other edges."""
    endpoints = edges.select(
        F.expr("stack(2, node, true, root, false)").alias("id", "links_down")
    )
    return (
        endpoints.groupBy("id")
        .agg((F.bool_or("links_down") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = (
        edges.groupBy(F.col("node").alias("id"))
        .agg(F.min("root").alias("lowest"))
        .toDF("root", "lowest")
    )
    joined_df = isolated_lookup(edges, min_roots, "root", "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = isolated_lookup(edges, min_roots, "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
