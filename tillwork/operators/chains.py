"""Value propagation along parent-child chains of any length, using pointer doubling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup, union_all
from tillwork.sources.scratch import materialize


def aggregate_ancestors(
    nodes: DataFrame, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each ``node`` with its ``value`` combined with the values of all its ancestors.

    ``nodes`` has columns ``node``, ``parent`` (another node or null) and ``value``. The graph must be acyclic,
    and ``combine(value, ancestor_value)`` must be associative. Each iteration doubles the distance covered,
    so a chain of length n takes log n iterations, each over the nodes that have not reached their root.
    """
    resolved_dfs = []
    while True:
        nodes = materialize(nodes.select("node", "parent", "value"))
        resolved_dfs.append(nodes.filter(F.isnull("parent")))
        pending_df = nodes.filter(F.isnotnull("parent"))
        if pending_df.isEmpty():
            return union_all(resolved_dfs).drop("parent")
        ancestors = union_all([*resolved_dfs, pending_df]).toDF(
            "parent", "next_parent", "above"
        )
        nodes = lookup(pending_df, ancestors, "parent").withColumns(
            {
                "parent": F.col("next_parent"),
                "value": combine(F.col("value"), F.col("above")),
            }
        )
