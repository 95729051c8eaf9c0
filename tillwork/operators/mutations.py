"""Inserts, updates, deletes and key changes, as transformations that return the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup


def assignment_flag(column: str) -> Column:
    """Return the flag marking that a change sets ``column``, which distinguishes setting null from no update."""
    return F.col(f"sets_{column}")


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns in ``defaults`` that are missing from ``df``. Nulls in existing columns are preserved."""
    existing_cols = set(df.columns)
    return df.select(
        "*",
        *(
            value.alias(name)
            for name, value in defaults.items()
            if name not in existing_cols
        ),
    )


def append_rows(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Append ``new_rows`` to ``table``. Missing columns get their default or null; extra columns are dropped."""
    filled_df = apply_defaults(
        new_rows, {**dict.fromkeys(table.columns, F.lit(None)), **(defaults or {})}
    )
    return table.unionByName(
        filled_df.select(
            *(F.col(name).cast(data_type) for name, data_type in table.dtypes)
        )
    )


def update_by_key(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    order_by: str = "seq",
) -> DataFrame:
    """Update each of ``columns`` from the latest change that sets it. Unmatched changes are ignored.

    ``changes`` has the new value and an ``assignment_flag`` for each column. Changes are aggregated to one
    row per key before the join.
    """
    latest_changes = changes.groupBy(key).agg(
        *(
            F.bool_or(assignment_flag(name)).alias(f"_assigned_{name}")
            for name in columns
        ),
        *(
            F.max_by(name, F.when(assignment_flag(name), F.col(order_by))).alias(
                f"_new_{name}"
            )
            for name in columns
        ),
    )
    update_exprs = {
        name: F.when(F.col(f"_assigned_{name}"), F.col(f"_new_{name}")).otherwise(
            F.col(name)
        )
        for name in columns
    }
    return (
        table.join(latest_changes, key, "left")
        .withColumns(update_exprs)
        .select(*table.columns)
    )


def delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows of ``table`` whose ``key`` is in ``keys``. Rows with a null key are kept."""
    return isolated_lookup(table, keys.select(key), key, "left_anti")


def change_keys(table: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Remap ``key`` using ``mapping``, which has two columns: distinct old values and non-null new values."""
    joined_df = isolated_lookup(table, mapping.toDF(key, "_new_key"), key, "left")
    return joined_df.withColumn(key, F.coalesce("_new_key", key)).drop("_new_key")


def move_keys(table: DataFrame, moves: DataFrame, key: str) -> DataFrame:
    """Remap ``key`` like ``change_keys``, but delete rows whose key maps to null."""
    flagged_moves = moves.toDF(key, "_new_key").withColumn(
        "_deleted", F.isnull("_new_key")
    )
    remaining_df = isolated_lookup(table, flagged_moves, key, "left").filter(
        "_deleted IS NOT TRUE"
    )
    return remaining_df.withColumn(key, F.coalesce("_new_key", key)).drop(
        "_new_key", "_deleted"
    )
