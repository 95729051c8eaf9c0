"""Key, uniqueness and foreign-key checks. Each aggregates by value before joining, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when a strict check finds a row that violates a constraint."""


def count_stored_and_staged(
    stored_df: DataFrame, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value of ``columns`` in each input, as ``stored_count`` and ``staged_count``."""
    combined_df = stored_df.select(*columns, F.lit(True).alias("_stored")).unionByName(
        staged_df.select(*columns, F.lit(False).alias("_stored"))
    )
    return combined_df.groupBy(*columns).agg(
        F.count_if("_stored").alias("stored_count"),
        F.count_if(~F.col("_stored")).alias("staged_count"),
    )


def find_orphan_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return the non-null child keys with no matching parent, as ``missing_id`` and ``row_count``.

    Both arguments are single-column DataFrames.
    """
    child_counts = (
        child_keys.toDF("missing_id")
        .dropna()
        .groupBy("missing_id")
        .agg(F.count("*").alias("row_count"))
    )
    return child_counts.join(parent_keys.toDF("missing_id"), "missing_id", "left_anti")


def count_child_references(parent_keys: DataFrame, child_keys: DataFrame) -> DataFrame:
    """Return every parent key as ``parent_id``, with its number of child rows as ``reference_count``.

    Both arguments are single-column DataFrames.
    """
    child_counts = (
        child_keys.toDF("parent_id")
        .groupBy("parent_id")
        .agg(F.count("*").alias("reference_count"))
    )
    return (
        parent_keys.toDF("parent_id")
        .join(child_counts, "parent_id", "left")
        .fillna(0, ["reference_count"])
    )


def enforce_constraint(violations: DataFrame, rule: str, strict: bool) -> DataFrame:
    """Return ``violations``, or raise ``ConstraintViolation`` if ``strict`` is set and there are any."""
    if strict and (example := violations.first()):
        raise ConstraintViolation(f"{rule} violated, for example by {example.asDict()}")
    return violations
