"""Convert DataFrames to feed rows, so that ad hoc writes follow the same rules as point-of-sale writes.

Each statement has a single timestamp, ``at``, which defaults to the current local time, and assigns
only the columns present in its input DataFrame.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.sources.database import conform_to_schema
from tillwork.sources.schema import CHANGES, ORDERS, STAGED_ROWS


def build_commands(
    df: DataFrame, op: str, at: datetime | None = None, actor: str | None = None
) -> DataFrame:
    """Build commands of type ``op`` from rows with a ``seq`` and, as needed, order columns or a ``new_order_id``.

    ``actor`` defaults to the current session user.
    """
    assigned_columns = [
        name for name in df.columns if name in ORDERS.columns and name != ORDERS.key
    ]
    metadata_columns = {
        "op": F.lit(op),
        "ts": _timestamp_literal(at),
        "actor": F.current_user() if actor is None else F.lit(actor),
        "set_cols": F.lit(assigned_columns),
    }
    missing_columns = {
        name: F.lit(None)
        for name in CHANGES.columns
        if name not in (*df.columns, "seq")
    }
    return conform_to_schema(
        df.withColumns(missing_columns | metadata_columns), CHANGES
    )


def build_staged_rows(
    df: DataFrame, table_name: str, at: datetime | None = None, batch_id: int = 1
) -> DataFrame:
    """Build one staged insert into ``table_name`` from rows with a ``row_no`` and literal values for any of its columns."""
    value_columns = [name for name in df.columns if name != "row_no"]
    staged_df = df.select(
        "row_no",
        F.lit(batch_id).alias("batch_id"),
        _timestamp_literal(at).alias("received_at"),
        F.lit(table_name).alias("target_table"),
        F.lit(value_columns).alias("cols"),
        F.array(*(F.col(name).cast("string") for name in value_columns)).alias("vals"),
    )
    return conform_to_schema(staged_df, STAGED_ROWS)


def _timestamp_literal(at: datetime | None) -> Column:
    return F.lit((at or datetime.now()).isoformat())
