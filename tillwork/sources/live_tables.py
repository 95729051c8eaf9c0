"""Output tables of the order streams, and the overlays that merge them into the base tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators.mutations import append_rows, delete_keys, move_keys
from tillwork.operators.pruning import transform_prefiltered
from tillwork.sources.batch_tables import AppendTable, KeyedTable
from tillwork.sources.folders import Folder
from tillwork.sources.schema import (
    BILL_AMOUNT,
    BILLS,
    FRAUDS,
    ID_COUNTERS,
    LINES,
    ORDERS,
    ORDER_ORIGINS,
    OUTCOMES,
    Table,
)

NEW_ORDERS = AppendTable(
    "new_orders", f"seq bigint, {ORDERS.ddl}, outcome string", partition_by=["outcome"]
)
NEW_BILLS = KeyedTable(
    "new_bills",
    f"order_id bigint, seq bigint, bill_id bigint, paid_amount {BILL_AMOUNT}, date_paid timestamp_ntz",
    key=["order_id"],
)
ORDER_STATE = KeyedTable(
    "order_state", f"{ORDERS.ddl}, has_bill boolean, last_seq bigint", key=["order_id"]
)
# ORDER_STATE for reassignable IDs: the current order for each affected ID. ``held`` is false once an ID is released.
ID_STATE = KeyedTable(
    "id_state",
    f"{ORDER_STATE.schema}, held boolean, first_id bigint, opened_seq bigint, audited_count bigint",
    key=["order_id"],
)
# Records whether the order lines stored under ``stored_id`` now map to ``order_id``, so lines are never copied.
LINE_ORDER_MAPPING = KeyedTable(
    "line_homes",
    "order_id bigint, stored_id bigint, belong boolean",
    ["order_id", "stored_id"],
)
AUDIT_LOG = AppendTable("audit_log", f"{FRAUDS.ddl}, seq bigint")
COMMAND_OUTCOMES = AppendTable("command_outcomes", OUTCOMES.ddl)
LAST_IDS = {
    table: AppendTable(f"last_{table.key}", f"{table.key} bigint")
    for table in (ORDERS, BILLS, FRAUDS)
}


def with_streamed_rows(df: DataFrame, table: Table, folder: Folder) -> DataFrame:
    """Merge any streaming output for ``table`` in ``folder`` into the stored rows in ``df``."""
    for stream_table, apply_overlay in _OVERLAYS.get(table, []):
        if folder.table(stream_table.name).exists():
            df = apply_overlay(df, stream_table.read(folder))
    return df


def has_streamed_rows(table: Table, folder: Folder) -> bool:
    """Return whether ``folder`` contains streaming output for ``table``."""
    return any(
        folder.table(stream_table.name).exists()
        for stream_table, _ in _OVERLAYS.get(table, [])
    )


def _append_overlay(
    *columns: str, where: str = "true"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda base_df, new_df: append_rows(
        base_df, new_df.filter(where).selectExpr("*", *columns)
    )


def _upsert_overlay(where: str = "true") -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda base_df, updates_df: append_rows(
        delete_keys(base_df, updates_df, "order_id"), updates_df.filter(where)
    )


def _rekey_lines(lines: DataFrame, homes: DataFrame) -> DataFrame:
    current_order_id = F.max(F.when(F.col("belong"), F.col("order_id")))
    id_mapping_df = (
        homes.groupBy("stored_id").agg(current_order_id).toDF("order_id", "final_id")
    )
    return transform_prefiltered(
        lines,
        id_mapping_df,
        "order_id",
        lambda df: move_keys(df, id_mapping_df, "order_id"),
    )


_OVERLAYS = {
    ORDERS: [
        (NEW_ORDERS, _append_overlay(where="outcome = 'admitted'")),
        (ORDER_STATE, _upsert_overlay()),
        (ID_STATE, _upsert_overlay(where="held")),
    ],
    ORDER_ORIGINS: [(ID_STATE, _upsert_overlay(where="held"))],
    LINES: [(LINE_ORDER_MAPPING, _rekey_lines)],
    BILLS: [(NEW_BILLS, _append_overlay())],
    FRAUDS: [(AUDIT_LOG, _append_overlay())],
    OUTCOMES: [
        (NEW_ORDERS, _append_overlay("'insert' AS op")),
        (COMMAND_OUTCOMES, _append_overlay()),
    ],
    ID_COUNTERS: [
        (
            LAST_IDS[ORDERS],
            _append_overlay(f"'{ORDERS.name}' AS table_name", "order_id AS last_id"),
        )
    ],
}
