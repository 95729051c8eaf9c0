"""Helpers for building small test tables from Python tuples and collecting results as tuples."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwork import ENGLISH, Database, Rules
from tillwork.sources.schema import BILL_AMOUNT, INPUT_TABLES, PRICE, RATE, TABLES

Tables = dict[str, list[tuple]]

NOON = datetime(2024, 1, 5, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    PRICE: pa.decimal128(12, 2),
    RATE: pa.decimal128(5, 4),
    BILL_AMOUNT: pa.decimal128(28, 6),
}

# Synthetic restaurant data with one open order: two soups at 100 each with a 10% discount, totaling 180.
SAMPLE_TABLES: Tables = {
    "positions": [
        (1, "waiter", Decimal(500), 8),
        (2, "cook", Decimal(600), 8),
        (3, "administrator", Decimal(700), 8),
    ],
    "employees": [
        (1, "Ada", "Stone", "May", 1),
        (2, "Bo", "Reed", "Lee", 2),
        (3, "Cy", "Marsh", "Jo", 3),
    ],
    "menu_level1": [(1, "Lunch")],
    "meals": [(1, "Soup", Decimal(100)), (2, "Tea", Decimal("2.50"))],
    "menu_level2": [(1, 1, 1, "Starters")],
    "discounts": [
        (1, Decimal(0), "none"),
        (2, Decimal("0.10"), "silver"),
        (3, Decimal("0.15"), "gold"),
    ],
    "guest_orders": [(7, 1, NOON, 2, "open")],
    "orders_details": [(7, 1, 2)],
}


def command(
    seq: int,
    op: str,
    order_id: int | None = 7,
    *,
    ts: datetime = NOON,
    actor: str = "till",
    to: int | None = None,
    **assignments: object,
) -> tuple:
    """Build a command feed row that sets the given order columns."""
    values = [
        assignments.get(name) for name in ("waiter", "order_date", "discount", "status")
    ]
    return (seq, ts, actor, order_id, op, list(assignments), *values, to)


def staged(
    row_no: int, table: str, batch: int | None = None, **literals: str | None
) -> tuple:
    """Build a staging row. The batch ID defaults to the row number."""
    return (
        row_no,
        row_no if batch is None else batch,
        NOON,
        table,
        list(literals),
        list(literals.values()),
    )


def to_arrow(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def save_tables(folder: Path, tables: Tables) -> Path:
    """Write the tables to ``folder`` as Parquet. Omitted input tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in {table.name for table in INPUT_TABLES} | tables.keys():
        pq.write_table(to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return folder


def save_in_files(folder: Path, tables: Tables, file_rows: int) -> Path:
    """Like ``save_tables``, but split orders, lines and bills into files of ``file_rows`` rows, named by row offset."""
    split_tables = {
        name for name in ("guest_orders", "orders_details", "bills") if tables.get(name)
    }
    folder.mkdir()
    for name in {table.name for table in INPUT_TABLES} - split_tables:
        pq.write_table(to_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    for name in split_tables:
        (table_dir := folder / f"{name}.parquet").mkdir()
        for start in range(0, len(tables[name]), file_rows):
            pq.write_table(
                to_arrow(name, tables[name][start : start + file_rows]),
                table_dir / f"{start}.parquet",
            )
    return folder


def bistro(
    spark: SparkSession, rules: Rules = ENGLISH, **overrides: list[tuple]
) -> Database:
    """Build the sample restaurant database with optional table overrides."""
    dfs = {
        name: spark.createDataFrame(to_arrow(name, rows), TABLES[name].ddl)
        for name, rows in {**SAMPLE_TABLES, **overrides}.items()
        if rows
    }
    return Database.from_frames(spark, rules, **dfs)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def written(spark: SparkSession, folder: Path, table_name: str) -> DataFrame:
    """Read a table from a job's output folder."""
    return spark.read.parquet(str(folder / f"{table_name}.parquet"))


def load_tables(folder: Path) -> Tables:
    """Load the input tables in ``folder`` as lists of tuples."""
    tables = {
        table.name: pq.read_table(folder / f"{table.name}.parquet")
        for table in INPUT_TABLES
    }
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }
