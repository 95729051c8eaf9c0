"""Compact patches and streaming output into full tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources.control_totals import write_with_totals
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    BILLS,
    CHANGES,
    COMMANDS,
    LINES,
    ORDERS,
    STAGED_ROWS,
    TABLES,
    Table,
)

_BY_ORDER = (ORDERS, LINES, BILLS)
_FEEDS = (CHANGES, COMMANDS, STAGED_ROWS)


def compact_tables(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    file_rows: int = 2_000_000,
) -> DataFrame:
    """Rewrite orders, lines and bills in full, sorted by ``order_id``, in files of at most ``file_rows`` rows.

    This clusters recent orders into a few files, so later patches rewrite fewer files and micro-batches scan fewer.
    Returns ``control_totals``: the row counts, null counts and monetary totals of the written data.
    """
    db, out = open_run(compact_tables, spark, source, out_dir, options=(file_rows,))
    return write_with_totals(
        out,
        {table.name: _sort_table(db, table) for table in _BY_ORDER},
        maxRecordsPerFile=file_rows,
    )


def consolidate_database(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    file_rows: int = 2_000_000,
) -> DataFrame:
    """Merge the input and all previous outputs into one folder that replaces them as the source for later jobs.

    Writes every table as ``compact_tables`` does. The audit log, outcomes, ID counters, origins and archived
    revenue are included, so commands are not reapplied, IDs are not reused and the rating is preserved. Feeds are
    not copied: list their landing folder first. Archives and rejected rows remain in their original locations.
    Returns ``control_totals``.
    """
    db, out = open_run(
        consolidate_database, spark, source, out_dir, options=(file_rows,)
    )
    tables = [
        table for table in TABLES.values() if table not in _FEEDS and db.has(table)
    ]
    return write_with_totals(
        out,
        {table.name: _sort_table(db, table) for table in tables},
        maxRecordsPerFile=file_rows,
    )


def _sort_table(db: Database, table: Table) -> DataFrame:
    """Sort by all columns so that the rows of a very large order are spread across multiple files."""
    leading_columns = ["order_id"] if table in _BY_ORDER else []
    return db[table].orderBy(*leading_columns, *table.columns)
