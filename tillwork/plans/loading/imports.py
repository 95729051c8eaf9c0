"""Single-table imports that follow the bulk load rules.

Each writes ``quarantine`` and the target table, either in full or as a ``patch`` containing only the new rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.plans.loading.loads import (
    advance_counters,
    build_insert_changes,
    validate_staged_rows,
    get_rejected_rows,
)
from tillwork.plans.loading.staged import select_table_rows, targets_tables
from tillwork.sources.changes import patch_option, write_changes
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, LINES, MEALS, TIME_SHEET, Table


def import_time_sheet(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Import worked shifts with loosely formatted timestamp strings, such as ``2023-06-09 7:05``.

    Returns each row's validation result, with the parsed shift if it was accepted.
    """
    db, out = open_run(
        import_time_sheet, spark, source, out_dir, options=patch_option(patch)
    )
    return _import_with_results(db, TIME_SHEET, out, patch)


def import_meals(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Insert new meals with generated IDs. Each requires a unique name and a price.

    Returns each row's validation result, with the stored meal if it was accepted.
    """
    db, out = open_run(
        import_meals, spark, source, out_dir, options=patch_option(patch)
    )
    return _import_with_results(db, MEALS, out, patch)


def import_order_lines(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Append order lines, defaulting an omitted quantity to 1. Lines can also be added to billed orders.

    Returns the number of lines added and the updated totals for each affected order.
    """
    db, out = open_run(
        import_order_lines, spark, source, out_dir, options=patch_option(patch)
    )
    _, accepted, lines = _import_table(db, LINES, out, patch)
    added_counts = accepted.groupBy("order_id").agg(F.count("*").alias("lines_added"))
    return (
        isolated_lookup(lines, added_counts, "order_id", match_nulls=True)
        .groupBy("order_id", "lines_added")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("qty").isNull()).alias("null_qty_lines"),
            F.sum("qty").alias("total_qty"),
        )
    )


def import_bills(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Insert precomputed bills, at most one per order, and close their orders. Amounts are not verified.

    Also writes ``guest_orders`` and ``frauds``. Returns the accepted bills and their effect on the order.
    """
    db, out = open_run(
        import_bills, spark, source, out_dir, options=patch_option(patch)
    )
    _, accepted, _ = _import_table(db, BILLS, out, patch)
    effect = (
        F.when(F.col("order_id").isNull(), "none")
        .when(db.rules.is_billed(), "audited")
        .otherwise("closed")
    )
    return lookup(
        accepted, db.orders.select("order_id", "status"), "order_id", "left"
    ).select(
        "row_no", "order_id", "paid_amount", "date_paid", effect.alias("order_effect")
    )


def _import_table(
    db: Database, table: Table, out: Folder, patch: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the rows staged for ``table`` and return all validated rows, the accepted rows and the updated table."""
    validated, accepted = validate_staged_rows(
        db, db.staged_rows.filter(targets_tables(table)), [table]
    )
    extra_tables = {
        **advance_counters(db, accepted),
        "quarantine": get_rejected_rows(validated),
    }
    written = write_changes(
        db, out, build_insert_changes(db, accepted, [table]), patch, extra_tables
    )
    return validated, select_table_rows(accepted, table), written[table.name]


def _import_with_results(
    db: Database, table: Table, out: Folder, patch: bool
) -> DataFrame:
    validated, accepted, _ = _import_table(db, table, out, patch)
    rejected = validated.filter(F.col("verdict") != "accepted").select(
        "row_no", "verdict"
    )
    return union_all([accepted.select("row_no", "verdict", *table.columns), rejected])
