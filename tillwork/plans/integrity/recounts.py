"""Validate output folders against the control totals recorded at write time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.operators.joins import union_all
from tillwork.sources.control_totals import CONTROL_TOTALS, read_totals, recount_totals
from tillwork.sources.database import Source, open_database
from tillwork.sources.folders import Folder

_COLUMN_KEYS = ["table_name", "column_name"]
_FINDINGS_SCHEMA = (
    f"folder int, table_name string, column_name string, row_count bigint, null_count bigint, amount {AMOUNT_TYPE}, "
    f"found_rows bigint, found_nulls bigint, found_amount {AMOUNT_TYPE}, finding string"
)


def verify_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each folder's control totals to detect missing, duplicated or modified files.

    Run this after copying a folder and before deleting folders replaced by a consolidated one. Returns each
    column's expected and actual totals, with ``folder`` as the 1-based position in the source list. ``finding`` is
    the first of ``missing``, ``rows_differ``, ``nulls_differ`` and ``amount_differs`` that applies, else ``agrees``.
    Changes that preserve all three totals are not detected, and folders without control totals are skipped.
    """
    folders = enumerate(
        (layer.folder for layer in open_database(spark, source).layers), 1
    )
    comparisons = (
        _compare_totals(folder, position)
        for position, folder in folders
        if folder.table(CONTROL_TOTALS).exists()
    )
    return union_all(
        [spark.createDataFrame([], _FINDINGS_SCHEMA).limit(0), *comparisons]
    )


def _compare_totals(folder: Folder, position: int) -> DataFrame:
    actual = recount_totals(folder).toDF(
        *_COLUMN_KEYS, "found_rows", "found_nulls", "found_amount"
    )
    finding = (
        F.when(F.isnull("found_rows"), "missing")
        .when(F.expr("found_rows != row_count"), "rows_differ")
        .when(F.expr("found_nulls != null_count"), "nulls_differ")
        .when(F.expr("NOT found_amount <=> amount"), "amount_differs")
        .otherwise("agrees")
    )
    return (
        read_totals(folder)
        .join(actual, _COLUMN_KEYS, "left")
        .withColumns({"folder": F.lit(position), "finding": finding})
    )
