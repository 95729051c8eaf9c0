"""Control totals collected as observed metrics during writes, so validating a load needs no second scan."""

import json
from collections.abc import Mapping
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.functions.money import AMOUNT_TYPE
from tillwork.operators.joins import union_all
from tillwork.sources.changes import Changes, to_patches, to_full_tables
from tillwork.sources.database import Database
from tillwork.sources.folders import Folder, Rows, resolve_dataframe, run_concurrently
from tillwork.sources.patches import PATCH, publish_patch
from tillwork.sources.schema import BILL_AMOUNT, PRICE

CONTROL_TOTALS = "control_totals"

_SCHEMA = f"table_name string, column_name string, row_count bigint, null_count bigint, amount {AMOUNT_TYPE}"
_TOTALS_FILE = "_totals.json"
_MONEY_TYPES = (PRICE, BILL_AMOUNT, AMOUNT_TYPE)


def write_with_totals(
    out: Folder, tables: Mapping[str, Rows], **options: str | int
) -> DataFrame:
    """Write the tables concurrently with the given Parquet ``options``, then write and return ``control_totals``.

    The result has one row per table column: the table's ``row_count``, the column's ``null_count`` and, for
    monetary columns, the exact sum as ``amount``. Metrics are published together with their table, so a resumed
    job can recover them for tables it has already written.
    """
    run_concurrently(
        out.spark,
        *(
            partial(_write, out.table(name), rows, options)
            for name, rows in tables.items()
        ),
    )
    return _publish_totals(out, {name: out.table(name) for name in tables})


def write_changes_with_totals(
    db: Database,
    out: Folder,
    changes: Changes,
    patch: bool,
    side_outputs: Mapping[str, Rows],
) -> DataFrame:
    """Like ``write_changes``, but also write and return ``control_totals``. Patch totals cover only the patch files."""
    if not patch:
        return write_with_totals(out, {**to_full_tables(db, changes), **side_outputs})
    side_writes = (
        partial(_write, out.table(name), rows, {})
        for name, rows in side_outputs.items()
    )
    run_concurrently(
        out.spark,
        partial(publish_patch, out, to_patches(db, changes), _save_with_metrics),
        *side_writes,
    )
    patch_dirs = {table.name: (out / PATCH).table(table.name) for table in changes}
    return _publish_totals(
        out, patch_dirs | {name: out.table(name) for name in side_outputs}
    )


def read_totals(out: Folder) -> DataFrame:
    """Read the control totals that a job wrote to ``out``."""
    return out.table(CONTROL_TOTALS).read(_SCHEMA)


def recount_totals(out: Folder) -> DataFrame:
    """Recompute control totals from the current files in ``out``, scanning each once. Skip tables with no files."""
    recorded = read_totals(out)

    def recount(name: str) -> DataFrame:
        patch_dir = (out / PATCH).table(name)
        folder = patch_dir if patch_dir.exists() else out.table(name)
        return (
            _compute_table_totals(name, out.spark.read.parquet(folder.path))
            if folder.names()
            else recorded.limit(0)
        )

    recount_tasks = (
        partial(recount, name)
        for (name,) in recorded.select("table_name").distinct().collect()
    )
    return union_all([recorded.limit(0), *run_concurrently(out.spark, *recount_tasks)])


def _compute_table_totals(table_name: str, rows: DataFrame) -> DataFrame:
    column_totals = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (F.sum(name) if data_type in _MONEY_TYPES else F.lit(None))
            .cast(AMOUNT_TYPE)
            .alias("amount"),
        )
        for name, data_type in rows.dtypes
    )
    aggregated = rows.agg(F.array(*column_totals).alias("figures"))
    return aggregated.select(F.lit(table_name).alias("table_name"), F.inline("figures"))


def _write(target: Folder, rows: Rows, options: Mapping[str, str | int]) -> None:
    target.publish(
        lambda path: _save_with_metrics(
            resolve_dataframe(rows), Folder(target.spark, path), **options
        )
    )


def _save_with_metrics(rows: DataFrame, draft: Folder, **options: str | int) -> None:
    observation = Observation()
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"nulls {name}") for name in rows.columns
    ]
    money_cols = [name for name, data_type in rows.dtypes if data_type in _MONEY_TYPES]
    sums = [F.sum(name).cast("string").alias(f"sum {name}") for name in money_cols]
    rows.observe(
        observation, F.count("*").alias("rows"), *null_counts, *sums
    ).write.options(**options).parquet(draft.path)
    metrics = observation.get
    totals = [
        (name, metrics["rows"], metrics[f"nulls {name}"], metrics.get(f"sum {name}"))
        for name in rows.columns
    ]
    (draft / _TOTALS_FILE).write_text(json.dumps(totals))


def _publish_totals(out: Folder, table_dirs: Mapping[str, Folder]) -> DataFrame:
    totals = [
        (name, column, row_count, null_count, amount and Decimal(amount))
        for name, folder in table_dirs.items()
        for column, row_count, null_count, amount in json.loads(
            (folder / _TOTALS_FILE).read_text()
        )
    ]
    arrow_table = pa.table(list(zip(*totals)), StructType.fromDDL(_SCHEMA).names)
    return out.table(CONTROL_TOTALS).write(
        out.spark.createDataFrame(arrow_table, _SCHEMA).coalesce(1)
    )
