"""Row-level deltas for a table, derived from a run's output folder.

Jobs do not need to log their changes. A patch lists the files it replaces, so only those and its new files are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources.database import Layer, empty_table
from tillwork.sources.live_tables import has_streamed_rows
from tillwork.sources.patches import PATCH, is_replaced
from tillwork.sources.schema import Table


def needs_full_comparison(layer: Layer, table: Table) -> bool:
    """Return whether the layer has a full copy of ``table`` or streamed rows, neither of which lists changed files."""
    return layer.folder.table(table.name).exists() or has_streamed_rows(
        table, layer.folder
    )


def compute_row_deltas(
    layer: Layer, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each row whose count changed in the layer, with its net ``delta``: +1 per insert, -1 per delete.

    An update is a delete plus an insert. Comparison is null-safe and uses ``columns`` (all columns by default).
    """
    columns = list(columns or table.columns)
    patch_dir = (layer.folder / PATCH).table(table.name)
    if needs_full_comparison(layer, table):
        old_df = layer.before[table]
        new_df = layer.after[table]
    elif patch_dir.exists():
        base_df = layer.before.located(table)
        old_df = base_df.filter(is_replaced(base_df, table, patch_dir))
        new_df = patch_dir.read(table.ddl)
    else:
        old_df = new_df = empty_table(layer.folder.spark, table)
    deltas_df = old_df.select(*columns, F.lit(-1).alias("delta")).union(
        new_df.select(*columns, F.lit(1))
    )
    return (
        deltas_df.groupBy(*columns)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )
