"""Copy-on-write table updates that rewrite only the files containing changed rows.

For each table, a patch holds new files and a manifest of the files they replace. It is committed with a single
rename, so it is atomic across all its tables. Replaced files stay in place and are skipped on read.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.literals import sql_text
from tillwork.operators.joins import isolated_lookup
from tillwork.operators.pruning import build_range_filter
from tillwork.sources.folders import Folder, run_concurrently
from tillwork.sources.schema import Table

# A row's source file path, starting at the table folder so that folders can be moved. Empty if there is no source file.
FILE_COLUMN = "_file"
PATCH = "patch"

_REPLACED_MANIFEST = "_replaced.json"


class Patch(NamedTuple):
    """The ``rows`` that supersede the ``replaced`` files of one table."""

    rows: DataFrame
    replaced: Sequence[str] = ()


def with_file_column(df: DataFrame, table: Table) -> DataFrame:
    """Add ``FILE_COLUMN`` to a file scan of ``table``. Filtering on it prunes whole files."""
    return df.withColumn(
        FILE_COLUMN, F.regexp_extract("_metadata.file_path", _file_pattern(table), 1)
    )


def read_affected_files(base_df: DataFrame, keys: DataFrame) -> Patch:
    """Return a no-op patch with all rows of the files that contain any of ``keys``, using null-safe matching.

    The lookup reads only the key columns, and prunes row groups with a range filter on the first key column.
    """
    leading_key = keys.columns[0]
    candidates_df = base_df.filter(
        build_range_filter(keys, leading_key) | F.isnull(leading_key)
    )
    matched_df = isolated_lookup(
        candidates_df, keys, keys.columns, "left_semi", match_nulls=True
    )
    # This collects one name per file, which is less than Spark already holds on the driver to plan the scan.
    files = sorted(
        name for (name,) in matched_df.select(FILE_COLUMN).distinct().collect()
    )
    return Patch(base_df.filter(_file_in(files)).drop(FILE_COLUMN), files)


def publish_patch(
    out: Folder,
    patches: Mapping[Table, Callable[[], Patch]],
    save: Callable[[DataFrame, Folder], None] = lambda df, target: df.write.parquet(
        target.path
    ),
) -> None:
    """Build and ``save`` the patches concurrently, then commit them in one atomic rename."""

    def write_patch(staging_dir: Folder, table: Table) -> None:
        df, replaced_files = patches[table]()
        save(df, staging_dir.table(table.name))
        (staging_dir.table(table.name) / _REPLACED_MANIFEST).write_text(
            json.dumps(list(replaced_files))
        )

    def write_all(path: str) -> None:
        run_concurrently(
            out.spark,
            *(
                partial(write_patch, Folder(out.spark, path), table)
                for table in patches
            ),
        )

    (out / PATCH).publish(write_all)


def apply_patch(base_df: DataFrame, table: Table, patch_dir: Folder) -> DataFrame:
    """Apply a patch to ``base_df``, which must include ``FILE_COLUMN``. Raise if it was built against other files."""
    return base_df.filter(~is_replaced(base_df, table, patch_dir)).unionByName(
        with_file_column(patch_dir.read(table.ddl), table)
    )


def is_replaced(base_df: DataFrame, table: Table, patch_dir: Folder) -> Column:
    """Return a predicate matching the rows of ``base_df`` whose source file is replaced by the patch."""
    replaced_files = json.loads((patch_dir / _REPLACED_MANIFEST).read_text())
    input_files = {
        match[1]
        for path in base_df.inputFiles()
        if (match := re.match(_file_pattern(table), path))
    }
    if missing_files := sorted(set(replaced_files) - input_files - {""}):
        raise FileNotFoundError(
            f"{patch_dir.path} replaces {missing_files[0]}, which the folders before it do not have"
        )
    return _file_in(replaced_files)


def _file_pattern(table: Table) -> str:
    return rf".*/({table.name}\.parquet(?:/.*)?)$"


def _file_in(files: Sequence[str]) -> Column:
    return (
        F.expr(f"{FILE_COLUMN} IN ({', '.join(map(sql_text, files))})")
        if files
        else F.lit(False)
    )
