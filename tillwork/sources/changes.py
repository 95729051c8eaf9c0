"""Table changes that are defined once and written as either a full table copy or a patch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillwork.operators.mutations import append_rows
from tillwork.sources.database import Database, empty_table
from tillwork.sources.folders import Folder, Rows, resolve_dataframe, run_concurrently
from tillwork.sources.patches import Patch, publish_patch, read_affected_files
from tillwork.sources.schema import Table
from tillwork.sources.scratch import materialize


@dataclass(frozen=True)
class Change:
    """Rows to insert (``added``) and a transform (``edit``) that may only update or delete rows matching ``keys``.

    ``keys`` contains ID columns of the table. ``edit`` may receive any subset that includes all matching rows.
    """

    added: Rows | None = None
    keys: DataFrame | None = None
    edit: Callable[[DataFrame], DataFrame] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        edited = df if self.edit is None else self.edit(df)
        return (
            edited
            if self.added is None
            else append_rows(edited, resolve_dataframe(self.added))
        )


Changes = Mapping[Table, Change]


def patch_option(patch: bool) -> tuple:
    """Return the ``options`` that stop ``open_run`` from mixing patch and full-table output in one folder."""
    return (patch,) if patch else ()


def write_changes(
    db: Database,
    out: Folder,
    changes: Changes,
    patch: bool,
    side_outputs: Mapping[str, Rows] | None = None,
) -> dict[str, DataFrame]:
    """Write changed tables in full, or only their affected files if ``patch`` is set. ``db.after`` reads either.

    Tables in ``side_outputs``, such as outcomes and rejected rows, are written unchanged. Returns all tables by
    name, with the full updated contents of each changed table.
    """
    if not patch:
        return out.write_tables({**to_full_tables(db, changes), **(side_outputs or {})})
    publish = partial(publish_patch, out, to_patches(db, changes))
    _, written = run_concurrently(
        db.spark, publish, partial(out.write_tables, side_outputs or {})
    )
    updated_db = db.after(out.path)
    return {**{table.name: updated_db[table] for table in changes}, **written}


def to_full_tables(db: Database, changes: Changes) -> dict[str, Rows]:
    return {
        table.name: partial(change.apply, db[table])
        for table, change in changes.items()
    }


def to_patches(db: Database, changes: Changes) -> dict[Table, Callable[[], Patch]]:
    return {
        table: partial(_to_patch, db, table, change)
        for table, change in changes.items()
    }


def _to_patch(db: Database, table: Table, change: Change) -> Patch:
    if change.keys is None:
        return Patch(change.apply(empty_table(db.spark, table)))
    df, files = read_affected_files(
        db.located(table), materialize(change.keys.distinct())
    )
    # Include all columns in the sort key so that the rows of a very large order are spread across files.
    return Patch(change.apply(df).orderBy(*change.keys.columns, *table.columns), files)
