"""Bulk loads into all tables, rejecting invalid data per row or per insert statement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.claims import resolve_claims
from tillwork.operators.joins import flag_key_exists, isolated_lookup, lookup, union_all
from tillwork.plans.loading.keys import get_stored_keys, with_new_ids
from tillwork.plans.loading.staged import (
    KEY_SLOT,
    check_staged_rows,
    find_unique_conflicts,
    select_table_rows,
    targets_tables,
)
from tillwork.plans.orders.audit_log import build_audit_rows
from tillwork.plans.orders.billing import closing, compute_closing_effects
from tillwork.sources.changes import Change, Changes, patch_option
from tillwork.sources.control_totals import write_changes_with_totals
from tillwork.sources.counters import update_counters
from tillwork.sources.database import Database, Source, empty_table
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    BILLS,
    FRAUDS,
    ID_COUNTERS,
    ORDERS,
    STAGED_ROWS,
    STORED_TABLES,
    Table,
)
from tillwork.sources.scratch import materialize


def validate_staged_rows(
    db: Database, staged: DataFrame, tables: Sequence[Table]
) -> tuple[DataFrame, DataFrame]:
    """Return all rows ``staged`` for ``tables`` with their ``verdict``, and the accepted rows with keys assigned."""
    validated = materialize(check_staged_rows(db, staged, tables))
    if any(table.key for table in tables):
        duplicates = find_unique_conflicts(db, validated, tables).filter(
            F.col("stored") | (F.col("row_no") > F.col("first_row"))
        )
        flagged = flag_key_exists(
            validated,
            "row_no",
            materialize(duplicates.select("row_no").distinct()),
            "duplicate",
        )
        validated = flagged.withColumn(
            "fault", F.when(F.col("duplicate"), "duplicate").otherwise(F.col("fault"))
        )
    validated = validated.withColumn("verdict", F.coalesce("fault", F.lit("accepted")))
    return validated, _fill_missing_keys(
        db, validated.filter(F.col("fault").isNull()), tables, ["row_no"]
    )


def get_rejected_rows(judged: DataFrame) -> DataFrame:
    """Return the rejected rows in their original staged form, with their ``verdict``."""
    return judged.filter(F.col("fault").isNotNull()).select(
        *STAGED_ROWS.columns, "verdict"
    )


def load_staged_rows(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Bulk-load text rows into all ten tables, appending valid rows and quarantining the rest.

    Parses literals, fills omitted columns with defaults or generated keys, and validates roles and constraints.
    Among rows with the same key or unique value, the first is kept. A new bill closes its order.
    Writes the ten tables and ``frauds``, in full or as a ``patch``, plus ``quarantine`` and ``control_totals``.
    Returns each row's validation result.
    """
    db, out = open_run(
        load_staged_rows, spark, source, out_dir, options=patch_option(patch)
    )
    validated, accepted = validate_staged_rows(db, db.staged_rows, STORED_TABLES)
    extra_tables = {
        **advance_counters(db, accepted),
        "quarantine": get_rejected_rows(validated),
    }
    write_changes_with_totals(
        db, out, build_insert_changes(db, accepted, STORED_TABLES), patch, extra_tables
    )
    return validated.select("row_no", "target_table", "verdict")


def load_batches_all_or_nothing(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Bulk-load in strict mode, rejecting an entire batch (insert statement) if any of its rows is invalid.

    An order taken by an employee with the wrong role is skipped without failing its batch. A rejected batch
    reserves no keys or names, so a later batch may use them. Writes the ten tables and ``frauds``, in full or as
    a ``patch``, plus ``control_totals`` and ``refused_batches``, which holds all rows of the rejected batches for
    resubmission. Returns each batch's commit status.
    """
    db, out = open_run(
        load_batches_all_or_nothing, spark, source, out_dir, options=patch_option(patch)
    )
    validated = materialize(check_staged_rows(db, db.staged_rows, STORED_TABLES))
    rejected_batches = materialize(
        _find_invalid_rows(db, validated)
        .groupBy("batch_id")
        .agg(F.min("row_no").alias("first_faulty_row"))
    )
    committed = lookup(validated, rejected_batches, "batch_id", "left_anti").filter(
        F.col("fault").isNull()
    )
    accepted = _fill_missing_keys(db, committed, STORED_TABLES, ["batch_id", "row_no"])
    rejected_rows = lookup(
        validated.select(*STAGED_ROWS.columns), rejected_batches, "batch_id"
    )
    extra_tables = {**advance_counters(db, accepted), "refused_batches": rejected_rows}
    write_changes_with_totals(
        db, out, build_insert_changes(db, accepted, STORED_TABLES), patch, extra_tables
    )

    is_committed = F.col("first_faulty_row").isNull()
    return (
        validated.groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("fault").isNull()).alias("unskipped"),
        )
        .join(rejected_batches, "batch_id", "left")
        .select(
            "batch_id",
            "row_count",
            is_committed.alias("committed"),
            "first_faulty_row",
            F.when(is_committed, F.col("unskipped")).otherwise(0).alias("rows_written"),
        )
    )


def _find_invalid_rows(db: Database, validated: DataFrame) -> DataFrame:
    """Return rows that fail their batch because of a validation error or a uniqueness conflict."""
    conflicts = materialize(find_unique_conflicts(db, validated, STORED_TABLES))
    batch_claims = conflicts.groupBy("batch_id", "claim").agg(
        F.min("row_no").alias("first_in_batch")
    )
    duplicates = isolated_lookup(conflicts, batch_claims, ["batch_id", "claim"]).filter(
        F.col("stored") | (F.col("row_no") > F.col("first_in_batch"))
    )
    invalid_rows = union_all(
        [validated.filter(F.col("fault") != "wrong_role"), duplicates]
    )
    invalid_batches = materialize(
        invalid_rows.groupBy("batch_id").agg(F.min("row_no").alias("row_no"))
    )

    candidates = lookup(
        batch_claims, invalid_batches, "batch_id", "left_anti"
    ).withColumnRenamed("batch_id", "claimant")
    cross_batch_duplicates = isolated_lookup(
        conflicts, resolve_claims(candidates), "claim"
    ).filter(F.col("claimant") < F.col("batch_id"))
    return invalid_batches.unionByName(
        cross_batch_duplicates.select("batch_id", "row_no")
    )


def _fill_missing_keys(
    db: Database, accepted: DataFrame, tables: Sequence[Table], order_by: Sequence[str]
) -> DataFrame:
    """Generate missing keys, starting above all stored, previously allocated and explicit keys to avoid collisions."""
    keyed_tables = [table for table in tables if table.key]
    if not keyed_tables:
        return accepted
    df = accepted.drop("cols", "vals")
    key = F.col(KEY_SLOT)
    is_keyed = targets_tables(*keyed_tables)
    explicit_keys = df.filter(is_keyed).select("target_table", key.alias("key_value"))
    keys_in_use = union_all(
        [
            get_stored_keys(db, keyed_tables),
            db.id_counters.toDF(*explicit_keys.columns),
            explicit_keys,
        ]
    )
    numbered = with_new_ids(df.filter(is_keyed & key.isNull()), keys_in_use, order_by)
    filled = numbered.drop(KEY_SLOT).withColumnRenamed("new_id", KEY_SLOT)
    return df.filter(~is_keyed | key.isNotNull()).unionByName(filled)


def build_insert_changes(
    db: Database, accepted: DataFrame, tables: Sequence[Table]
) -> Changes:
    """Build the changes that insert the accepted rows into ``tables``.

    A bill also closes its order, whether stored or new, or adds an audit record if the order is already billed.
    """
    changes = {table: Change(select_table_rows(accepted, table)) for table in tables}
    if BILLS in tables:
        new_bills = select_table_rows(accepted, BILLS).selectExpr(
            "order_id", "row_no AS seq", "received_at AS ts", "current_user() AS actor"
        )
        new_orders = changes.get(ORDERS, Change()).apply(empty_table(db.spark, ORDERS))
        close_change = closing(db, new_bills)
        # Join stored and new orders separately to avoid skew. When AQE switches to a broadcast join after a shuffle, it
        # distributes map outputs by count rather than size, so a union's few large outputs would all go to one task.
        effects = union_all(
            compute_closing_effects(db.replace(guest_orders=df), new_bills)
            for df in (db.orders, new_orders)
        )
        changes[FRAUDS] = Change(
            lambda: build_audit_rows(db, effects.filter(F.col("effect") == "audited"))
        )
        changes[ORDERS] = Change(
            close_change.apply(new_orders), close_change.keys, close_change.edit
        )
    return changes


def advance_counters(db: Database, accepted: DataFrame) -> dict[str, DataFrame]:
    """Return ``id_counters`` advanced past the accepted rows' keys, or an empty dict if there are no counters."""
    if db.id_counters.isEmpty():
        return {}
    keys = accepted.select("target_table", KEY_SLOT).toDF(*ID_COUNTERS.columns)
    return {
        ID_COUNTERS.name: update_counters(db, keys).join(
            db.id_counters, "table_name", "left_semi"
        )
    }
