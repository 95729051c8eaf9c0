"""Parse and validate staged rows: inserts given as a table name, column names and text literals.

Rows for all tables are parsed and validated together, in one pass over the feed. To share one schema,
their values are stored in *slots*, generic columns named by type and position: ``bigint_0`` holds the first
bigint column of the row's target table. ``select_table_rows`` maps the slots back to one table's columns.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.literals import parse_literal
from tillwork.operators.joins import flag_key_exists, isolated_lookup, union_all
from tillwork.plans.staff.directory import servers
from tillwork.sources.database import Database
from tillwork.sources.schema import FOREIGN_KEYS, ORDERS, Table, get_column_defaults

KEY_SLOT = "bigint_0"
VALIDATION_ERRORS = ("malformed", "unreadable", "wrong_role", "not_null", "orphan")


def get_slot_name(table: Table, column: str) -> str:
    """Return the name of the slot that holds ``column`` in rows for ``table``."""
    data_type = table.columns[column]
    position = [
        name for name in table.columns if table.columns[name] == data_type
    ].index(column)
    return re.sub(r"\W+", "_", f"{data_type} {position}")


def select_table_rows(rows: DataFrame, table: Table) -> DataFrame:
    """Select the validated rows that target ``table`` and rename their slots to its column names."""
    return rows.filter(targets_tables(table)).withColumnsRenamed(
        {get_slot_name(table, name): name for name in table.columns}
    )


def targets_tables(*tables: Table) -> Column:
    """Return whether the row targets one of ``tables``."""
    return F.expr(
        f"target_table IN ({', '.join(repr(table.name) for table in tables)})"
    )


def case_by_table(
    tables: Sequence[Table], build_expr: Callable[[Table], Column]
) -> Column:
    """Return ``build_expr(table)`` for the row's target table, or null if that is not in ``tables``."""
    return F.coalesce(
        *(F.when(targets_tables(table), build_expr(table)) for table in tables)
    )


def key_name(tables: Sequence[Table]) -> Column:
    """Return the target table's primary key name, or null if it has no key or is not in ``tables``."""
    return _build_case_expr({table: repr(table.key) for table in tables if table.key})


def specifies_column(column: Column | str) -> Column:
    """Return whether a well-formed row specifies ``column``, even as an explicit null."""
    return F.array_contains("cols", column)


def literal(column: Column | str) -> Column:
    """Return the row's literal for ``column``, or null if it is omitted."""
    return F.get("vals", F.array_position("cols", column).cast("int") - 1)


def is_well_formed(tables: Sequence[Table]) -> Column:
    """Return whether the row targets one of ``tables`` and lists distinct columns of it, with one literal each."""
    schema_columns = _build_case_expr(
        {table: f"array({', '.join(map(repr, table.columns))})" for table in tables}
    )
    is_valid = (
        F.array_size(F.array_intersect("cols", schema_columns)) == F.array_size("cols")
    ) & (F.array_size("cols") == F.array_size("vals"))
    return is_valid.eqNullSafe(True)


def get_well_formed_rows(db: Database, tables: Sequence[Table]) -> DataFrame:
    """Return the well-formed staged rows for ``tables``, including duplicates."""
    return db.staged_rows.filter(targets_tables(*tables) & is_well_formed(tables))


def parse_staged_rows(
    db: Database, staged: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Deduplicate staged rows, parse them into slots and add ``malformed``, ``unreadable`` and ``not_null`` flags."""
    slot_types = {
        get_slot_name(table, name): data_type
        for table in tables
        for name, data_type in table.columns.items()
    }
    values = {
        slot: parse_literal(F.expr(f"texts[{index}]"), slot_types[slot])
        for index, slot in enumerate(slot_types)
    }
    # array_compact is interpreted, so it also splits the generated code into two parts small enough to JIT-compile.
    has_parse_error = "array_size(array_compact(vals)) > " + " + ".join(
        f"nvl2({slot}, 1, 0)" for slot in slot_types
    )
    rows = (
        staged.dropDuplicates(["row_no"])
        .withColumn(
            "texts", F.transform(_slot_column_names(tables, list(slot_types)), literal)
        )
        .withColumns(values)
        .withColumns(
            {"unreadable": F.expr(has_parse_error), **_slot_defaults(db, tables)}
        )
    )
    flags = (
        (~is_well_formed(tables)).alias("malformed"),
        "unreadable",
        _violates_not_null(tables).alias("not_null"),
    )
    return rows.select(*staged.columns, *values, *flags)


def first_validation_error() -> Column:
    """Return the first of ``VALIDATION_ERRORS`` whose flag is set, or null."""
    return F.coalesce(*(F.when(F.col(error), error) for error in VALIDATION_ERRORS))


def check_staged_rows(
    db: Database, staged: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Deduplicate, parse and validate staged rows, recording each row's first error in ``fault``.

    Foreign keys are checked against stored rows only.
    """
    rows = parse_staged_rows(db, staged, tables)
    flagged = _flag_orphans(db, _flag_wrong_roles(db, rows, tables), tables)
    return flagged.select(
        *rows.drop(*VALIDATION_ERRORS).columns, first_validation_error().alias("fault")
    )


def find_unique_conflicts(
    db: Database, validated: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Find the keys and unique values of valid rows that are already stored or also appear in another valid row.

    Returns one row per ``row_no`` and ``claim``, with its ``batch_id``, whether the value is ``stored``, and the
    ``first_row`` that contains it.
    """

    def build_claim_exprs(table: Table, name: str, value: str) -> list[str]:
        return [
            f"'{table.name}.{name}=' || {value} AS claim",
            f"xxhash64('{name}', {value}) AS digest",
        ]

    def build_claims_array(table: Table) -> str:
        struct_fields = (
            ", ".join(build_claim_exprs(table, name, get_slot_name(table, name)))
            for name in table.distinct_columns
        )
        return f"array({', '.join(f'struct({fields})' for fields in struct_fields)})"

    claims = (
        validated.filter(F.col("fault").isNull())
        .select(
            "row_no",
            "batch_id",
            F.inline(
                _build_case_expr(
                    {table: build_claims_array(table) for table in tables if table.key}
                )
            ),
        )
        .dropna(subset=["claim"])
    )
    stored = union_all(
        db[table].selectExpr(*build_claim_exprs(table, name, name))
        for table in tables
        for name in table.distinct_columns
    )
    # Prefilter by hash so that a small load can scan the stored tables without shuffling them.
    stored = isolated_lookup(stored, claims.select("digest").distinct(), "digest")
    conflicts = (
        union_all([claims, stored])
        .groupBy("claim")
        .agg(
            F.count("*").alias("uses"),
            F.count("row_no").alias("staged"),
            F.min("row_no").alias("first_row"),
        )
        .filter((F.col("uses") > 1) & (F.col("staged") > 0))
        .select("claim", "first_row", (F.col("uses") > F.col("staged")).alias("stored"))
    )
    return isolated_lookup(claims.drop("digest"), conflicts, "claim")


def _build_case_expr(branches: Mapping[Table, str]) -> Column:
    """Build a CASE expression that evaluates the SQL in ``branches`` for the row's target table, or else null."""
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {branch}" for table, branch in branches.items()
    )
    return F.expr(f"CASE target_table {when_clauses} END")


def _slot_column_names(tables: Sequence[Table], slots: Sequence[str]) -> Column:
    """Return an array of the target table's column name for each slot, with null for unused slots."""

    def build_names_array(table: Table) -> str:
        names = {get_slot_name(table, name): repr(name) for name in table.columns}
        return f"array({', '.join(names.get(slot, 'NULL') for slot in slots)})"

    return _build_case_expr({table: build_names_array(table) for table in tables})


def _slot_defaults(db: Database, tables: Sequence[Table]) -> dict[str, Column]:
    slot_exprs: dict[str, Column] = {}
    for table in tables:
        for name, default in get_column_defaults(
            table, db.rules, now=F.col("received_at")
        ).items():
            slot = get_slot_name(table, name)
            slot_exprs[slot] = F.when(
                targets_tables(table) & ~specifies_column(name), default
            ).otherwise(slot_exprs.get(slot, F.col(slot)))
    return slot_exprs


def _violates_not_null(tables: Sequence[Table]) -> Column:
    def build_null_check(table: Table) -> str:
        null_key = (
            f"array_contains(cols, '{table.key}') AND {KEY_SLOT} IS NULL"
            if table.key
            else "false"
        )
        return " OR ".join(
            [
                null_key,
                *(f"{get_slot_name(table, name)} IS NULL" for name in table.required),
            ]
        )

    return _build_case_expr({table: build_null_check(table) for table in tables})


def _flag_wrong_roles(
    db: Database, rows: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    if ORDERS not in tables:
        return rows.withColumn("wrong_role", F.lit(False))
    with_waiter = rows.withColumn(
        "waiter", _build_case_expr({ORDERS: get_slot_name(ORDERS, "waiter")})
    )
    checked = flag_key_exists(
        with_waiter, "waiter", servers(db), "may_serve", row_id="row_no"
    )
    return checked.withColumn(
        "wrong_role", targets_tables(ORDERS) & ~F.col("may_serve")
    )


def _flag_orphans(db: Database, rows: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Flag rows with a non-null foreign key that matches no stored parent.

    One lookup per parent table covers all its children, since no table references the same parent twice.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child in tables]
    rows = rows.withColumn("orphan", F.lit(False))
    for parent in dict.fromkeys(fk.parent for fk in foreign_keys):
        join_key = _build_case_expr(
            {
                fk.child: get_slot_name(fk.child, fk.column)
                for fk in foreign_keys
                if fk.parent is parent
            }
        )
        parent_keys = db[parent].select(parent.key)
        rows = (
            flag_key_exists(
                rows.withColumn("wanted", join_key),
                "wanted",
                parent_keys,
                "found",
                row_id="row_no",
            )
            .withColumn(
                "orphan", F.expr("orphan OR (wanted IS NOT NULL AND NOT found)")
            )
            .drop("wanted", "found")
        )
    return rows
