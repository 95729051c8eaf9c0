"""Report constraint violations. With ``strict``, a check raises instead, failing the load before it writes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.literals import parse_literal
from tillwork.operators.constraints import (
    count_child_references,
    find_orphan_keys,
    enforce_constraint,
    count_stored_and_staged,
)
from tillwork.operators.joins import union_all
from tillwork.plans.loading.keys import get_stored_keys
from tillwork.plans.loading.staged import (
    specifies_column,
    key_name,
    literal,
    case_by_table,
    get_well_formed_rows,
)
from tillwork.sources.database import Source, open_database
from tillwork.sources.schema import FOREIGN_KEYS, ID, KEYED_TABLES, STORED_TABLES, Table


def primary_key_violations(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find primary keys that would be null or duplicated if the staged rows were appended to the stored tables."""
    db = open_database(spark, source)
    key = key_name(KEYED_TABLES)
    staged_keys = (
        get_well_formed_rows(db, KEYED_TABLES)
        .filter(specifies_column(key))
        .select("row_no", "target_table", literal(key).alias("text"))
        .distinct()
        .withColumn("key_value", parse_literal(F.col("text"), ID))
        .filter(F.col("text").isNull() | F.col("key_value").isNotNull())
    )
    violations = (
        count_stored_and_staged(
            get_stored_keys(db, KEYED_TABLES),
            staged_keys,
            ["target_table", "key_value"],
        )
        .filter(F.col("key_value").isNull() | _is_duplicate())
        .withColumnRenamed("target_table", "table_name")
    )
    return enforce_constraint(violations, "primary key", strict)


def unique_violations(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find duplicate menu, meal and card names, and orders with multiple bills, across stored and staged rows.

    Nulls never count as duplicates, and names are compared exactly.
    """
    db = open_database(spark, source)
    tables = [table for table in STORED_TABLES if table.unique]

    def build_entry(table: Table, name: str, value: Column) -> Column:
        return _build_check_struct(
            table, name, value.cast("string").alias("repeated_value")
        )

    def build_staged_entries(table: Table) -> Column:
        return F.array(
            *(
                build_entry(
                    table, name, parse_literal(literal(name), table.columns[name])
                )
                for name in table.unique
            )
        )

    stored_values = union_all(
        db[table].select(
            F.inline(
                F.array(
                    *(build_entry(table, name, F.col(name)) for name in table.unique)
                )
            )
        )
        for table in tables
    )
    staged_values = (
        get_well_formed_rows(db, tables)
        .select("row_no", F.inline(case_by_table(tables, build_staged_entries)))
        .distinct()
    )
    counts = count_stored_and_staged(
        stored_values.dropna(), staged_values.dropna(), stored_values.columns
    )
    return enforce_constraint(
        counts.filter(_is_duplicate()), "unique constraint", strict
    )


def not_null_violations(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find staged rows missing a required price, waiter or meal, and report whether it is omitted or null."""
    db = open_database(spark, source)
    tables = [table for table in STORED_TABLES if table.required]

    def get_null_cause(name: str) -> Column:
        return (
            F.when(~specifies_column(name), "omitted")
            .when(literal(name).isNull(), "explicit_null")
            .alias("cause")
        )

    causes = case_by_table(
        tables,
        lambda table: F.array(
            *(
                _build_check_struct(table, name, get_null_cause(name))
                for name in table.required
            )
        ),
    )
    violations = (
        get_well_formed_rows(db, tables)
        .select("row_no", F.inline(causes))
        .dropna()
        .distinct()
    )
    return enforce_constraint(violations, "not-null constraint", strict)


def foreign_key_violations(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find stored foreign key values with no matching parent row, across all foreign keys. Nulls are allowed."""
    db = open_database(spark, source)
    violations = union_all(
        find_orphan_keys(
            db[fk.child].select(fk.column), db[fk.parent].select(fk.parent.key)
        ).select(
            F.lit(fk.child.name).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            "missing_id",
            F.lit(fk.parent.name).alias("parent_table"),
            "row_count",
        )
        for fk in FOREIGN_KEYS
    )
    return enforce_constraint(violations, "foreign key", strict)


def restrict_referenced(spark: SparkSession, source: Source) -> DataFrame:
    """Count the restricting references to each parent row, and report whether it can be deleted or its key updated.

    Deletes and key updates cascade to order lines, so only a bill restricts an order.
    """
    db = open_database(spark, source)
    restricting_fks = [fk for fk in FOREIGN_KEYS if not fk.cascades]

    def count_references(parent: Table) -> DataFrame:
        child_keys = union_all(
            db[fk.child].select(fk.column).toDF("id")
            for fk in restricting_fks
            if fk.parent is parent
        )
        counts = count_child_references(db[parent].select(parent.key), child_keys)
        return counts.select(F.lit(parent.name).alias("parent_table"), "*")

    parent_tables = dict.fromkeys(fk.parent for fk in restricting_fks)
    return union_all(map(count_references, parent_tables)).withColumn(
        "allowed", F.col("reference_count") == 0
    )


def _is_duplicate() -> Column:
    return F.col("stored_count") + F.col("staged_count") > 1


def _build_check_struct(table: Table, column: str, detail: Column) -> Column:
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        detail,
    )
