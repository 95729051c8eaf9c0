"""Write a copy of the stored tables that satisfies every declared constraint."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import flag_key_exists, isolated_lookup, union_all
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import STORED_TABLES, TABLES, Table


def quarantine_violations(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    patch: bool = False,
) -> DataFrame:
    """Quarantine stored rows that violate a foreign key or unique constraint, along with their dependent rows.

    Parent tables are processed first, so removing an employee with an unknown position cascades to their orders,
    then to those orders' lines and bills. Among duplicates, the row with the lowest key is kept. Writes each table,
    in full or as a ``patch``, and ``<table>_quarantine``. Returns quarantined row counts by table, column and violation.
    """
    db, out = open_run(
        quarantine_violations, spark, source, out_dir, options=patch_option(patch)
    )
    sorter = TopologicalSorter(
        {table.name: table.parents.values() for table in STORED_TABLES}
    )
    sorter.prepare()
    clean_db, changes, violations = db, {}, []
    while names := sorter.get_ready():
        tables = [TABLES[name] for name in names]
        quarantined = {
            f"{t.name}_quarantine": _with_violation(clean_db, t).filter(
                "broken IS NOT NULL"
            )
            for t in tables
        }
        for table, df in zip(tables, out.write_tables(quarantined).values()):
            changes[table] = _build_delete_change(table, df)
            clean_db = clean_db.replace(**{table.name: changes[table].apply(db[table])})
            violations.append(df.select("broken.*"))
        sorter.done(*names)
    write_changes(db, out, changes, patch)
    return (
        union_all(violations)
        .groupBy("table_name", "column_name", "violation")
        .agg(F.count("*").alias("row_count"))
    )


def _build_delete_change(table: Table, invalid_rows: DataFrame) -> Change:
    """Build a change that deletes ``invalid_rows`` by primary key, or by foreign keys if the table has none.

    A table without a primary key can only violate foreign keys, so all rows with the same references are invalid.
    """
    columns = [table.key] if table.key else list(table.parents)
    keys = invalid_rows.select(*columns).distinct()
    return Change(
        keys=keys,
        edit=lambda df: isolated_lookup(
            df, keys, columns, "left_anti", match_nulls=True
        ),
    )


def _with_violation(db: Database, table: Table) -> DataFrame:
    """Add a ``broken`` column holding the first constraint each row violates, or null."""

    def record_violation(
        df: DataFrame, column: str, violation: str, condition: str
    ) -> DataFrame:
        violation_expr = f"struct('{table.name}' AS table_name, '{column}' AS column_name, '{violation}' AS violation)"
        return df.selectExpr(
            *table.columns,
            f"coalesce(broken, if({condition}, {violation_expr}, NULL)) AS broken",
        )

    no_violation = F.lit(None).cast(
        "struct<table_name: string, column_name: string, violation: string>"
    )
    df = db[table].withColumn("broken", no_violation)
    for column, parent in table.parents.items():
        flagged = flag_key_exists(
            df, column, db[TABLES[parent]].select(TABLES[parent].key), "known"
        )
        df = record_violation(
            flagged, column, "orphan", f"{column} IS NOT NULL AND NOT known"
        )
    for column in table.unique:
        min_keys = (
            df.filter("broken IS NULL")
            .groupBy(column)
            .agg(F.min(table.key).alias("keeper"))
        )
        df = record_violation(
            isolated_lookup(df, min_keys, column, "left"),
            column,
            "duplicate",
            f"{table.key} > keeper",
        )
    return df
