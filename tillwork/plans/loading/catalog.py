"""Register tables in a catalog namespace so they can be queried with SQL."""

from collections.abc import Mapping, Sequence
from functools import partial
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.literals import sql_text
from tillwork.operators.joins import union_all
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.layouts import Layout, create_table
from tillwork.sources.runs import open_run
from tillwork.sources.schema import FRAUDS, STORED_TABLES, Table

_TABLES = (*STORED_TABLES, FRAUDS)


def default_namespace(out: Folder) -> str:
    """Derive a deterministic namespace name from the output folder's absolute path."""
    return f"dining_{uuid5(NAMESPACE_URL, out.absolute().path).hex}"


def create_tables(
    db: Database,
    out: Folder,
    namespace: str,
    tables: Sequence[Table] = _TABLES,
    layouts: Mapping[Table, Layout] | None = None,
) -> list[str]:
    """Write the tables missing from ``namespace`` to ``out``, register them and return their names."""
    catalog, out = db.spark.catalog, out.absolute()
    create_sql = (
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {sql_text(out.path)}"
    )
    db.spark.sql(create_sql, args={"name": namespace})
    missing = [
        table
        for table in tables
        if not catalog.tableExists(f"{namespace}.{table.name}")
    ]

    def register_table(table: Table) -> None:
        layout = (layouts or {}).get(table, Layout())
        create_table(
            f"{namespace}.{table.name}", table, db[table], out.table(table.name), layout
        )

    run_concurrently(db.spark, *(partial(register_table, table) for table in missing))
    return [table.name for table in missing]


def create_database(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Copy the ten stored tables and an audit table into one namespace, skipping existing tables.

    Setup runs a second time to verify that no tables are still missing. ``namespace`` defaults to a name
    derived from the output folder. Returns row and null counts for every column of each table.
    """
    db, out = open_run(create_database, spark, source, out_dir, incremental=True)
    namespace = namespace or default_namespace(out)
    create_tables(db, out, namespace)
    if missing := create_tables(db, out, namespace):
        raise RuntimeError(f"the catalog did not keep {', '.join(missing)}")
    catalog_db = Database.from_catalog(spark, namespace)
    return union_all(_profile(table, catalog_db[table]) for table in _TABLES)


def _profile(table: Table, df: DataFrame) -> DataFrame:
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for name in table.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*null_counts).alias("nulls"))
        .select("row_count", F.posexplode("nulls"))
        .select(
            F.lit(table.name).alias("table_name"),
            "col.column_name",
            (F.col("pos") + 1).alias("ordinal"),
            "row_count",
            "col.null_count",
        )
    )
