"""Generate surrogate keys for staged rows that omit their primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.operators.ordering import number_rows
from tillwork.plans.loading.staged import (
    specifies_column,
    key_name,
    get_well_formed_rows,
)
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.schema import KEYED_TABLES, Table


def get_stored_keys(db: Database, tables: Sequence[Table]) -> DataFrame:
    """Return the primary key values of ``tables`` as ``target_table`` and ``key_value``."""
    return union_all(
        db[table].select(
            F.lit(table.name).alias("target_table"), F.col(table.key).alias("key_value")
        )
        for table in tables
    )


def with_new_ids(
    df: DataFrame, keys_in_use: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive ``new_id`` per table, starting after its highest key in use, or at 1 if it has none."""
    numbered = number_rows(df, ["target_table", *order_by], "place")
    table_offsets = (
        union_all([keys_in_use, numbered.select("target_table", "place")])
        .groupBy("target_table")
        .agg(F.coalesce(F.max("key_value"), F.lit(0)), F.min("place"))
        .dropna()
        .collect()
    )
    new_id = F.lit(None).cast("bigint")
    for name, last_key, first_position in table_offsets:
        new_id = F.when(
            F.col("target_table") == name,
            F.col("place") - first_position + 1 + last_key,
        ).otherwise(new_id)
    return numbered.withColumn("new_id", new_id).drop("place")


def assign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign incoming rows increasing, deterministic IDs that continue each table's sequence.

    Literals are not validated, so a row that is rejected later still consumes its ID. Gaps are never reused.
    """
    db = open_database(spark, source)
    df = (
        get_well_formed_rows(db, KEYED_TABLES)
        .filter(~specifies_column(key_name(KEYED_TABLES)))
        .select("row_no", "target_table")
    )
    return with_new_ids(df.distinct(), get_stored_keys(db, KEYED_TABLES), ["row_no"])
