"""Sequence counters for each table's generated IDs.

The maximum stored key is not enough: rejected rows consume IDs, rows are deleted and archived, and explicitly
supplied keys do not advance the sequence. Jobs that allocate IDs therefore record the last one in ``id_counters``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.operators.ordering import max_key
from tillwork.sources.database import Database
from tillwork.sources.schema import Table


def to_counter_rows(table: Table, df: DataFrame) -> DataFrame:
    """Convert the keys in ``df`` to ``id_counters`` rows for ``table``."""
    return df.select(
        F.lit(table.name).alias("table_name"), F.col(table.key).alias("last_id")
    )


def get_used_ids(db: Database, table: Table) -> DataFrame:
    """Return the table's stored keys and counter value in a single column named after its key."""
    counter = db.id_counters.filter(F.col("table_name") == table.name)
    return db[table].select(table.key).union(counter.select("last_id"))


def last_used_id(db: Database, table: Table) -> Column:
    """Return the highest stored or previously allocated ID as a scalar subquery."""
    return max_key(get_used_ids(db, table), table.key)


def get_last_allocated_id(db: Database, table: Table) -> int:
    """Return the table's current sequence value, falling back to the maximum stored key, then to 0."""
    counter = db.id_counters.filter(F.col("table_name") == table.name)
    counter_and_keys = union_all([counter, db[table].select(table.key)])
    return counter_and_keys.agg(
        F.coalesce(F.max("last_id"), F.max(table.key), F.lit(0))
    ).first()[0]


def to_key_row(db: Database, table: Table, key: int) -> DataFrame:
    """Return a single-row DataFrame with ``key`` in the table's key column."""
    return db.spark.sql(f"SELECT {key}L AS {table.key}")


def update_counters(db: Database, *allocated_ids: DataFrame) -> DataFrame:
    """Return ``id_counters`` advanced to cover ``allocated_ids``, which must have the same columns."""
    return (
        union_all([db.id_counters, *allocated_ids])
        .groupBy("table_name")
        .agg(F.max("last_id").alias("last_id"))
    )
