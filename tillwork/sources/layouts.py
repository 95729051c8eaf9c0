"""Partitioning and bucketing layouts that reduce scans and shuffles on catalog tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.literals import quote_identifier, sql_text
from tillwork.functions.times import truncate_to_day
from tillwork.sources.folders import Folder
from tillwork.sources.schema import Table

_DEFINITION_FILE = "_definition.sql"


@dataclass(frozen=True)
class Layout:
    """A table's physical layout. ``arrange`` distributes rows across write tasks and adds any ``partition`` column.

    If ``buckets`` is set, files are also bucketed and sorted by ``order_id``.
    """

    arrange: Callable[[DataFrame], DataFrame] = lambda df: df
    partition: str | None = None
    buckets: int | None = None


def partition_by_bill_day() -> Layout:
    """Return a layout that partitions bills by ``bill_day``. Undated bills go to the null partition."""

    def repartition_by_day(bills_df: DataFrame) -> DataFrame:
        spark = bills_df.sparkSession
        # Range partitioning writes one file for a low-volume day and spreads a high-volume day across many tasks.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return bills_df.withColumn(
            "bill_day", truncate_to_day("date_paid")
        ).repartitionByRange(num_partitions, "bill_day", "bill_id")

    return Layout(repartition_by_day, partition="bill_day")


def bucket_by_order(
    num_buckets: int, skewed_order_ids: Sequence[int] | None = None
) -> Layout:
    """Return a layout bucketed by ``order_id``. Tables with the same bucket count join on it without a shuffle.

    A single task reads each bucket, regardless of size. If ``skewed_order_ids`` is given, rows with those IDs
    or a null ``order_id`` go to a separate partition that is written and read by many tasks.
    """
    if skewed_order_ids is None:
        return Layout(
            lambda df: df.repartition(num_buckets, "order_id"), buckets=num_buckets
        )

    def isolate_skewed_rows(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn(
            "crowded", F.isnull("order_id") | order_id_in(skewed_order_ids)
        )
        return (
            flagged_df.filter("NOT crowded")
            .repartition(num_buckets, "order_id")
            .union(flagged_df.filter("crowded"))
        )

    return Layout(isolate_skewed_rows, partition="crowded", buckets=num_buckets)


def find_skewed_orders(df: DataFrame, num_buckets: int) -> list[int]:
    """Return the IDs of orders with more rows than an average bucket. There are always fewer than ``num_buckets``."""
    avg_bucket_size = df.agg(F.count("*") / num_buckets).scalar()
    counts_df = df.dropna(subset=["order_id"]).groupBy("order_id").count()
    return [
        row.order_id
        for row in counts_df.filter(F.col("count") > avg_bucket_size).collect()
    ]


def order_id_in(order_ids: Sequence[int]) -> Column:
    return (
        F.expr(f"order_id IN ({', '.join(f'{id_}L' for id_ in order_ids)})")
        if order_ids
        else F.lit(False)
    )


def create_table(
    name: str, table: Table, df: DataFrame, target: Folder, layout: Layout
) -> None:
    """Publish ``df`` to ``target`` unless it already exists, and register it in the catalog as ``name``.

    The DDL is published with the files because registering them with different DDL would silently corrupt join results.
    """
    spark = target.spark
    target.publish(
        lambda path: _save(name, table, layout.arrange(df), layout, Folder(spark, path))
    )
    definition = (
        (target / _DEFINITION_FILE).read_text()
        if (target / _DEFINITION_FILE).exists()
        else "USING parquet"
    )
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} {definition} LOCATION {sql_text(target.path)}"
    )
    if "PARTITIONED BY" in definition:
        spark.catalog.recoverPartitions(quote_identifier(name))


def _save(
    name: str, table: Table, df: DataFrame, layout: Layout, staging_dir: Folder
) -> None:
    writer = df.write.format("parquet").option("path", staging_dir.path)
    definition = f"({table.ddl}) USING parquet"
    if layout.partition:
        writer = writer.partitionBy(layout.partition)
        definition += (
            f" PARTITIONED BY ({layout.partition} {dict(df.dtypes)[layout.partition]})"
        )
    if layout.buckets:
        definition += f" CLUSTERED BY (order_id) SORTED BY (order_id) INTO {layout.buckets} BUCKETS"
        # Spark only supports bucketed writes to catalog tables. This one is external, so dropping it keeps the files.
        staging_table = quote_identifier(f"{name}_draft_{uuid4().hex}")
        writer.bucketBy(layout.buckets, "order_id").sortBy("order_id").saveAsTable(
            staging_table
        )
        staging_dir.spark.sql(f"DROP TABLE {staging_table}")
    else:
        writer.save()
    (staging_dir / _DEFINITION_FILE).write_text(definition)
