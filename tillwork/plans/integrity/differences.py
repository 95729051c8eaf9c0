"""Audit the changes that previous runs made to the orders table, independently of their reported outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.plans.orders.commands import EDITABLE_COLUMNS
from tillwork.sources.database import Source, empty_table, open_database
from tillwork.sources.differences import compute_row_deltas
from tillwork.sources.schema import ORDERS


def order_differences(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders inserted, updated or deleted in each output directory, flagging those already billed.

    ``source`` is the input followed by the outputs, which are numbered from 1 in ``run``. Each row has the
    ``change`` type, the old and new values and, for updates, the ``changed_columns``. A key update appears as a
    delete and an insert. Rows with ``was_billed`` should be reviewed: the guard blocks edits to billed orders,
    but a ``keyed_update`` correction or a manually replaced table bypasses it. For a patch, only the affected
    files are read.
    """
    db = open_database(spark, source)
    output_layers = [layer for layer in db.layers if layer.before.has(ORDERS)]
    empty_deltas = empty_table(spark, ORDERS).selectExpr("*", "0L AS delta", "0 AS run")
    run_deltas = (
        compute_row_deltas(layer, ORDERS).withColumn("run", F.lit(run))
        for run, layer in enumerate(output_layers, 1)
    )
    version_filters = {"old": F.col("delta") < 0, "new": F.col("delta") > 0}
    order_versions = (
        union_all([empty_deltas, *run_deltas])
        .groupBy("run", "order_id")
        .agg(
            *(
                F.max(F.when(condition, F.struct(*EDITABLE_COLUMNS))).alias(version)
                for version, condition in version_filters.items()
            ),
            F.bool_or(
                (version_filters["old"] & db.rules.is_billed()).eqNullSafe(True)
            ).alias("was_billed"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_cols = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in EDITABLE_COLUMNS
    )
    return order_versions.select(
        "run",
        "order_id",
        change_type.alias("change"),
        F.when(change_type == "updated", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        "was_billed",
        *(
            F.col(version)[name].alias(f"{version}_{name}")
            for version in version_filters
            for name in EDITABLE_COLUMNS
        ),
    )
