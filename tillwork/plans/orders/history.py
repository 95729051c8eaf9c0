"""Order version history (SCD Type 2) built from the change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup, union_all
from tillwork.operators.mutations import assignment_flag
from tillwork.operators.ordering import OrderedScan, max_aggregate, lowest, total
from tillwork.plans.orders.commands import (
    EDITABLE_COLUMNS,
    EFFECTIVE_OUTCOMES,
    evaluate_pending_commands,
    filter_by_outcome,
)
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run
from tillwork.sources.scratch import materialize

_BY_ORDER = OrderedScan(["seq"], within=["order_id"])


def order_version_history(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Rebuild each order's version history for point-in-time lookups by ``seq``.

    Version 0 is the stored row. Each command that changes a value starts a new version, valid from
    ``from_seq`` (inclusive) to ``to_seq`` (exclusive). Writes ``order_history`` and returns it.
    """
    db, out = open_run(order_version_history, spark, source, out_dir)
    changes = materialize(_changed_states(db))
    numbered = _BY_ORDER.before(changes, earlier=total(F.lit(1)))
    new_versions = _BY_ORDER.after(numbered, to_seq=lowest("seq")).select(
        "order_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        F.col("seq").alias("from_seq"),
        "to_seq",
        *EDITABLE_COLUMNS,
    )
    first_changes = changes.groupBy("order_id").agg(F.min("seq").alias("to_seq"))
    initial_versions = db.orders.join(first_changes, "order_id", "left").withColumn(
        "version_no", F.lit(0)
    )
    return out.table("order_history").write(union_all([new_versions, initial_versions]))


def get_versions_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Return the version of each order in effect immediately after command ``seq``."""
    has_started = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return history.filter(
        has_started & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    )


def _changed_states(db: Database) -> DataFrame:
    """Return the full order state after each command that changed a value, already sliced for ``_BY_ORDER`` scans."""
    stored = db.orders.select("order_id", F.struct(*EDITABLE_COLUMNS).alias("stored"))
    effective_commands = filter_by_outcome(
        evaluate_pending_commands(db), *EFFECTIVE_OUTCOMES
    ).drop("ts", "actor", "op", "new_order_id", "outcome")
    last_writes = {
        f"last_{name}": max_aggregate(
            F.when(assignment_flag(name), F.struct("seq", name))
        )
        for name in EDITABLE_COLUMNS
    }
    scanned = _BY_ORDER.before(
        _BY_ORDER.slice(lookup(effective_commands, stored, "order_id")), **last_writes
    )

    def get_previous_value(name: str) -> Column:
        last_write = F.col(f"last_{name}")
        return (
            F.when(last_write.isNull(), F.col("stored")[name])
            .otherwise(last_write[name])
            .alias(name)
        )

    return (
        scanned.withColumn(
            "previous", F.struct(*map(get_previous_value, EDITABLE_COLUMNS))
        )
        .withColumns(
            {
                name: F.when(assignment_flag(name), F.col(name)).otherwise(
                    F.col("previous")[name]
                )
                for name in EDITABLE_COLUMNS
            }
        )
        .filter(F.struct(*EDITABLE_COLUMNS) != F.col("previous"))
        .drop("stored", "previous", *last_writes)
    )
