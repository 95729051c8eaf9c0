"""Detect patterns in *attempts*: change feed updates that target orders already stored as billed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.times import MICROS_PER_MINUTE, to_micros, floor_divide
from tillwork.operators.components import connected_components
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.scratch import materialize


def extract_attempts(db: Database, changes: DataFrame, *stored_cols: str) -> DataFrame:
    """Filter ``changes`` to updates of billed orders, adding each order's ``stored_cols`` as ``stored_<column>``."""
    billed_orders = db.orders.filter(db.rules.is_billed()).select(
        "order_id", *(F.col(name).alias(f"stored_{name}") for name in stored_cols)
    )
    return lookup(changes.filter(F.col("op") == "update"), billed_orders, "order_id")


def blocked_attempt_bursts(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each actor's attempts into bursts separated by at least ``gap_minutes`` of inactivity.

    Time is split into buckets as wide as the gap. A bucket cannot contain two bursts, so the window runs over
    each actor's buckets, whose count is bounded by the time span rather than by the actor's event volume.
    """
    db = open_database(spark, source)
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    attempts = materialize(
        extract_attempts(db, db.changes)
        .select(
            "seq",
            "actor",
            "order_id",
            "ts",
            floor_divide(to_micros("ts"), gap_micros).alias("cell"),
        )
        .distinct()
    )
    actor_window = Window.partitionBy("actor").orderBy("cell")
    is_same_burst = (
        to_micros("first_ts") - F.lag(to_micros("last_ts")).over(actor_window)
        < gap_micros
    )
    bursts = (
        attempts.groupBy("actor", "cell")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("opens", ~is_same_burst.eqNullSafe(True))
        .select("actor", "cell", F.count_if("opens").over(actor_window).alias("burst"))
    )
    return (
        isolated_lookup(attempts, bursts, ["actor", "cell"])
        .groupBy("actor", "burst")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("attempt_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .drop("burst")
    )


def tampering_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of actors and waiters connected by repeated attempts.

    An edge links an actor to a waiter if the actor tried to update two or more of the waiter's billed orders.
    A ring is a connected component of that graph, identified by its lowest waiter ID. Returns each linked
    waiter with the size of their ring.
    """
    db = open_database(spark, source)
    edges = materialize(
        extract_attempts(db, db.changes, "waiter")
        .groupBy("actor", F.col("stored_waiter").alias("waiter"))
        .agg((F.min("order_id") < F.max("order_id")).alias("repeated"))
        .filter("repeated")
    )
    # Represent each actor by its lowest waiter ID, reducing the bipartite graph to a graph of waiters.
    actors = edges.groupBy("actor").agg(
        F.min("waiter").alias("anchor"), F.count("*").alias("links")
    )
    roots = connected_components(
        isolated_lookup(edges, actors, "actor").select("waiter", "anchor")
    ).toDF("waiter", "root")
    anchor_counts = actors.groupBy(F.col("anchor").alias("waiter")).agg(
        F.count("*").alias("actors"), F.sum("links").alias("links")
    )
    members = (
        edges.select("waiter")
        .distinct()
        .join(roots, "waiter", "left")
        .select("waiter", F.coalesce("root", "waiter").alias("ring_id"))
    )
    rings = (
        members.join(anchor_counts, "waiter", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("waiter_count"),
            F.sum("actors").alias("actor_count"),
            F.sum("links").alias("link_count"),
        )
    )
    return isolated_lookup(members, rings, "ring_id")
