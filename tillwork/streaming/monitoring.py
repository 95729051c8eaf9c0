"""Monitor the command feed for fraud and land a validated, deduplicated copy of it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    truncate_to_day,
    to_micros,
    floor_divide,
)
from tillwork.operators.joins import flag_key_exists, isolated_lookup, union_all
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.fraud.attempts import extract_attempts
from tillwork.plans.orders.lifecycle import KNOWN_OPS
from tillwork.sources.batch_tables import AppendTable, KeyedTable
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.runs import open_run
from tillwork.sources.schema import CHANGES
from tillwork.sources.scratch import materialize
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.orders import LATE_COMMANDS
from tillwork.streaming.sinks import LiveJob, build_command_job

ATTEMPT_WINDOWS = KeyedTable(
    "attempt_windows",
    "actor string, window_start timestamp_ntz, attempt_count bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
    key=["window_start", "actor"],
)
EDITS_AFTER_BILL = AppendTable(
    "edits_after_bill",
    "bill_seq bigint, update_seq bigint, order_id bigint, actor string, same_actor boolean, seconds_after bigint",
)
RECENT_COMMANDS = KeyedTable(
    "recent_commands",
    "hour bigint, seq bigint, at bigint, order_id bigint, op string, actor string",
    key=["hour", "seq"],
)
LANDED_CHANGES = AppendTable(
    "landed_changes", f"{CHANGES.ddl}, change_day date", partition_by=["change_day"]
)
QUARANTINED_CHANGES = AppendTable(
    "quarantined_changes", f"{CHANGES.ddl}, change_day date, reason string"
)

_HORIZON = AppendTable("horizon", "horizon bigint")
_LATEST_TIMES = AppendTable("latest_times", "arrival bigint, seq bigint, at bigint")
_PAIRS_PER_SALT = 100_000


def build_fraud_alerts_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that counts each account's edits to billed orders in 30-minute windows sliding every 10 minutes.

    Writes ``attempt_windows``, which ``read_fraud_alerts`` queries. Late attempts still count toward their windows.
    """

    def count_attempts(edits: DataFrame, batch: int) -> None:
        attempts = (
            extract_attempts(
                db.replace(
                    guest_orders=db.orders.filter(build_range_filter(edits, "order_id"))
                ),
                edits,
            )
            .withColumn(
                "window_start", F.window("ts", "30 minutes", "10 minutes")["start"]
            )
            .selectExpr(
                "actor",
                "window_start",
                "1 AS attempt_count",
                "ts AS first_ts",
                "ts AS last_ts",
            )
        )
        ATTEMPT_WINDOWS.accumulate(
            out, attempts, batch, attempt_count=F.sum, first_ts=F.min, last_ts=F.max
        )

    return build_command_job(
        out, count_attempts, "update", columns=("seq", "ts", "actor", "op", "order_id")
    )


def read_fraud_alerts(out: Folder, min_attempts: int = 3) -> DataFrame:
    """Return the windows in which an account has made at least ``min_attempts`` attempts."""
    return ATTEMPT_WINDOWS.read(out).filter(F.col("attempt_count") >= min_attempts)


def build_edits_after_bill_job(
    out: Folder, lateness_days: int = 60, witnesses: int = 101
) -> LiveJob:
    """Build a job that joins bill requests to edits of the same order within the following hour.

    Writes ``edits_after_bill``. The watermark trails the median event time of the latest ``witnesses`` commands
    by ``lateness_days``, once that many have arrived. Using the median keeps one till's clock skew from advancing
    it. Commands older than the watermark go to ``late_commands``, since their matches may have been evicted from
    state. Use ``find_late_command_pairs`` to recover those pairs.
    """

    def join_edits_to_requests(commands: DataFrame, batch: int) -> None:
        event_time = F.col("at")
        events = _with_time_columns(commands)
        previous_watermark_df = _HORIZON.read_batches(out, [batch - 1] if batch else [])
        watermark = F.lit(previous_watermark_df.first().horizon if batch else None)
        is_late = (event_time < watermark).eqNullSafe(True)
        new_events = RECENT_COMMANDS.upsert(
            out,
            events.filter(~is_late),
            batch,
            keep=~(event_time + MICROS_PER_HOUR < watermark).eqNullSafe(True),
        )

        hours = new_events.select(
            F.explode(F.expr("sequence(hour - 1, hour + 1)")).alias("hour")
        )
        recent_events = RECENT_COMMANDS.read(out, batch).filter(
            build_range_filter(hours, "hour")
        )
        candidates = materialize(
            union_all(
                [new_events.withColumn("is_new", F.lit(True)), recent_events]
            ).fillna(False, ["is_new"])
        )

        def advance_watermark() -> None:
            previous_times = _LATEST_TIMES.read_batches(
                out, [batch - 1] if batch else []
            )
            arrivals = union_all(
                [
                    previous_times,
                    events.select(F.lit(batch).alias("arrival"), "seq", "at"),
                ]
            )
            newest_first = arrivals.orderBy(F.desc("arrival"), F.desc("seq"))
            latest_times = _LATEST_TIMES.append(
                out, newest_first.limit(witnesses), batch
            )
            median_time = F.when(
                F.count("*") == witnesses,
                F.get(F.sort_array(F.collect_list(event_time)), (witnesses - 1) // 2),
            )
            candidate_watermarks = previous_watermark_df.union(
                latest_times.agg(median_time - lateness_days * 24 * MICROS_PER_HOUR)
            )
            _HORIZON.append(
                out, candidate_watermarks.agg(F.max("horizon").alias("horizon")), batch
            )

        run_concurrently(
            out.spark,
            partial(
                EDITS_AFTER_BILL.append,
                out,
                find_new_bill_edit_pairs(candidates),
                batch,
            ),
            partial(LATE_COMMANDS.append, out, events.filter(is_late), batch),
            advance_watermark,
        )

    return build_command_job(out, join_edits_to_requests, "bill", "update")


def find_late_command_pairs(out: Folder, changes: DataFrame) -> DataFrame:
    """Return the pairs in ``changes`` that are missing from ``edits_after_bill`` because one side arrived late."""
    late_commands = LATE_COMMANDS.read(out)
    requests_and_edits = changes.filter(F.col("op").isin("bill", "update"))
    commands = isolated_lookup(
        requests_and_edits,
        late_commands.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    events = _with_time_columns(
        commands.select("seq", "ts", "actor", "op", "order_id").distinct()
    )
    return find_new_bill_edit_pairs(
        materialize(
            flag_key_exists(events, "seq", late_commands.select("seq"), "is_new")
        )
    )


def _with_time_columns(commands: DataFrame) -> DataFrame:
    events = commands.dropna(subset=["order_id"]).withColumn("at", to_micros("ts"))
    return events.withColumn("hour", floor_divide(F.col("at"), MICROS_PER_HOUR))


def find_new_bill_edit_pairs(
    commands: DataFrame, pairs_per_salt: int = _PAIRS_PER_SALT
) -> DataFrame:
    """Join each bill request to its order's edits in the following hour, where at least one side ``is_new``.

    The join is keyed by order and the edit's hour bucket. Each key's salt count is derived from its candidate
    pairs in the current batch, so a hot order is spread across tasks as soon as the skew appears.
    """
    join_keys = ["order_id", "hour", "is_new"]
    edits = commands.filter("op = 'update'")
    requests = (
        commands.filter("op = 'bill'")
        .withColumn("hour", F.explode(F.expr("array(hour, hour + 1)")))
        .withColumn(
            "is_new", F.explode(F.expr("if(is_new, array(true, false), array(true))"))
        )
    )
    edit_count, request_count = (
        F.count_if(F.col("op") == op) for op in ("update", "bill")
    )
    num_salts = F.least(edit_count, F.ceil(edit_count / pairs_per_salt * request_count))
    salt_counts = (
        edits.unionByName(requests)
        .groupBy(*join_keys)
        .agg(num_salts.alias("salts"))
        .filter("salts > 0")
    )
    edits = isolated_lookup(edits, salt_counts, join_keys).withColumn(
        "salt", F.pmod(F.xxhash64("seq"), "salts")
    )
    requests = isolated_lookup(requests, salt_counts, join_keys).selectExpr(
        *join_keys,
        "explode(sequence(0, salts - 1)) AS salt",
        "seq AS bill_seq",
        "at AS bill_at",
        "actor AS bill_actor",
    )
    elapsed_micros = F.col("at") - F.col("bill_at")
    # An explicit partition count prevents AQE from coalescing: the join's input is small, but its output is large.
    repartitioned_edits = edits.repartition(
        commands.sparkSession.sparkContext.defaultParallelism, *join_keys, "salt"
    )
    return (
        repartitioned_edits.join(requests, [*join_keys, "salt"])
        .filter(elapsed_micros.between(1, MICROS_PER_HOUR))
        .select(
            "bill_seq",
            F.col("seq").alias("update_seq"),
            "order_id",
            "actor",
            (F.col("actor") == F.col("bill_actor")).alias("same_actor"),
            floor_divide(elapsed_micros, MICROS_PER_SECOND).alias("seconds_after"),
        )
    )


def build_landing_job(out: Folder) -> LiveJob:
    """Build a job that writes each command exactly once.

    Valid commands go to ``landed_changes``, partitioned by day. The rest go to ``quarantined_changes`` with a reason.
    """
    reason = F.when(~F.col("op").isin(*KNOWN_OPS), "unknown_op").when(
        (F.col("op") != "insert") & F.col("order_id").isNull(), "no_order_id"
    )

    def land_changes(batch_df: DataFrame, batch: int) -> None:
        flagged = batch_df.withColumns(
            {"change_day": truncate_to_day("ts"), "reason": reason}
        )
        # Range partitioning writes a low-volume day as one file and splits a high-volume day across tasks.
        num_partitions = out.spark.sparkContext.defaultParallelism
        valid = flagged.filter(F.col("reason").isNull()).repartitionByRange(
            num_partitions, "change_day", "seq"
        )
        run_concurrently(
            out.spark,
            partial(LANDED_CHANGES.append, out, valid, batch),
            partial(
                QUARANTINED_CHANGES.append,
                out,
                flagged.filter(F.col("reason").isNotNull()),
                batch,
            ),
        )

    return build_command_job(out, land_changes)


def stream_fraud_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Run the fraud alerts job on the command feed. Returns 30-minute windows with 3+ attempts by one account."""
    db, out = open_run(
        stream_fraud_alerts, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_fraud_alerts_job(db, out), db, F.col("seq"), inbox)
    return read_fraud_alerts(out)


def stream_edits_after_bill(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
    lateness_days: int = 60,
) -> DataFrame:
    """Run the edits-after-bill job on the command feed. Returns bill requests paired with the next hour's edits.

    Commands more than ``lateness_days`` behind the median event time of the latest commands go to ``late_commands``.
    """
    db, out = open_run(
        stream_edits_after_bill, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(
        build_edits_after_bill_job(out, lateness_days), db, to_micros("ts"), inbox
    )
    return EDITS_AFTER_BILL.read(out)


def stream_land_changes(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Land the command feed as a deduplicated table. Returns written row counts by day and operation."""
    db, out = open_run(
        stream_land_changes, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_landing_job(out), db, F.col("seq"), inbox)
    return (
        union_all([LANDED_CHANGES.read(out), QUARANTINED_CHANGES.read(out)])
        .groupBy("change_day", "op")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("landed_count"),
            F.count("reason").alias("quarantined_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
