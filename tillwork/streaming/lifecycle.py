"""Streaming order lifecycle, from creation to billing. Each micro-batch is a full replay over the IDs it references."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.mutations import move_keys
from tillwork.operators.pruning import build_range_filter, prefilter_by_keys
from tillwork.plans.orders.billing import issue_bills
from tillwork.plans.orders.change_log import prune_to_order_ranges
from tillwork.plans.orders.commands import (
    MUTATING_OUTCOMES,
    EDITABLE_COLUMNS,
    ISSUED_OUTCOMES,
)
from tillwork.plans.orders.full_replay import orders_with_history
from tillwork.plans.orders.lifecycle import (
    get_referenced_ids,
    prepare_commands,
    replay_commands,
    with_stored_state,
)
from tillwork.sources.batch_tables import AppendTable
from tillwork.sources.counters import to_key_row, get_last_allocated_id
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.live_tables import (
    COMMAND_OUTCOMES,
    ID_STATE,
    LAST_IDS,
    LINE_ORDER_MAPPING,
    NEW_BILLS,
)
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILL_AMOUNT, COMMANDS, ORDERS
from tillwork.sources.scratch import materialize
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.orders import build_order_job, record_attempts, write_new_bills
from tillwork.streaming.sinks import LiveJob

COMMAND_TRACE = AppendTable(
    COMMAND_OUTCOMES.name,
    f"{COMMAND_OUTCOMES.schema}, stored_id bigint, opened_seq bigint, paid_amount {BILL_AMOUNT}",
)
REFUSED_COMMANDS = AppendTable("refused_commands", f"{COMMANDS.ddl}, outcome string")


def build_lifecycle_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that applies inserts, edits, bill requests, deletes and rekeys as ``trace_order_commands`` does.

    Each batch writes only its changes to ``id_state``, ``line_homes``, ``new_bills`` and ``audit_log``. Every
    command is logged in ``command_outcomes``, and those with no effect are also copied to ``refused_commands``.
    A command that arrives after a later one was applied to any of its IDs is rejected as ``late``.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        previous_last_id = (
            LAST_IDS[ORDERS].read_batches(out, [batch - 1]).first()[0]
            if batch
            else get_last_allocated_id(db, ORDERS)
        )
        commands, last_id = prepare_commands(db, batch_df, previous_last_id)
        id_state = materialize(
            _read_current_state(
                db, out, materialize(get_referenced_ids(commands)), batch
            )
        )
        replay = replay_commands(db, _flag_late_commands(commands, id_state), id_state)

        def write_bills_and_trace() -> None:
            moves, due_orders = run_concurrently(
                db.spark,
                lambda: materialize(replay.line_moves()),
                lambda: materialize(replay.orders_due()),
            )
            remapped_db = db.replace(
                orders_details=_remap_order_lines(db, out, moves, due_orders, batch)
            )
            new_bills = write_new_bills(
                db, out, partial(issue_bills, remapped_db, due_orders), batch
            )
            trace = COMMAND_TRACE.append(out, replay.trace(new_bills), batch)
            rejected = trace.filter(
                ~F.col("outcome").isin(*MUTATING_OUTCOMES, *ISSUED_OUTCOMES)
            ).select("seq", "outcome")
            REFUSED_COMMANDS.append(out, batch_df.join(rejected, "seq"), batch)

        run_concurrently(
            db.spark,
            write_bills_and_trace,
            partial(ID_STATE.upsert, out, replay.changed_ids(), batch),
            partial(record_attempts, db, out, replay.attempts(), batch),
            partial(
                LAST_IDS[ORDERS].append, out, to_key_row(db, ORDERS, last_id), batch
            ),
        )

    return build_order_job(db, out, process_batch)


def stream_order_lifecycle(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Process ``order_commands`` as a stream. Orders it creates can then be edited, rekeyed, billed or deleted.

    Reports over the input and ``out_dir`` reflect the last committed batch. Returns every remaining order with
    the ``seq`` of its insert, its line count, its audited attempt count and any newly issued bill.
    """
    source_db = open_database(spark, source).following(COMMANDS)
    db, out = open_run(
        stream_order_lifecycle, spark, source_db, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_lifecycle_job(db, out), db, F.col("seq"), inbox)
    new_bills = NEW_BILLS.read(out).selectExpr(
        "order_id", "bill_id AS new_bill_id", "paid_amount", "date_paid"
    )
    orders = orders_with_history(db.after(out.path))
    return orders.select(
        "order_id", "opened_seq", *EDITABLE_COLUMNS, "line_count", "audited_count"
    ).join(new_bills, "order_id", "left")


def _read_current_state(
    db: Database, out: Folder, referenced_ids: DataFrame, batch: int
) -> DataFrame:
    """Return the state of ``referenced_ids`` from earlier batches, falling back to the stored tables."""
    stream_state = materialize(ID_STATE.read_keys(out, referenced_ids, batch))
    stored_state = with_stored_state(
        prune_to_order_ranges(db, referenced_ids), referenced_ids
    )
    return union_all(
        [
            referenced_ids.join(stream_state, "order_id"),
            stored_state.join(stream_state, "order_id", "left_anti"),
        ]
    )


def _flag_late_commands(commands: DataFrame, id_state: DataFrame) -> DataFrame:
    last_seqs = id_state.filter(
        F.col("last_seq") > commands.agg(F.min("seq")).scalar()
    ).select("order_id", "last_seq")
    if last_seqs.isEmpty():
        return commands
    enriched = lookup(commands, last_seqs, "order_id", "left")
    # Only rekeys have a target. Other commands use seq as the join key to avoid skew on null.
    enriched = enriched.withColumn("target", F.coalesce("new_order_id", "seq"))
    enriched = lookup(
        enriched, last_seqs.toDF("target", "target_seq"), "target", "left"
    )
    is_out_of_order = "seq < last_seq OR (op = 'rekey' AND new_order_id IS NOT NULL AND seq < target_seq)"
    return enriched.withColumn(
        "late", F.expr(f"late OR ({is_out_of_order}) IS TRUE")
    ).select(*commands.columns)


def _remap_order_lines(
    db: Database, out: Folder, moves: DataFrame, due_orders: DataFrame, batch: int
) -> DataFrame:
    """Upsert the line-to-order mapping and return the stored lines this batch moves or bills, with their new IDs."""
    affected_ids = materialize(
        moves.select("order_id").union(due_orders.select("order_id")).distinct()
    )
    existing_mapping = LINE_ORDER_MAPPING.read_keys(out, affected_ids, batch)
    unmoved_ids = affected_ids.join(
        existing_mapping.filter("order_id = stored_id"), "order_id", "left_anti"
    )
    mapping = union_all(
        [
            existing_mapping.filter("belong"),
            unmoved_ids.withColumn("stored_id", F.col("order_id")),
        ]
    )
    mapping = materialize(mapping.select("stored_id", "order_id"))
    stored_lines = db.lines.withColumnRenamed("order_id", "stored_id").filter(
        build_range_filter(mapping, "stored_id")
    )
    lines = materialize(
        isolated_lookup(
            prefilter_by_keys(stored_lines, mapping, "stored_id"), mapping, "stored_id"
        )
    )

    mapping_updates = F.expr("stack(2, order_id, false, final_id, true)").alias(
        "order_id", "belong"
    )
    moved = lines.select("order_id", "stored_id").distinct().join(moves, "order_id")
    LINE_ORDER_MAPPING.upsert(
        out, moved.select("stored_id", mapping_updates).dropna(), batch
    )
    return move_keys(lines, moves, "order_id")
