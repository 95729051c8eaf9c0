"""Streaming jobs that apply the order rules, reusing each rule's batch implementation per micro-batch.

``Database.from_folders`` merges these jobs' output with the stored tables, so every report includes it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_day
from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.ordering import max_key, number_rows
from tillwork.operators.pruning import build_range_filter
from tillwork.plans.orders.admission import validate_new_orders
from tillwork.plans.orders.audit_log import numbered_audit_entries
from tillwork.plans.orders.billing import (
    get_first_requests,
    issue_bills,
    orders_due,
    build_request_outcomes,
)
from tillwork.plans.orders.change_log import bills_issued_by, prune_to_order_ranges
from tillwork.plans.orders.commands import (
    AUDITED_OUTCOMES,
    ISSUED_OUTCOMES,
    audited_attempts,
    decode_commands,
    evaluate_commands,
    compute_next_order_state,
    get_order_flags,
    with_has_bill,
    filter_by_outcome,
)
from tillwork.sources.batch_tables import AppendTable
from tillwork.sources.counters import get_used_ids
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location, run_concurrently
from tillwork.sources.live_tables import (
    AUDIT_LOG,
    COMMAND_OUTCOMES,
    LAST_IDS,
    NEW_BILLS,
    NEW_ORDERS,
    ORDER_STATE,
)
from tillwork.sources.runs import open_run
from tillwork.sources.schema import BILLS, CHANGES, FRAUDS, ORDERS, Table
from tillwork.sources.scratch import materialize
from tillwork.streaming.feeds import run_with_backfill
from tillwork.streaming.sinks import (
    BatchHandler,
    LiveJob,
    build_command_job,
    materialize_batch,
)
from tillwork.streaming.totals import (
    DAILY_REVENUE,
    add_to_daily_revenue,
    aggregate_revenue_by_day,
)

REJECTED_REQUESTS = AppendTable(
    "rejected_requests", "seq bigint, order_id bigint, outcome string"
)
LATE_COMMANDS = AppendTable("late_commands", CHANGES.ddl)


def build_order_job(
    db: Database,
    out: Folder,
    handler: BatchHandler,
    *ops: str,
    **options: tuple[str, ...]
) -> LiveJob:
    """Wrap ``build_command_job`` for the feed of ``db``, skipping commands whose outcome an earlier job recorded."""

    def handle_pending(commands: DataFrame, batch: int) -> None:
        processed = db.outcomes.filter(build_range_filter(commands, "seq"))
        handler(
            materialize_batch(out, commands.join(processed, "seq", "left_anti")), batch
        )

    return build_command_job(
        out,
        handler if db.outcomes.isEmpty() else handle_pending,
        *ops,
        feed=db.feed,
        **options
    )


def build_admission_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that validates the waiter's role on each new order and assigns the next ID, even if rejected.

    Writes ``new_orders``, partitioned by outcome.
    """

    def admit_orders(inserts: DataFrame, batch: int) -> None:
        assign_ids = partial(
            number_rows,
            validate_new_orders(db, decode_commands(db, inserts)),
            ["seq"],
            ORDERS.key,
        )
        _write_with_sequential_ids(
            db,
            out,
            ORDERS,
            batch,
            lambda last_id: NEW_ORDERS.append(out, assign_ids(last_id), batch),
        )

    return build_order_job(db, out, admit_orders, "insert")


def build_billing_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that bills and closes each requested order once.

    Writes ``new_bills``, the ``order_state`` of the closed orders, ``command_outcomes``, ``rejected_requests``
    and, for orders already in the billed status, ``audit_log``.
    """

    def bill_orders(requests: DataFrame, batch: int) -> None:
        pruned_db = prune_to_order_ranges(db, requests)
        requested_orders = materialize(
            get_first_requests(requests).join(
                _read_current_orders(pruned_db, out, requests, batch), "order_id"
            )
        )
        due_orders = orders_due(requested_orders)
        new_bills = write_new_bills(
            db, out, partial(issue_bills, pruned_db, due_orders), batch
        )
        state_updates = {
            "status": F.lit(db.rules.billed_status),
            "has_bill": F.lit(True),
            "last_seq": F.col("seq"),
        }
        outcomes = build_request_outcomes(db, requests, requested_orders)
        run_concurrently(
            db.spark,
            partial(
                ORDER_STATE.upsert, out, due_orders.withColumns(state_updates), batch
            ),
            partial(COMMAND_OUTCOMES.append, out, outcomes, batch),
            partial(
                REJECTED_REQUESTS.append,
                out,
                outcomes.filter(~F.col("outcome").isin(*ISSUED_OUTCOMES)),
                batch,
            ),
            partial(
                record_attempts, db, out, due_orders.filter(db.rules.is_billed()), batch
            ),
        )

    return build_order_job(
        db, out, bill_orders, "bill", columns=("seq", "ts", "actor", "op", "order_id")
    )


def build_order_guard_job(db: Database, out: Folder, billing: bool = False) -> LiveJob:
    """Build a job that evaluates each edit and bill request against the current order state.

    Writes ``command_outcomes``, ``audit_log`` and the ``order_state`` of every affected order, plus ``new_bills``
    and ``daily_revenue`` if ``billing`` is set. A command that arrives after a later one for the same order is
    written to ``late_commands`` instead of being applied.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        pruned_db = prune_to_order_ranges(db, batch_df)
        orders = materialize(_read_current_orders(pruned_db, out, batch_df, batch))
        is_late = (F.col("seq") < F.col("last_seq")).eqNullSafe(True)
        enriched = lookup(
            batch_df, orders.select("order_id", "last_seq"), "order_id", "left"
        )
        outcomes = materialize(
            evaluate_commands(
                db,
                decode_commands(db, enriched.filter(~is_late)),
                get_order_flags(db, orders),
            )
        )
        last_seqs = outcomes.groupBy("order_id").agg(F.max("seq").alias("last_seq"))
        updated_orders = compute_next_order_state(
            orders.drop("last_seq"), outcomes
        ).join(last_seqs, "order_id")
        state, *_ = run_concurrently(
            db.spark,
            partial(ORDER_STATE.upsert, out, updated_orders, batch),
            partial(COMMAND_OUTCOMES.append, out, outcomes, batch),
            partial(LATE_COMMANDS.append, out, enriched.filter(is_late), batch),
        )

        def write_bills_and_revenue() -> None:
            new_bills = write_new_bills(
                db, out, partial(bills_issued_by, pruned_db, outcomes, state), batch
            )
            add_to_daily_revenue(out, new_bills, batch)

        write_audit_log = partial(
            record_attempts, db, out, audited_attempts(outcomes, state), batch
        )
        run_concurrently(
            db.spark,
            *(
                [write_audit_log, write_bills_and_revenue]
                if billing
                else [write_audit_log]
            )
        )

    return build_order_job(db, out, process_batch, "update", "bill")


def build_accounting_job(db: Database, out: Folder) -> LiveJob:
    """Build a job that incrementally updates orders, bills, the audit log and daily revenue on top of stored history.

    The first run copies that history into ``out``, with orders and bills sorted by order ID so that each batch
    reads only a few row groups.
    """
    if not out.table(DAILY_REVENUE.name).names():
        out.write_tables(
            {
                table.name: db[table].orderBy("order_id", table.key)
                for table in (ORDERS, BILLS)
            }
        )
        DAILY_REVENUE.seed(
            out, aggregate_revenue_by_day(out.table(BILLS.name).read(BILLS.ddl))
        )
    snapshots = {
        table.name: out.table(table.name).read(table.ddl) for table in (ORDERS, BILLS)
    }
    return build_order_guard_job(db.replace(**snapshots), out, billing=True)


def stream_admit_orders(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Run the admission job on the command feed. Returns every new order with its outcome."""
    db, out = open_run(
        stream_admit_orders, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_admission_job(db, out), db, F.col("seq"), inbox)
    return NEW_ORDERS.read(out).drop(ORDERS.key)


def stream_billing(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Run the billing job on the command feed. Returns the new bills."""
    db, out = open_run(
        stream_billing, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_billing_job(db, out), db, F.col("seq"), inbox)
    return NEW_BILLS.read(out)


def stream_order_guard(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Run the order guard job on the command feed. Returns the outcome of every edit and bill request."""
    db, out = open_run(
        stream_order_guard, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_order_guard_job(db, out), db, F.col("seq"), inbox)
    return COMMAND_OUTCOMES.read(out).drop("op")


def stream_live_reports(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    inbox: Location | None = None,
) -> DataFrame:
    """Run the accounting job on the command feed. Reports over the input and ``out_dir`` then include its updates.

    Returns revenue and counts of stored bills, new bills and audited attempts, grouped by day and the order's
    current waiter. Undated bills have a null day, and bills with no matching order have a null waiter.
    """
    db, out = open_run(
        stream_live_reports, spark, source, out_dir, incremental=inbox is not None
    )
    run_with_backfill(build_accounting_job(db, out), db, F.col("seq"), inbox)
    attempts = AUDIT_LOG.read(out).join(
        filter_by_outcome(COMMAND_OUTCOMES.read(out), *AUDITED_OUTCOMES), "seq"
    )
    entries_by_kind = {
        "stored_bills": out.table(BILLS.name).read(BILLS.ddl),
        "new_bills": NEW_BILLS.read(out),
        "audited_attempts": attempts.selectExpr("order_id", "date_action AS date_paid"),
    }
    entries = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in entries_by_kind.items()
    )
    counts = (F.count_if(F.col("kind") == kind).alias(kind) for kind in entries_by_kind)
    return (
        lookup(
            entries,
            db.after(out.path).orders.select("order_id", "waiter"),
            "order_id",
            "left",
        )
        .groupBy(truncate_to_day("date_paid").alias("report_day"), "waiter")
        .agg(*counts, F.sum("paid_amount").alias("revenue"))
    )


def _read_current_orders(
    db: Database, out: Folder, commands: DataFrame, batch: int
) -> DataFrame:
    """Return the orders referenced by ``commands`` from earlier batches' state, falling back to the stored tables."""
    order_ids = commands.select("order_id").distinct()
    orders, bills = (
        isolated_lookup(df, order_ids, "order_id", "left_semi")
        for df in (db.orders, db.bills)
    )
    state = ORDER_STATE.read_keys(out, commands, batch)
    return union_all(
        [
            state,
            with_has_bill(db.replace(bills=bills), orders).join(
                state, "order_id", "left_anti"
            ),
        ]
    )


def write_new_bills(
    db: Database, out: Folder, build_bills: Callable[[Column], DataFrame], batch: int
) -> DataFrame:
    """Upsert the batch's ``new_bills``. ``build_bills`` receives the last allocated ID and numbers bills after it."""
    return _write_with_sequential_ids(
        db,
        out,
        BILLS,
        batch,
        lambda last_id: NEW_BILLS.upsert(out, build_bills(last_id), batch),
    )


def record_attempts(
    db: Database, out: Folder, attempts: DataFrame, batch: int
) -> DataFrame:
    """Append the batch's ``attempts`` to ``audit_log``."""
    build_entries = partial(numbered_audit_entries, db, attempts)
    return _write_with_sequential_ids(
        db,
        out,
        FRAUDS,
        batch,
        lambda last_id: AUDIT_LOG.append(out, build_entries(last_id), batch),
    )


def _write_with_sequential_ids(
    db: Database,
    out: Folder,
    table: Table,
    batch: int,
    write: Callable[[Column], DataFrame],
) -> DataFrame:
    """Call ``write`` with the last allocated ID, then persist the new maximum ID for the next batch."""
    last_id_table = LAST_IDS[table]
    previous_ids = (
        last_id_table.read_batches(out, [batch - 1])
        if batch
        else get_used_ids(db, table)
    )
    written = write(max_key(previous_ids, table.key))
    last_id_table.append(
        out,
        previous_ids.union(written.select(table.key)).agg(
            F.max(table.key).alias(table.key)
        ),
        batch,
    )
    return written
