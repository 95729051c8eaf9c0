"""Tests for stream restarts, redelivery and out-of-order data. Results for in-order input are checked against SQL."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, expected_table
from tests.interruptions import stopped_at
from tests.one_by_one import Till, assert_tables_match
from tests.shapes import largest_task_share, get_query_plan
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    bistro,
    command,
    collect_rows,
    save_tables,
    to_arrow,
)
from tillwork import Database
from tillwork.plans.reports.orders import close_orders, open_orders
from tillwork.plans.reports.staff import staff_fraud, staff_rating
from tillwork.sources.batch_tables import KeyedTable
from tillwork.sources.folders import Folder
from tillwork.sources.live_tables import AUDIT_LOG, COMMAND_OUTCOMES, ORDER_STATE
from tillwork.sources.schema import CHANGES, TABLES
from tillwork.streaming import monitoring, orders, totals
from tillwork.streaming.feeds import read_feed
from tillwork.streaming.sinks import LiveJob


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes commands to the inbox, starts the job, processes all available data and stops."""
    file_numbers = count()

    def write_and_process(job: LiveJob, commands: list[tuple]) -> None:
        pq.write_table(
            to_arrow(CHANGES.name, commands), inbox / f"{next(file_numbers)}.parquet"
        )
        query = job.start(read_feed(Folder(spark, inbox), CHANGES))
        try:
            query.processAllAvailable()
            assert not query.lastProgress.stateOperators
        finally:
            query.stop()

    return write_and_process


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (orders.stream_admit_orders, "new_orders"),
        (totals.stream_daily_revenue, "daily_revenue"),
        (totals.stream_staff_rating, "waiter_revenue"),
        (totals.stream_open_order_totals, "open_order_totals"),
        (monitoring.stream_edits_after_bill, "edits_after_bill"),
    ],
)
def test_stream_resumes_after_interruption(spark, awkward_dir, out, job, table):
    with stopped_at(lambda path: path.endswith(f"{table}.parquet/batch=1")):
        job(spark, awkward_dir, out.path)
    assert_same_table(
        job(spark, awkward_dir, out.path), expected_table(job.__name__, awkward_dir)
    )


@pytest.mark.parametrize(
    "job", [totals.stream_daily_revenue, monitoring.stream_fraud_alerts]
)
def test_written_but_uncommitted_batch_is_counted_once(spark, awkward_dir, out, job):
    with stopped_at(lambda path: path.endswith("batch=1"), published=True):
        job(spark, awkward_dir, out.path)
    assert_same_table(
        job(spark, awkward_dir, out.path), expected_table(job.__name__, awkward_dir)
    )


def test_billing_batch_retry_is_idempotent(spark, awkward, awkward_dir, out):
    with stopped_at(lambda path: path.endswith("rejected_requests.parquet/batch=1")):
        orders.stream_billing(spark, awkward_dir, out.path)
    bills_df = orders.stream_billing(spark, awkward_dir, out.path)
    assert_same_table(bills_df, expected_table("stream_billing", awkward_dir))

    simulator = Till(awkward, ["bill"])
    rejected = {
        (seq, order_id, outcome): 1
        for seq, order_id, _, outcome in simulator.outcomes
        if "issued" not in outcome
    }
    assert collect_row_counts(orders.REJECTED_REQUESTS.read(out)) == rejected
    assert_tables_match(
        Database.from_folders(spark, awkward_dir, out.path),
        simulator,
        "guest_orders",
        "bills",
        "frauds",
    )


def test_live_tables_match_sequential_replay_after_interruption(
    spark, awkward, awkward_dir, out
):
    with stopped_at(lambda path: path.endswith("daily_revenue.parquet/batch=1")):
        orders.stream_live_reports(spark, awkward_dir, out.path)
    orders.stream_live_reports(spark, awkward_dir, out.path)
    live_db = Database.from_folders(spark, awkward_dir, out.path)
    assert_tables_match(
        live_db,
        Till(awkward, ["update", "bill"]),
        "guest_orders",
        "bills",
        "frauds",
        "outcomes",
    )
    assert collect_row_counts(totals.DAILY_REVENUE.read(out)) == collect_row_counts(
        totals.aggregate_revenue_by_day(live_db.bills)
    )


def test_streamed_bill_appears_once_in_reports(spark, out, inbox, tmp_path):
    history = {
        "bills": [(4, None, Decimal(5), NOON)],
        "order_changes": [command(1, "update", discount=3)],
    }
    source = save_tables(tmp_path / "in", SAMPLE_TABLES | history)
    commands = [
        *history["order_changes"],
        command(2, "bill"),
        command(3, "update", discount=1),
    ]
    pq.write_table(to_arrow(CHANGES.name, commands * 2), inbox / "new.parquet")
    report_df = orders.stream_live_reports(spark, source, out.path, inbox)

    live_db = Database.from_folders(spark, source, out.path)
    assert collect_row_counts(report_df.drop("report_day")) == {
        (None, 1, 0, 0, 5): 1,
        (1, 0, 1, 1, 170): 1,
    }
    assert collect_rows(
        close_orders(spark, live_db, NOON.date()), "order_id", "net", "day_revenue"
    ) == [(7, 170, 175)]
    assert collect_rows(staff_rating(spark, live_db)) == [(170, "Stone Ada May", 1)]
    assert (
        open_orders(spark, live_db).isEmpty()
        and staff_fraud(spark, live_db).count() == 1
    )


def test_admission_and_billing_deduplicate_across_batches(spark, out, deliver):
    db = bistro(spark, guest_orders=[(7, 1, NOON, 2, "open"), (8, 1, NOON, 1, "open")])
    first = [command(5, "insert", waiter=1), command(6, "bill")]
    second = [command(1, "insert"), command(2, "bill", 8)]
    for job in (
        orders.build_admission_job(db, out / "admission"),
        orders.build_billing_job(db, out / "billing"),
    ):
        deliver(job, first)
    for job in (
        orders.build_admission_job(db, out / "admission"),
        orders.build_billing_job(db, out / "billing"),
    ):
        deliver(job, [*first, *second, command(9, "bill")])

    admissions_df = orders.NEW_ORDERS.read(out / "admission")
    assert sorted(collect_rows(admissions_df, "seq", "outcome")) == [
        (1, "wrong_role"),
        (5, "admitted"),
    ]
    assert sorted(collect_rows(db.after((out / "billing").path).bills)) == [
        (1, 7, 180, NOON),
        (2, 8, None, NOON),
    ]
    assert collect_rows(orders.REJECTED_REQUESTS.read(out / "billing")) == [
        (9, 7, "duplicate")
    ]


def test_order_guard_persists_locks_across_restarts_and_quarantines_late_commands(
    spark, out, deliver
):
    job = orders.build_order_guard_job(bistro(spark), out)
    edit = command(10, "update", discount=3)
    bill = command(20, "bill")
    deliver(job, [bill, edit])
    deliver(
        job,
        [
            command(30, "update", actor="eve", waiter=2),
            edit,
            command(15, "update", discount=1),
        ],
    )
    deliver(job, [bill, command(40, "bill"), command(15, "update", discount=1)])

    outcomes = dict(collect_rows(COMMAND_OUTCOMES.read(out), "seq", "outcome"))
    assert outcomes == {10: "applied", 20: "issued", 30: "blocked", 40: "duplicate"}
    assert collect_rows(orders.LATE_COMMANDS.read(out), "seq") == [(15,)]
    assert collect_rows(ORDER_STATE.read(out)) == [(7, 1, NOON, 3, "billed", True, 40)]
    assert collect_rows(AUDIT_LOG.read(out)) == [
        (
            1,
            "eve",
            NOON,
            'Attempt to change a closed order (7,2,"2024-01-05 12:00:00",3,billed)',
            30,
        )
    ]


def test_streamed_bills_add_to_historical_totals(spark, out, inbox):
    db = bistro(spark, bills=[(1, 7, Decimal(180), NOON)])
    assert collect_rows(totals.stream_daily_revenue(spark, db, out.path)) == [
        (NOON.date(), 1, 180)
    ]
    for bill_id, revenue in ((2, 185), (3, 190)):
        pq.write_table(
            to_arrow("bills", [(bill_id, None, Decimal(5), NOON)]),
            inbox / f"{bill_id}.parquet",
        )
        assert collect_rows(
            totals.stream_daily_revenue(spark, db, out.path, inbox)
        ) == [(NOON.date(), bill_id, revenue)]
    assert collect_rows(totals.stream_daily_revenue(spark, db, inbox=inbox)) == [
        (NOON.date(), 3, 190)
    ]


def test_switching_source_fails_with_incomplete_batch(spark, out, inbox):
    with stopped_at(lambda path: path.endswith("batch=0"), published=True):
        totals.stream_daily_revenue(
            spark, bistro(spark, bills=[(1, 7, Decimal(180), NOON)]), out.path
        )
    with pytest.raises(ValueError, match="history must finish"):
        totals.build_daily_revenue_job(out).start(
            read_feed(Folder(spark, inbox), TABLES["bills"])
        )


def test_fraud_alerts_are_independent_of_arrival_order(
    spark, awkward, awkward_dir, out, deliver
):
    job = monitoring.build_fraud_alerts_job(
        Database.from_folders(spark, awkward_dir), out
    )
    shuffled_commands = awkward["order_changes"]
    for batch in (
        shuffled_commands[:400],
        shuffled_commands[300:800],
        shuffled_commands[700:],
    ):
        deliver(job, batch)
    assert_same_table(
        monitoring.read_fraud_alerts(out),
        expected_table("stream_fraud_alerts", awkward_dir),
    )


def test_landing_drops_late_duplicates_and_partitions_by_day(out, deliver):
    old = command(1, "update", discount=None)
    new = command(9, "bill", ts=NOON + timedelta(days=400))
    deliver(monitoring.build_landing_job(out), [old, new, command(2, "reprint")])
    deliver(
        monitoring.build_landing_job(out),
        [old, command(2, "reprint"), command(3, "bill", None)],
    )

    assert sorted(
        collect_rows(monitoring.LANDED_CHANGES.read(out), *CHANGES.columns)
    ) == [old, new]
    assert dict(
        collect_rows(monitoring.QUARANTINED_CHANGES.read(out), "seq", "reason")
    ) == {2: "unknown_op", 3: "no_order_id"}
    assert (
        len(list(Path(out.path).glob("landed_changes.parquet/*/change_day=2024-01-05")))
        == 1
    )


def test_out_of_order_command_is_paired_or_recorded_as_late(out, deliver):
    job = monitoring.build_edits_after_bill_job(out, lateness_days=30, witnesses=1)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    week = timedelta(weeks=1)
    edits = [
        command(seq, "update", ts=NOON + gap)
        for seq, gap in enumerate([timedelta(0), microsecond, hour, hour + microsecond])
    ]
    unmatched_edit = command(50, "update", 8, ts=NOON + hour)
    deliver(
        job,
        [
            command(100, "bill"),
            unmatched_edit,
            command(101, "bill", ts=NOON + 3 * week),
        ],
    )
    deliver(
        job,
        [
            *edits,
            command(100, "bill"),
            command(102, "bill", 8),
            command(103, "bill", ts=NOON + 9 * week),
        ],
    )
    deliver(job, [*edits, command(60, "update", ts=NOON + microsecond)])

    pairs = collect_rows(
        monitoring.EDITS_AFTER_BILL.read(out), "bill_seq", "update_seq", "seconds_after"
    )
    assert sorted(pairs) == [(100, 1, 0), (100, 2, 3600), (102, 50, 3600)]
    assert collect_rows(orders.LATE_COMMANDS.read(out), "seq") == [(60,)]


def test_pairing_tolerates_clock_skew_and_late_pairs_are_recoverable(
    spark, out, inbox, deliver
):
    job = monitoring.build_edits_after_bill_job(out, witnesses=3)
    delay = timedelta(minutes=5)
    next_year = NOON + timedelta(days=365)
    deliver(
        job,
        [
            command(1, "bill", 8),
            command(2, "bill", 9),
            command(3, "update", ts=datetime(2042, 1, 1)),
        ],
    )
    next_year_bills = [command(seq, "bill", 9, ts=next_year) for seq in (6, 7)]
    deliver(
        job,
        [command(4, "bill"), command(5, "update", ts=NOON + delay), *next_year_bills],
    )
    deliver(job, [command(8, "update", 8, ts=NOON + delay)])

    assert collect_rows(
        monitoring.EDITS_AFTER_BILL.read(out), "bill_seq", "update_seq"
    ) == [(4, 5)]
    recovered_df = monitoring.find_late_command_pairs(
        out, spark.read.parquet(str(inbox))
    )
    assert collect_rows(recovered_df, "bill_seq", "update_seq", "seconds_after") == [
        (1, 8, 300)
    ]


def test_hot_order_key_is_salted_in_first_skewed_batch(scattered):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exprs = ("if(id < 5, 'bill', 'update') AS op", "true AS is_new", "'till' AS actor")
    commands_df = scattered.range(2005).selectExpr(
        "0 AS hour", "id AS seq", "id AS at", "7 AS order_id", *exprs
    )
    pairs_df = monitoring.find_new_bill_edit_pairs(commands_df, pairs_per_salt=100)
    assert largest_task_share(pairs_df) < 0.3
    assert collect_row_counts(pairs_df, "bill_seq", "update_seq") == {
        (bill, edit): 1 for bill in range(5) for edit in range(5, 2005)
    }


def test_keyed_tables_are_compacted_and_read_by_key_range(spark, out):
    table = KeyedTable("summed", "key bigint, value bigint", ["key"], fan_in=2)
    for batch_id in range(5):
        batch_df = spark.sql(
            f"VALUES ({batch_id}L, 1), (99, {batch_id}) AS batch (key, value)"
        )
        table.accumulate(out, batch_df, batch_id, value=F.sum)
    assert dict(collect_rows(table.read(out, before=5))) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        99: 10,
    }
    assert dict(collect_rows(table.read(out, before=2))) == {0: 1, 1: 1, 99: 1}
    assert {path.split("/")[-2] for path in table.read(out, before=5).inputFiles()} == {
        "batches=0-3",
        "batch=4",
    }

    matched_df = table.read_keys(
        out, spark.sql("VALUES 1L, 98L, NULL AS batch (key)"), before=5
    )
    assert collect_rows(matched_df) == [
        (1, 1)
    ] and "And(GreaterThanOrEqual(key,1),LessThanOrEqual(key,1))" in get_query_plan(
        matched_df
    )


def test_compaction_applies_retention_filter(spark, out):
    table = KeyedTable("recent", "key bigint", ["key"], fan_in=2)
    for batch_id in range(2):
        table.upsert(
            out, spark.sql(f"SELECT {batch_id} AS key"), batch_id, keep=F.col("key") > 0
        )
    assert collect_rows(table.read(out, before=2)) == [(1,)]
