"""Tests for exactly-once processing: a command with a recorded outcome is not reapplied in later runs."""

from collections import Counter

import pytest

from tests.compare import expected_table
from tests.one_by_one import Till, assert_tables_match
from tests.tables import NOON, collect_row_counts, bistro, command, collect_rows
from tillwork import Database
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.billing import (
    bill_and_rate_staff,
    close_billed_orders,
    make_bills,
)
from tillwork.plans.orders.cascades import cascade_delete, cascade_rekey
from tillwork.plans.orders.change_log import apply_change_log, patch_from_change_log
from tillwork.plans.orders.edits import audit_blocked, guard_updates
from tillwork.plans.orders.full_replay import replay_all_commands
from tillwork.plans.orders.succession import rekey_orders_in_sequence
from tillwork.plans.reports.staff import staff_fraud
from tillwork.sources.schema import BILLS, FRAUDS, LINES, ORDERS, OUTCOMES
from tillwork.streaming.orders import stream_admit_orders, stream_live_reports


def snapshot_tables(db: Database) -> dict[str, Counter]:
    return {
        table.name: collect_row_counts(db[table])
        for table in (ORDERS, LINES, BILLS, FRAUDS, OUTCOMES)
    }


@pytest.mark.parametrize(
    "job",
    [
        admit_orders,
        make_bills,
        close_billed_orders,
        bill_and_rate_staff,
        guard_updates,
        audit_blocked,
        apply_change_log,
        cascade_delete,
        cascade_rekey,
        rekey_orders_in_sequence,
        replay_all_commands,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, tmp_path / "first")
    first_run_db = Database.from_folders(spark, awkward_dir, tmp_path / "first")
    job(spark, first_run_db, tmp_path / "second")
    assert snapshot_tables(first_run_db.after(tmp_path / "second")) == snapshot_tables(
        first_run_db
    )


@pytest.mark.parametrize(
    "job", [apply_change_log, patch_from_change_log, stream_live_reports]
)
def test_incremental_run_applies_only_new_commands(
    spark, awkward, awkward_dir, tmp_path, job
):
    db = Database.from_folders(spark, awkward_dir)
    apply_change_log(
        spark,
        db.replace(order_changes=db.changes.filter("seq < 3000")),
        tmp_path / "first",
    )
    job(spark, db.after(tmp_path / "first"), tmp_path / "second")
    after = db.after(tmp_path / "first").after(tmp_path / "second")
    assert_tables_match(
        after,
        Till(awkward, ["update", "bill"]),
        "guest_orders",
        "bills",
        "frauds",
        "outcomes",
    )


def test_batch_and_streaming_admission_allocate_ids_once_even_for_rejected_orders(
    spark, tmp_path
):
    inserts = [
        command(seq, "insert", waiter=waiter)
        for seq, waiter in enumerate([1, 2, 3, 2, 1])
    ]
    db = bistro(spark)
    for job, num_inserts in (
        (admit_orders, 2),
        (stream_admit_orders, 4),
        (admit_orders, 5),
    ):
        db = db.replace(
            order_changes=bistro(spark, order_changes=inserts[:num_inserts]).changes
        )
        job(spark, db, tmp_path / str(num_inserts))
        db = db.after(tmp_path / str(num_inserts))
    assert sorted(collect_rows(db.orders, "order_id", "waiter")) == [
        (7, 1),
        (8, 1),
        (10, 3),
        (12, 1),
    ]


def test_closing_then_billing_matches_single_run(spark, awkward, awkward_dir, tmp_path):
    close_billed_orders(spark, awkward_dir, tmp_path / "closed")
    closed_db = Database.from_folders(spark, awkward_dir, tmp_path / "closed")
    bill_and_rate_staff(spark, closed_db, tmp_path / "billed")
    assert_tables_match(
        closed_db.after(tmp_path / "billed"),
        Till(awkward, ["bill"]),
        "guest_orders",
        "bills",
        "frauds",
    )


@pytest.mark.parametrize("job", [close_billed_orders, bill_and_rate_staff])
def test_update_sequenced_before_bill_is_marked_late_and_not_reported_as_fraud(
    spark, tmp_path, job
):
    commands = [
        command(1, "update", discount=3),
        command(2, "bill"),
        command(3, "update", actor="eve", discount=1),
    ]
    job(spark, db := bistro(spark, order_changes=commands), tmp_path)
    assert collect_rows(
        staff_fraud(spark, db.after(tmp_path)), "action_time", "actor"
    ) == [(NOON, "eve")]
    assert dict(
        collect_rows(apply_change_log(spark, db.after(tmp_path)), "seq", "outcome")
    ) == {1: "late", 3: "blocked"}


def test_billing_sample_data_adds_no_false_positives_to_fraud_report(
    spark, data_root, tmp_path
):
    bill_and_rate_staff(spark, data_root / "sf0.01", tmp_path)
    report_df = staff_fraud(
        spark, Database.from_folders(spark, data_root / "sf0.01", tmp_path)
    )
    expected_rows = expected_table("staff_fraud", data_root / "sf0.01").to_pylist()
    assert collect_row_counts(report_df, "action_time", "actor") <= Counter(
        (row["action_time"], row["actor"]) for row in expected_rows
    )
