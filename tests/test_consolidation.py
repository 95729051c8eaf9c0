"""Tests for consolidating layered folders into one and verifying its integrity with control totals."""

import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    command,
    collect_rows,
    save_tables,
    to_arrow,
)
from tillwork import Database
from tillwork.plans.integrity.recounts import verify_control_totals
from tillwork.plans.loading.compaction import consolidate_database
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.change_log import patch_from_change_log
from tillwork.plans.orders.commands import get_pending_changes
from tillwork.sources.schema import BILLS, FRAUDS, ID_COUNTERS, LINES, ORDERS, OUTCOMES

# The cook's order is rejected but still consumes ID 9. The final update comes after billing, so it is audited.
COMMAND_LOG = [
    command(1, "insert", waiter=1),
    command(2, "insert", waiter=2),
    command(3, "bill"),
    command(4, "update"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("consolidation")
    db = Database.from_folders(
        spark, save_tables(root / "in", SAMPLE_TABLES | {"order_changes": COMMAND_LOG})
    )
    admit_orders(spark, db, root / "admitted", patch=True)
    patch_from_change_log(spark, db.after(root / "admitted"), root / "billed")
    consolidate_database(
        spark,
        db.after(root / "admitted").after(root / "billed"),
        root / "one",
        file_rows=1,
    )
    return root


def test_consolidated_database_matches_layered_database(spark, folder):
    layered_db = Database.from_folders(
        spark, folder / "in", folder / "admitted", folder / "billed"
    )
    consolidated_db = Database.from_folders(spark, folder / "one")
    for table in (ORDERS, LINES, BILLS, FRAUDS, OUTCOMES, ID_COUNTERS):
        assert (
            collect_row_counts(consolidated_db[table])
            == collect_row_counts(layered_db[table])
            != {}
        ), table.name


def test_does_not_replay_commands_or_reuse_ids_after_consolidation(
    spark, folder, tmp_path
):
    feed_dir = save_tables(
        tmp_path, {"order_changes": [*COMMAND_LOG, command(5, "insert", waiter=3)]}
    )
    db = Database.from_folders(spark, feed_dir, folder / "one")
    assert collect_rows(get_pending_changes(db), "seq") == [(5,)]
    assert collect_rows(admit_orders(spark, db), "order_id") == [(10,)]


def test_control_totals_detect_corruption_without_false_positives(
    spark, folder, tmp_path
):
    # Simulate corruption: a missing table, a duplicated file, a nulled name and a reduced bill amount.
    corrupt_dir = shutil.copytree(
        folder / "one",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*.crc", "frauds.parquet"),
    )

    def get_largest_file(table_name: str) -> Path:
        return max(
            (corrupt_dir / f"{table_name}.parquet").glob("*.parquet"),
            key=lambda path: pq.read_metadata(path).num_rows,
        )

    shutil.copy(
        get_largest_file("guest_orders"),
        corrupt_dir / "guest_orders.parquet/again.parquet",
    )
    pq.write_table(
        to_arrow("menu_level1", [(1, None)]), get_largest_file("menu_level1")
    )
    pq.write_table(
        to_arrow("bills", [(1, 7, Decimal(170), NOON)]), get_largest_file("bills")
    )

    findings = verify_control_totals(
        spark, Database.from_folders(spark, folder / "in", corrupt_dir)
    ).collect()
    assert {
        (row.table_name, row.column_name, row.finding)
        for row in findings
        if row.finding != "agrees"
    } == {
        *(("frauds", name, "missing") for name in FRAUDS.columns),
        *(("guest_orders", name, "rows_differ") for name in ORDERS.columns),
        ("menu_level1", "menu_l1_name", "nulls_differ"),
        ("bills", "paid_amount", "amount_differs"),
    }
    (amount_finding,) = (row for row in findings if row.column_name == "paid_amount")
    assert (
        amount_finding.folder,
        amount_finding.amount,
        amount_finding.found_amount,
    ) == (2, 180, 170)
