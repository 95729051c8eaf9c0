"""Tests that archiving settled orders preserves revenue totals and neither loses nor duplicates rows."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, expected_table
from tests.interruptions import stopped_at
from tests.shapes import get_query_plan
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    bistro,
    command,
    collect_rows,
    save_in_files,
)
from tillwork import Database
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.billing import make_bills, revenue_by_waiter
from tillwork.plans.orders.year_end import (
    archive_settled_orders,
    read_archive,
    get_settled_orders,
)
from tillwork.plans.reports.staff import staff_rating
from tillwork.sources.schema import BILLS, LINES, ORDERS

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_incremental_archive_with_interruption_keeps_each_row_exactly_once(
    spark, awkward_dir, tmp_path
):
    source_db = Database.from_folders(spark, awkward_dir)
    run_dirs = [tmp_path / "winter", tmp_path / "spring"]
    with stopped_at(lambda path: path.endswith("archived_bills.parquet")):
        archive_settled_orders(spark, source_db, run_dirs[0])
    archive_settled_orders(spark, source_db, run_dirs[0])
    with pytest.raises(FileExistsError, match="same input and options"):
        archive_settled_orders(spark, source_db, run_dirs[0], DST_GAP_TIME)
    archive_settled_orders(
        spark, source_db.after(run_dirs[0]), run_dirs[1], DST_GAP_TIME
    )

    live_db = Database.from_folders(spark, awkward_dir, *run_dirs)
    for table in (ORDERS, LINES, BILLS):
        assert collect_row_counts(live_db[table]) + collect_row_counts(
            read_archive(spark, table, run_dirs), *table.columns
        ) == collect_row_counts(source_db[table])
    winter, spring = (
        collect_row_counts(
            read_archive(spark, ORDERS, [run_dir]), "order_id", "archive_month"
        )
        for run_dir in run_dirs
    )
    assert (
        winter
        and spring
        and winter + spring
        == collect_row_counts(
            get_settled_orders(source_db, DST_GAP_TIME), "order_id", "archive_month"
        )
    )
    assert_same_table(
        staff_rating(spark, live_db), expected_table("staff_rating", awkward_dir)
    )
    march_bills_df = read_archive(spark, BILLS, run_dirs, date(2024, 3, 9))
    assert re.search(
        r"PartitionFilters: .*archive_month#\d+ = 2024-03-01",
        get_query_plan(march_bills_df),
    )


def test_archived_ids_are_not_reused(spark, tmp_path):
    db = bistro(
        spark,
        guest_orders=[(7, 1, NOON, 2, "open"), (9, 1, NOON, 1, "billed")],
        bills=[(4, 9, Decimal(5), NOON)],
        order_changes=[command(1, "bill"), command(2, "insert", waiter=1)],
    )
    archive_settled_orders(spark, db, tmp_path, DST_GAP_TIME)
    assert db.after(tmp_path).bills.isEmpty()
    assert collect_rows(make_bills(spark, db.after(tmp_path)), "bill_id") == [(5,)]
    assert collect_rows(admit_orders(spark, db.after(tmp_path)), "order_id") == [(10,)]


def test_patch_rewrites_only_file_spanning_cutoff_and_preserves_revenue(
    spark, tmp_path
):
    tables = {
        "guest_orders": [(day, 1, NOON, 1, "billed") for day in range(1, 31)],
        "bills": [
            (day, day, Decimal(10), datetime(2024, 1, day)) for day in range(1, 31)
        ],
    }
    db = Database.from_folders(
        spark, save_in_files(tmp_path / "in", SAMPLE_TABLES | tables, file_rows=10)
    )
    with stopped_at(lambda path: path.endswith("/patch")):
        archive_settled_orders(
            spark, db, tmp_path / "15", datetime(2024, 1, 15), patch=True
        )
    assert collect_rows(revenue_by_waiter(db.after(tmp_path / "15"))) == [(1, 300)]

    for day, rewritten_count in ((15, 6), (28, 3)):
        archive_settled_orders(
            spark,
            db,
            out_dir := tmp_path / str(day),
            datetime(2024, 1, day),
            patch=True,
        )
        db = db.after(out_dir)
        assert (
            pq.read_table(out_dir / "patch/bills.parquet").num_rows == rewritten_count
        )
        assert collect_rows(db.archived_revenue) == [(1, day - 1, 10 * (day - 1))]
        assert collect_rows(revenue_by_waiter(db)) == [(1, 300)]
