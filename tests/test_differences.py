"""Tests for reading row-level changes from a run's output and incrementally refreshing the staff rating."""

from collections import Counter
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    bistro,
    command,
    collect_rows,
    save_in_files,
    to_arrow,
)
from tillwork import Database
from tillwork.operators.mutations import delete_keys
from tillwork.plans.integrity.differences import order_differences
from tillwork.plans.reports.staff import staff_rating
from tillwork.plans.revenue import rating
from tillwork.plans.revenue.rating import refresh_staff_rating, waiter_totals
from tillwork.sources.changes import Change, write_changes
from tillwork.sources.differences import compute_row_deltas
from tillwork.sources.folders import Folder
from tillwork.sources.schema import LINES, TABLES

BILLING_TABLES = SAMPLE_TABLES | {
    "guest_orders": [
        (1, 1, NOON, 1, "billed"),
        (2, 2, NOON, 1, "billed"),
        (3, 3, None, 1, None),
        (4, 3, NOON, 1, ""),
    ],
    "orders_details": [(1, 1, None), (1, 1, None), (3, 1, 1), (None, 1, 1)],
    "bills": [
        (1, 1, Decimal("10.000001"), NOON),
        (2, 2, Decimal(20), NOON),
        (3, 9, Decimal(90), None),
    ],
}


@pytest.fixture
def db(spark, tmp_path) -> Database:
    return Database.from_folders(
        spark, save_in_files(tmp_path / "in", BILLING_TABLES, file_rows=2)
    )


def changed(
    db: Database,
    output_dir,
    as_patch: bool = True,
    **tables: tuple[list[int], list[tuple]],
) -> Database:
    """Apply per-table deletes (by order ID) and inserts as one run, and return the updated database."""
    changes = {}
    for name, (deleted_ids, new_rows) in tables.items():
        keys_df = db.spark.sql(
            f"SELECT explode(CAST(array({', '.join(map(str, deleted_ids))}) AS ARRAY<BIGINT>)) AS order_id"
        )
        inserts_df = (
            db.spark.createDataFrame(to_arrow(name, new_rows), TABLES[name].ddl)
            if new_rows
            else None
        )
        changes[TABLES[name]] = Change(
            inserts_df, keys_df, partial(delete_keys, keys=keys_df, key="order_id")
        )
    write_changes(db, Folder(db.spark, output_dir), changes, as_patch)
    return db.after(output_dir)


def forbid_full_recompute():
    return patch.object(
        rating,
        "_all_entries",
        side_effect=AssertionError("all bills were summed again"),
    )


@pytest.mark.parametrize("as_patch", [True, False])
def test_reports_inserts_updates_and_deletes_per_run(spark, db, tmp_path, as_patch):
    upserts = [
        (1, 3, NOON, None, "billed"),
        (2, 2, NOON, 1, "billed"),
        (5, 1, None, None, None),
    ]
    first_db = changed(
        db, tmp_path / "first", as_patch, guest_orders=([1, 2, 3], upserts)
    )
    second_db = changed(
        first_db,
        tmp_path / "second",
        guest_orders=([5], [(5, 1, None, None, "billed")]),
    )
    assert collect_row_counts(order_differences(spark, second_db)) == Counter(
        [
            (
                1,
                1,
                "updated",
                "waiter,discount",
                True,
                1,
                NOON,
                1,
                "billed",
                3,
                NOON,
                None,
                "billed",
            ),
            (1, 3, "deleted", None, False, 3, None, 1, None, None, None, None, None),
            (
                1,
                5,
                "inserted",
                None,
                False,
                None,
                None,
                None,
                None,
                1,
                None,
                None,
                None,
            ),
            (
                2,
                5,
                "updated",
                "status",
                False,
                1,
                None,
                None,
                None,
                1,
                None,
                None,
                "billed",
            ),
        ]
    )
    assert order_differences(spark, db).isEmpty()


def test_row_deltas_count_duplicates_and_skip_unchanged_files(db, tmp_path):
    updated_db = changed(db, tmp_path / "run", orders_details=([1], [(8, 2, 1)] * 3))
    # Corrupt the file so that any attempt to read it fails.
    unchanged_file = tmp_path / "in/orders_details.parquet/2.parquet"
    unchanged_file.write_bytes(bytes(unchanged_file.stat().st_size))
    assert sorted(collect_rows(compute_row_deltas(updated_db.layers[-1], LINES))) == [
        (1, 1, None, -2),
        (8, 2, 1, 3),
    ]


def test_totals_update_incrementally_when_bills_and_orders_both_change(
    spark, db, tmp_path
):
    store = Folder(spark, tmp_path / "totals")
    assert sorted(collect_rows(waiter_totals(db, store))) == [
        (1, 1, 1, Decimal("10.000001")),
        (2, 1, 1, 20),
    ]

    # In one run, order 1 changes waiter and gets a second bill, and new order 9 matches an orphaned bill.
    orders = [
        (1, 3, NOON, 1, "billed"),
        (9, 3, NOON, 1, "open"),
        (6, 2, NOON, 1, "billed"),
    ]
    bills = [(4, 1, Decimal(5), NOON), (5, 6, None, NOON), (6, None, Decimal(7), NOON)]
    first_db = changed(
        db, tmp_path / "first", guest_orders=([1], orders), bills=([], bills)
    )
    second_db = changed(first_db, tmp_path / "second", guest_orders=([2], []))
    pq.write_table(
        to_arrow("order_changes", [command(1, "bill")]),
        tmp_path / "in/order_changes.parquet",
    )
    with forbid_full_recompute():
        for _ in range(2):
            assert sorted(collect_rows(waiter_totals(second_db, store))) == [
                (2, 1, 0, None),
                (3, 3, 3, Decimal("105.000001")),
            ]
    assert len(store.names()) == 2


def test_totals_are_recomputed_after_full_rewrite_or_input_change(spark, db, tmp_path):
    store = Folder(spark, tmp_path / "totals")
    waiter_totals(db, store)
    assert collect_rows(
        waiter_totals(changed(db, tmp_path / "copy", False, bills=([1], [])), store)
    ) == [(2, 1, 1, 20)]
    pq.write_table(
        to_arrow("bills", [(4, 2, Decimal(-20), NOON)]),
        tmp_path / "in/bills.parquet/late.parquet",
    )
    assert (2, 2, 2, 0) in collect_rows(
        waiter_totals(Database.from_folders(spark, tmp_path / "in"), store)
    )


def test_unversioned_tables_do_not_reuse_cached_totals(spark, tmp_path):
    for amount in (10, 20):
        db = bistro(spark, bills=[(1, 7, Decimal(amount), NOON)])
        db = db.replace(
            archived_revenue=spark.sql(
                "SELECT 1 AS waiter, 1 AS bill_count, 5 AS revenue"
            )
        )
        refreshed_rows = collect_rows(refresh_staff_rating(spark, db, tmp_path))
        assert [revenue for revenue, _, _ in refreshed_rows] == [amount + 5]
    assert refreshed_rows == collect_rows(staff_rating(spark, db))
