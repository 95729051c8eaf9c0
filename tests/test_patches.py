"""Check that the amount of data a patch writes scales with the size of the change."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.interruptions import stopped_at
from tests.one_by_one import Till, assert_tables_match
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    bistro,
    command,
    collect_rows,
    save_in_files,
    save_tables,
)
from tillwork import Database
from tillwork.plans.integrity.repair import quarantine_violations
from tillwork.plans.loading.compaction import compact_tables
from tillwork.plans.orders.change_log import patch_from_change_log
from tillwork.sources.changes import Change, write_changes
from tillwork.sources.folders import Folder
from tillwork.sources.schema import LINES

OUTPUT_TABLES = ("guest_orders", "bills", "frauds", "outcomes")
MANY_ORDERS = SAMPLE_TABLES | {
    "guest_orders": [(order_id, 1, NOON, 2, "open") for order_id in range(1000)]
}


def get_file_row_counts(table_dir: Path) -> list[int]:
    return [
        row_count
        for path in sorted(table_dir.glob("*.parquet"))
        if (row_count := pq.read_metadata(path).num_rows)
    ]


def test_single_order_update_rewrites_one_file_and_patches_are_cumulative(
    spark, tmp_path
):
    source = save_tables(tmp_path / "in", MANY_ORDERS)
    compact_tables(spark, source, tmp_path / "sorted tables", file_rows=100)
    assert (
        get_file_row_counts(tmp_path / "sorted tables/guest_orders.parquet")
        == [100] * 10
    )

    db = Database.from_folders(spark, source, tmp_path / "sorted tables")
    log = [
        command(1, "update", discount=3),
        command(2, "bill"),
        command(3, "update", waiter=3),
    ]
    for num_commands, expected_row_counts in ((1, [100]), (2, [100]), (3, [])):
        db = db.replace(
            order_changes=bistro(spark, order_changes=log[:num_commands]).changes
        )
        patch_from_change_log(spark, db, output_dir := tmp_path / f"run {num_commands}")
        assert (
            get_file_row_counts(output_dir / "patch/guest_orders.parquet")
            == expected_row_counts
        )
        db = db.after(output_dir)
    assert_tables_match(db, Till(MANY_ORDERS | {"order_changes": log}), *OUTPUT_TABLES)

    with pytest.raises(
        FileNotFoundError, match="which the folders before it do not have"
    ):
        collect_rows(Database.from_folders(spark, source, tmp_path / "run 1").orders)


def test_patch_is_atomic_across_tables(spark, awkward, awkward_dir, tmp_path):
    with stopped_at(lambda path: path.endswith("/patch")):
        patch_from_change_log(spark, awkward_dir, tmp_path)
    assert_tables_match(
        Database.from_folders(spark, awkward_dir, tmp_path),
        Till(awkward, ["nothing"]),
        *OUTPUT_TABLES,
    )
    patch_from_change_log(spark, awkward_dir, tmp_path)
    assert_tables_match(
        Database.from_folders(spark, awkward_dir, tmp_path),
        Till(awkward, ["update", "bill"]),
        *OUTPUT_TABLES,
    )


def test_in_memory_rows_are_patched_as_one_unit(spark, tmp_path):
    orders = [(7, 1, NOON, 2, "open"), (8, 1, NOON, 2, "open")]
    db = bistro(
        spark, guest_orders=orders, order_changes=[command(1, "update", discount=3)]
    )
    patch_from_change_log(spark, db, tmp_path)
    assert sorted(collect_rows(db.after(tmp_path).orders, "order_id", "discount")) == [
        (7, 3),
        (8, 2),
    ]


def test_quarantining_line_with_null_order_id_rewrites_only_its_file(spark, tmp_path):
    lines = [(7, 1, 1), (None, 1, 2), (None, 99, 3), (None, 2, 4), (7, 2, 5), (7, 2, 6)]
    source = save_in_files(
        tmp_path / "in", SAMPLE_TABLES | {"orders_details": lines}, file_rows=2
    )
    violation_counts = quarantine_violations(
        spark, source, output_dir := tmp_path / "out", patch=True
    )
    assert collect_rows(violation_counts) == [
        ("orders_details", "meal_id", "orphan", 1)
    ]
    assert get_file_row_counts(output_dir / "patch/orders_details.parquet") == [1]
    assert get_file_row_counts(output_dir / "patch/guest_orders.parquet") == []
    assert sorted(
        row.qty
        for row in Database.from_folders(spark, source, output_dir).lines.collect()
    ) == [1, 2, 4, 5, 6]


def test_patch_distributes_lines_of_skewed_order_across_tasks(scattered, tmp_path):
    lines = scattered.range(8000).selectExpr(
        "7 AS order_id", "id % 400 AS meal_id", "1 AS qty"
    )
    db = Database.from_frames(scattered, orders_details=lines)
    change = Change(
        keys=db.lines.select("order_id"), edit=lambda df: df.replace(7, 8, "order_id")
    )
    write_changes(db, Folder(scattered, tmp_path), {LINES: change}, patch=True)
    row_counts = get_file_row_counts(tmp_path / "patch/orders_details.parquet")
    assert sum(row_counts) == 8000 and max(row_counts) < 2000
