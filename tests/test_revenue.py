"""Test the output tables of the revenue jobs. Job results are checked against reference SQL."""

from itertools import count

from tests.compare import assert_same_table, expected_table
from tests.interruptions import stopped_at
from tests.tables import NOON, bistro, command, collect_rows, written
from tillwork import Database
from tillwork.plans.revenue.sales import order_receipts, priced_order_lines
from tillwork.plans.revenue.takings import refresh_waiter_revenue


def test_revenue_refresh_does_not_double_count_after_interruption_or_new_bills(
    spark, awkward_dir, tmp_path
):
    db = Database.from_folders(spark, awkward_dir)
    write_counter = count(1)
    with stopped_at(lambda path: next(write_counter) == 2, published=True):
        refresh_waiter_revenue(
            spark, db.replace(bills=db.bills.filter("bill_id < 100")), tmp_path
        )
    for _ in range(2):
        summary = refresh_waiter_revenue(spark, db, tmp_path)
        assert_same_table(
            summary, expected_table("refresh_waiter_revenue", awkward_dir)
        )


def test_priced_lines_are_partitioned_by_month_with_null_partition_for_undated_orders(
    spark, tmp_path
):
    orders = [(7, 1, NOON, 2, "open"), (8, 1, None, 1, "open")]
    priced_order_lines(
        spark,
        bistro(spark, guest_orders=orders, orders_details=[(7, 1, 2), (8, 2, 2)]),
        tmp_path,
    )
    january_lines = spark.read.parquet(
        f"{tmp_path}/priced_lines.parquet/order_month=2024-01-01"
    )
    assert collect_rows(january_lines, "order_id", "net") == [(7, 180)]
    assert collect_rows(
        written(spark, tmp_path, "priced_lines").filter("order_month IS NULL"),
        "order_id",
        "net",
    ) == [(8, 5)]


def test_receipt_has_one_nested_entry_per_dish_including_voided_dishes(spark, tmp_path):
    lines = [(7, 2, 1), (7, 1, 1), (7, 1, 1), (7, 2, -1), (7, 99, 1)]
    order_receipts(
        spark,
        bistro(spark, orders_details=lines, order_changes=[command(1, "bill")]),
        tmp_path,
    )
    assert collect_rows(
        written(spark, tmp_path, "receipts"), "dishes", "amount_due"
    ) == [([(1, "Soup", 2, 200), (2, "Tea", 0, 0)], 180)]
