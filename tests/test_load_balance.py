"""Tests for partition skew in bulk loads."""

from tests.shapes import largest_task_share
from tests.tables import collect_row_counts, bistro, staged
from tillwork.plans.loading.loads import build_insert_changes
from tillwork.plans.loading.staged import parse_staged_rows
from tillwork.sources.schema import BILLS, ORDERS
from tillwork.sources.scratch import materialize


def test_closing_a_few_orders_does_not_skew_existing_orders(scattered):
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scattered.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    rows = [
        staged(row_no, "guest_orders", order_id=str(-row_no), waiter="1")
        for row_no in (1, 2)
    ]
    rows += [staged(3, "bills", order_id="7"), staged(4, "bills", order_id="-1")]
    columns = (
        "id AS order_id",
        "1 AS waiter",
        "NULL AS order_date",
        "1 AS discount",
        "'open' AS status",
    )
    existing_df = scattered.range(0, 4000, numPartitions=4).selectExpr(*columns)
    db = bistro(scattered, staged_rows=rows).replace(guest_orders=existing_df)
    accepted_df = materialize(
        parse_staged_rows(db, db.staged_rows, [ORDERS, BILLS])
    ).repartition(40)
    orders_df = build_insert_changes(db, accepted_df, [ORDERS, BILLS])[ORDERS].apply(
        db.orders
    )
    assert largest_task_share(orders_df) < 0.3
    assert orders_df.count() == 4002
    assert collect_row_counts(orders_df.filter("status = 'billed'"), "order_id") == {
        (7,): 1,
        (-1,): 1,
    }
