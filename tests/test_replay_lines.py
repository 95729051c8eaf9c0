"""Check which existing order lines a full replay includes in its joins."""

from unittest.mock import patch

from tests.tables import NOON, collect_row_counts, bistro, command
from tillwork.plans.orders import full_replay


def test_lines_of_unaffected_orders_are_preserved_but_not_joined(spark, tmp_path):
    order_ids = range(1, 201)
    db = bistro(
        spark,
        guest_orders=[(order_id, 1, NOON, 2, "open") for order_id in order_ids],
        orders_details=[(order_id, 1, 2) for order_id in (*order_ids, None)],
        order_changes=[
            command(1, "rekey", 1, to=500),
            command(2, "bill", 500),
            command(3, "delete", 2),
        ],
    )
    with patch.object(
        full_replay, "move_keys", wraps=full_replay.move_keys
    ) as move_keys_spy:
        summary = full_replay.replay_all_commands(spark, db, tmp_path)
    assert collect_row_counts(
        summary.filter("bill_count > 0"), "order_id", "first_id", "paid_total"
    ) == {(500, 1, 180): 1}
    assert collect_row_counts(db.after(tmp_path).lines, "order_id") == {
        (order_id,): 1 for order_id in (*order_ids[2:], 500, None)
    }
    assert max(call.args[0].count() for call in move_keys_spy.call_args_list) == 2
