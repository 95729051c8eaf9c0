"""Compare order job outputs with a simulator that applies commands sequentially."""

from collections import Counter
from decimal import Decimal
from itertools import count, pairwise
from math import log2
from unittest.mock import patch

import pytest

from tests.awkward import generate_id_reuse_tables
from tests.interruptions import stopped_at
from tests.one_by_one import Till
from tests.tables import (
    NOON,
    collect_row_counts,
    bistro,
    command,
    load_tables,
    collect_rows,
    save_tables,
    written,
)
from tillwork import Database
from tillwork.operators import chains
from tillwork.operators.sequences import RANGE_SIZE_SETTING, resolve_steps
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.billing import (
    bill_and_rate_staff,
    close_billed_orders,
    make_bills,
)
from tillwork.plans.orders.cascades import cascade_delete, cascade_rekey
from tillwork.plans.orders.change_log import (
    apply_change_log,
    apply_changes_in_increments,
    bills_from_change_log,
)
from tillwork.plans.orders.edits import audit_blocked, guard_updates, keyed_update
from tillwork.plans.orders.full_replay import replay_all_commands
from tillwork.plans.orders.history import order_version_history, get_versions_as_of
from tillwork.plans.orders.succession import (
    build_step_requirements,
    rekey_orders_in_sequence,
    build_rekey_steps,
)
from tillwork.sources.schema import ORDERS, OUTCOMES

_REJECTION_REASONS = {
    "rejected_orders": ("wrong_role", "unknown_discount"),
    "rejected_requests": ("no_order", "duplicate"),
    "refused_updates": ("blocked", "invalid"),
}


def assert_output_matches(
    spark, output_dir, simulator: Till, *table_names: str
) -> None:
    expected = simulator.tables()
    for name in table_names:
        columns = OUTCOMES.columns if name == OUTCOMES.name else ()
        assert (
            collect_row_counts(written(spark, output_dir, name), *columns)
            == expected[name]
        ), name


@pytest.mark.parametrize(
    ("job", "ops", "tables", "rejects"),
    [
        (admit_orders, ["insert"], ["guest_orders", "outcomes"], "rejected_orders"),
        (make_bills, ["bill"], ["bills", "outcomes"], "rejected_requests"),
        (close_billed_orders, ["bill"], ["guest_orders", "frauds"], None),
        (
            bill_and_rate_staff,
            ["bill"],
            ["guest_orders", "bills", "frauds", "outcomes"],
            None,
        ),
        (guard_updates, ["update"], ["guest_orders"], "refused_updates"),
        (audit_blocked, ["update"], ["frauds"], None),
        (bills_from_change_log, ["update", "bill"], ["bills"], None),
        (
            cascade_delete,
            ["delete"],
            ["guest_orders", "orders_details", "outcomes"],
            None,
        ),
    ],
)
def test_output_tables_match_simulator(
    spark, awkward, awkward_dir, tmp_path, job, ops, tables, rejects
):
    job(spark, awkward_dir, tmp_path)
    simulator = Till(awkward, ops)
    assert_output_matches(spark, tmp_path, simulator, *tables)
    if rejects:
        expected = Counter(
            (seq, outcome)
            for seq, _, _, outcome in simulator.outcomes
            if outcome in _REJECTION_REASONS[rejects]
        )
        assert (
            collect_row_counts(written(spark, tmp_path, rejects), "seq", "outcome")
            == expected
        )


def test_change_log_writes_missing_outputs_after_interruption(
    spark, awkward, awkward_dir, tmp_path
):
    with stopped_at(lambda path: path.endswith("frauds.parquet")):
        apply_change_log(spark, awkward_dir, tmp_path)
    assert (tmp_path / "bills.parquet").exists() and not (
        tmp_path / "frauds.parquet"
    ).exists()
    apply_change_log(spark, awkward_dir, tmp_path)
    assert_output_matches(
        spark,
        tmp_path,
        Till(awkward, ["update", "bill"]),
        "guest_orders",
        "bills",
        "frauds",
        "outcomes",
    )


def test_incremental_apply_resumes_after_interruption_and_picks_up_new_commands(
    spark, awkward, awkward_dir, tmp_path
):
    db = Database.from_folders(spark, awkward_dir)
    write_counter = count(1)
    with stopped_at(lambda path: "order_state" in path and next(write_counter) == 2):
        apply_changes_in_increments(
            spark, db.replace(order_changes=db.changes.filter("seq < 3000")), tmp_path
        )
    assert len(list((tmp_path / "order_state").glob("through_*"))) == 1
    for num_runs in (2, 5):
        orders = apply_changes_in_increments(spark, db, tmp_path, runs=num_runs)
        assert (
            collect_row_counts(orders.drop("has_bill"))
            == Till(awkward, ["update", "bill"]).tables()["guest_orders"]
        )


@pytest.mark.parametrize("tables", ["awkward", "sample", "chairs"])
def test_full_replay(scattered, awkward_dir, data_root, tmp_path, tables):
    scattered.conf.set("spark.sql.shuffle.partitions", "3")
    scattered.conf.set(RANGE_SIZE_SETTING, "200")
    id_reuse_dir = save_tables(tmp_path / "chairs", generate_id_reuse_tables(seed=1))
    source = {
        "awkward": awkward_dir,
        "sample": data_root / "sf0.01",
        "chairs": id_reuse_dir,
    }[tables]
    summary = replay_all_commands(scattered, source, tmp_path / "out")
    simulator = Till(load_tables(source))
    assert_output_matches(
        scattered,
        tmp_path / "out",
        simulator,
        "guest_orders",
        "orders_details",
        "bills",
        "frauds",
        "outcomes",
    )
    assert collect_row_counts(summary) == Counter(
        (
            order_id,
            order.first_id,
            *order.values.values(),
            len(order.lines),
            len(order.amounts),
            order.paid,
            order.audits,
        )
        for order_id, order in simulator.orders.items()
    )


def test_sequential_rekeys_match_simulator(scattered, awkward, awkward_dir, tmp_path):
    rekeyed_orders = rekey_orders_in_sequence(scattered, awkward_dir, tmp_path)
    simulator = Till(awkward, ["rekey"], set_aside=True)
    assert collect_row_counts(rekeyed_orders) == Counter(
        (order.first_id, order_id, order.moves, len(order.lines))
        for order_id, order in simulator.orders.items()
        if order.moves
    )
    assert_output_matches(
        scattered,
        tmp_path,
        simulator,
        "guest_orders",
        "orders_details",
        "dangling_lines",
    )


@pytest.mark.parametrize("partitions", [4, 16])
def test_long_cyclic_rekey_chain_resolves_in_logarithmic_passes(scattered, partitions):
    scattered.conf.set("spark.sql.shuffle.partitions", partitions)
    scattered.conf.set(RANGE_SIZE_SETTING, 24_100 // partitions)
    id_pairs = pairwise([7, *range(1000, 13_000), 7])
    chain = [
        command(seq, "rekey", old_id, to=new_id)
        for seq, (old_id, new_id) in enumerate(id_pairs)
    ]
    db = bistro(scattered, order_changes=chain)
    with patch.object(
        chains, "materialize", wraps=chains.materialize
    ) as materialize_spy:
        assert collect_rows(rekey_orders_in_sequence(scattered, db)) == [
            (7, 7, len(chain), 1)
        ]
    assert (
        resolve_steps(build_step_requirements(db, build_rekey_steps(db))).passes
        + materialize_spy.call_count
        <= log2(len(chain)) + 2
    )


def test_rejection_propagates_through_dependent_rekeys_in_one_pass(scattered):
    orders = [
        (order_id, 1, NOON, 1, "billed" if order_id == 20 else "open")
        for order_id in range(1, 120)
    ]
    db = bistro(
        scattered,
        guest_orders=orders,
        order_changes=[command(i, "rekey", i, to=i - 1) for i in range(1, 120)],
    )
    succeeded, passes = resolve_steps(
        build_step_requirements(db, build_rekey_steps(db))
    )
    assert {row.step for row in succeeded.collect()} == set(
        range(1, 20)
    ) and passes == 1


def test_rekeyed_order_inherits_orphan_rows_and_inherited_bill_blocks_next_rekey(
    spark, tmp_path
):
    log = [
        command(1, "rekey", 7, to=50),
        command(2, "bill", 50),
        command(3, "rekey", 50, to=51),
    ]
    orphan_bill = (1, 50, Decimal(9), NOON)
    db = bistro(
        spark,
        orders_details=[(7, 1, 2), (50, 2, 1), (51, 2, 1)],
        bills=[orphan_bill],
        order_changes=log,
    )
    assert collect_rows(replay_all_commands(spark, db, tmp_path)) == [
        (50, 7, 1, NOON, 2, "open", 2, 1, 9, 0)
    ]
    assert sorted(collect_rows(written(spark, tmp_path, "orders_details"))) == [
        (50, 1, 2),
        (50, 2, 1),
        (51, 2, 1),
    ]
    assert collect_rows(written(spark, tmp_path, "bills")) == [orphan_bill]
    outcomes = written(spark, tmp_path, "outcomes")
    assert dict(collect_rows(outcomes, "seq", "outcome")) == {
        1: "moved",
        2: "duplicate",
        3: "refused",
    }


def test_cascade_rekey_updates_lines_and_audits_blocked_rekeys(spark, tmp_path):
    db = bistro(
        spark,
        guest_orders=[
            (7, 1, NOON, 2, "open"),
            (8, 1, None, 1, "billed"),
            (9, 1, NOON, 1, None),
        ],
        orders_details=[(7, 1, 2), (7, 1, 2), (8, 1, 1), (None, 2, 1)],
        order_changes=[
            command(1, "rekey", 7, to=70),
            command(2, "rekey", 8, to=80),
            command(3, "rekey", 9, to=7),
        ],
    )
    outcomes = cascade_rekey(spark, db, tmp_path).orderBy("seq")
    assert collect_rows(outcomes, "outcome", "lines_moved") == [
        ("moved", 2),
        ("blocked", 0),
        ("taken", 0),
    ]
    assert sorted(
        collect_rows(written(spark, tmp_path, "guest_orders"), "order_id")
    ) == [(8,), (9,), (70,)]
    assert collect_row_counts(
        written(spark, tmp_path, "orders_details"), "order_id"
    ) == {(70,): 2, (8,): 1, (None,): 1}
    assert collect_rows(written(spark, tmp_path, "frauds")) == [
        (1, "till", NOON, "Attempt to change a closed order (80,1,,1,billed)")
    ]


def test_keyed_update_is_idempotent(spark, awkward_dir, tmp_path):
    assert not keyed_update(spark, awkward_dir, tmp_path).filter("changed").isEmpty()
    assert (
        keyed_update(spark, Database.from_folders(spark, awkward_dir, tmp_path))
        .filter("changed")
        .isEmpty()
    )


def test_version_history_supports_point_in_time_queries(
    scattered, awkward, awkward_dir
):
    history = order_version_history(scattered, awkward_dir)
    for seq in (-1000, 600, 2700, 10_000):
        tables_as_of = {
            **awkward,
            "order_changes": [row for row in awkward["order_changes"] if row[0] <= seq],
        }
        expected = Till(tables_as_of, ["update", "bill"]).tables()["guest_orders"]
        assert (
            collect_row_counts(get_versions_as_of(history, seq), *ORDERS.columns)
            == expected
        )
