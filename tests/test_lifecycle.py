"""Tests for the order lifecycle with ID reuse in batch, incremental and streaming runs."""

from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_id_reuse_tables
from tests.interruptions import stopped_at
from tests.one_by_one import Till, assert_tables_match
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    command,
    load_tables,
    collect_rows,
    save_tables,
    to_arrow,
)
from tillwork import Database
from tillwork.operators.ordering import OrderedScan
from tillwork.plans.orders.full_replay import trace_order_commands
from tillwork.plans.reports.orders import close_orders, open_orders
from tillwork.plans.reports.staff import staff_fraud, staff_rating
from tillwork.sources.folders import Folder
from tillwork.streaming.lifecycle import (
    COMMAND_TRACE,
    REFUSED_COMMANDS,
    stream_order_lifecycle,
)

OUTPUT_TABLES = ("guest_orders", "orders_details", "bills", "frauds", "outcomes")


def write_command_feed(folder: Path, commands: list[tuple]) -> Path:
    folder.mkdir()
    pq.write_table(
        to_arrow("order_commands", commands), folder / "order_commands.parquet"
    )
    return folder


def test_freed_id_is_reusable_and_explicit_id_does_not_advance_sequence(
    spark, tmp_path
):
    expected = [
        (
            command(1, "insert", 7, waiter=1, discount=99),
            (7, "taken", None, None, None),
        ),
        (command(2, "rekey", 7, to=500), (7, "moved", 7, None, None)),
        (command(3, "insert", 7, waiter=3), (7, "admitted", None, 3, None)),
        (command(4, "insert", None, waiter=2), (8, "wrong_role", None, None, None)),
        (command(5, "insert", None, waiter=1), (9, "admitted", None, 5, None)),
        (command(6, "bill", 7), (7, "issued", None, 3, None)),
        (command(7, "bill", 500), (500, "issued", 7, None, 180)),
        (command(8, "rekey", 9, to=9), (9, "unchanged", None, 5, None)),
        (command(9, "rekey", 500, to=1), (500, "blocked", 7, None, None)),
        (command(10, "reprint", 9), (9, "ignored", None, None, None)),
    ]
    source = save_tables(
        tmp_path / "in",
        SAMPLE_TABLES | {"order_commands": [row for row, _ in expected] * 2},
    )
    trace_df = trace_order_commands(spark, source).orderBy("seq").drop("seq", "op")
    assert collect_rows(trace_df) == [result for _, result in expected]


def test_sorts_only_commands_for_reassigned_ids(spark, tmp_path):
    updates = [command(seq, "update", 7, discount=3) for seq in range(1, 9)]
    commands = [
        *updates,
        command(9, "insert", 1, waiter=1),
        command(10, "delete", 1),
        command(11, "bill", 1),
    ]
    source = save_tables(tmp_path / "in", SAMPLE_TABLES | {"order_commands": commands})
    with patch.object(
        OrderedScan, "slice", autospec=True, side_effect=OrderedScan.slice
    ) as slice_spy:
        trace = collect_rows(
            trace_order_commands(spark, source).orderBy("seq"),
            "outcome",
            "stored_id",
            "opened_seq",
        )
    assert trace == [("applied", 7, None)] * 8 + [
        ("admitted", None, 9),
        ("deleted", None, 9),
        ("no_order", None, None),
    ]
    assert set(collect_rows(slice_spy.call_args.args[1], "named_id")) == {(1,)}


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_trace_matches_sequential_replay(
    spark, awkward_dir, data_root, tmp_path, tables
):
    folder = awkward_dir if tables == "awkward" else data_root / "sf0.01"
    simulator = Till(load_tables(folder), feed="order_commands")
    assert collect_row_counts(trace_order_commands(spark, folder, tmp_path)) == Counter(
        simulator.trace
    )
    assert_tables_match(
        Database.from_folders(spark, folder, tmp_path), simulator, *OUTPUT_TABLES
    )


def test_incremental_runs_match_full_replay_after_interruption(spark, tmp_path):
    tables = generate_id_reuse_tables(seed=2)
    simulator = Till(tables, feed="order_commands")
    commands = tables["order_commands"]
    source = save_tables(tmp_path / "in", tables | {"order_commands": commands[:250]})
    with stopped_at(lambda path: path.endswith("bills.parquet")):
        trace_order_commands(spark, source, tmp_path / "first")
    first_trace_df = trace_order_commands(spark, source, tmp_path / "first")

    updated_db = Database.from_folders(
        spark,
        source,
        tmp_path / "first",
        write_command_feed(tmp_path / "grown", commands + commands[:50]),
    )
    second_trace_df = trace_order_commands(
        spark, updated_db, tmp_path / "second", patch=True
    )
    assert collect_row_counts(first_trace_df.union(second_trace_df)) == Counter(
        simulator.trace
    )
    assert_tables_match(
        updated_db.after(tmp_path / "second"), simulator, *OUTPUT_TABLES
    )


@pytest.mark.parametrize("tables", ["chairs", "sample"])
def test_stream_matches_sequential_replay_after_interruption(
    spark, data_root, tmp_path, tables
):
    folder = (
        save_tables(tmp_path / "in", generate_id_reuse_tables(seed=3))
        if tables == "chairs"
        else data_root / "sf0.01"
    )
    out = Folder(spark, tmp_path / "out")
    simulator = Till(load_tables(folder), feed="order_commands")
    with stopped_at(lambda path: path.endswith("refused_commands.parquet/batch=1")):
        stream_order_lifecycle(spark, folder, out.path)
    assert collect_row_counts(
        stream_order_lifecycle(spark, folder, out.path)
    ) == Counter(
        (
            order_id,
            order.opened_seq,
            *order.values.values(),
            len(order.lines),
            order.audits,
            *order.new_bill,
        )
        for order_id, order in simulator.orders.items()
    )
    assert_tables_match(
        Database.from_folders(spark, folder, out.path), simulator, *OUTPUT_TABLES
    )
    assert collect_row_counts(
        COMMAND_TRACE.read(out),
        "seq",
        "op",
        "order_id",
        "outcome",
        "stored_id",
        "opened_seq",
    ) == Counter(row[:-1] for row in simulator.trace)
    success_outcomes = (
        "admitted",
        "applied",
        "issued",
        "issued_audited",
        "moved",
        "deleted",
    )
    rejected = {
        seq: outcome
        for seq, _, _, outcome in simulator.outcomes
        if outcome not in success_outcomes
    }
    assert dict(collect_rows(REFUSED_COMMANDS.read(out), "seq", "outcome")) == rejected


def test_streamed_order_is_billed_across_restarts_and_appears_in_reports(
    spark, tmp_path
):
    overrides = {
        "orders_details": [(7, 1, 2), (8, 2, 4)],
        "order_changes": [command(99, "update", 80, discount=1)],
    }
    source = save_tables(tmp_path / "in", SAMPLE_TABLES | overrides)
    out = tmp_path / "out"
    feed_dir = tmp_path / "inbox"
    feed_dir.mkdir()

    def ingest_commands(*commands: tuple) -> Database:
        write_command_feed(feed_dir / str(commands[0][0]), list(commands))
        stream_order_lifecycle(spark, source, out, feed_dir)
        return Database.from_folders(spark, source, out)

    insert_command = command(10, "insert", None, waiter=3)
    assert collect_row_counts(
        open_orders(spark, ingest_commands(insert_command)), "order_id", "net"
    ) == {(7, 180): 1, (8, 10): 1}
    ingest_commands(
        command(20, "update", 8, discount=3),
        command(21, "rekey", 8, to=80),
        insert_command,
    )
    after = ingest_commands(
        command(30, "bill", 80),
        command(31, "update", 80, discount=2),
        command(15, "delete", 8),
    )

    net = Decimal("8.5")
    assert collect_rows(
        close_orders(spark, after, NOON.date()), "order_id", "net", "day_revenue"
    ) == [(80, net, net)]
    assert collect_rows(staff_rating(spark, after)) == [(net, "Marsh Cy Jo", 1)]
    assert staff_fraud(spark, after).count() == 1
    assert dict(
        collect_rows(REFUSED_COMMANDS.read(Folder(spark, out)), "seq", "outcome")
    ) == {15: "late", 31: "blocked"}
