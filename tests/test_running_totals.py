"""Test streaming corrections to running totals and finalization of daily totals."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, expected_table
from tests.interruptions import stopped_at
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
from tillwork.operators.ordering import lowest, with_rolling_aggregates
from tillwork.plans.reports.staff import staff_rating
from tillwork.sources.folders import Folder
from tillwork.streaming.corrections import (
    correct_waiter_totals,
    compute_corrected_rating,
)
from tillwork.streaming.feeds import HISTORY_CHUNKS_SETTING
from tillwork.streaming.final_days import (
    CORRECTIONS,
    FINAL_DAYS,
    UNDATED_BILLS,
    open_days,
    stream_final_days,
)
from tillwork.streaming.orders import LATE_COMMANDS


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "out")


def test_corrected_totals_match_full_recompute_after_interruption_and_on_completion(
    spark, awkward_dir, out
):
    def assert_matches_full_recompute() -> None:
        updated_db = Database.from_folders(spark, awkward_dir, out.path)
        assert collect_row_counts(
            compute_corrected_rating(updated_db, out)
        ) == collect_row_counts(staff_rating(spark, updated_db))

    with stopped_at(
        lambda path: path.endswith("waiter_totals.parquet/batch=1"), published=True
    ):
        correct_waiter_totals(spark, awkward_dir, out.path)
    assert_matches_full_recompute()
    totals = correct_waiter_totals(spark, awkward_dir, out.path)
    assert_same_table(totals, expected_table("correct_waiter_totals", awkward_dir))
    assert_matches_full_recompute()


def test_single_correction_writes_one_order_and_two_totals_without_reading_bills(
    spark, out, tmp_path
):
    tables = {
        "guest_orders": [
            (7, 1, NOON, 1, "billed"),
            (8, 1, NOON, 1, "billed"),
            (9, 2, NOON, 1, "billed"),
        ],
        "bills": [
            (1, 7, Decimal(180), NOON),
            (2, 8, None, NOON),
            (3, 9, Decimal(5), NOON),
        ],
    }
    source = save_tables(tmp_path / "in", SAMPLE_TABLES | tables)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    correct_waiter_totals(spark, source, out.path, inbox)
    source_without_bills = save_tables(
        tmp_path / "staff", {"employees": SAMPLE_TABLES["employees"]}
    )
    for seq, waiter in ((5, 3), (4, 2)):
        pq.write_table(
            to_arrow("order_changes", [command(seq, "update", waiter=waiter)]),
            inbox / f"{seq}.parquet",
        )
        totals = correct_waiter_totals(spark, source_without_bills, out.path, inbox)

    assert sorted(collect_rows(totals)) == [
        (1, 0, 1, 1, None),
        (2, 0, 0, 1, 5),
        (3, 1, 0, 1, 180),
    ]
    assert collect_rows(LATE_COMMANDS.read(out), "seq") == [(4,)]
    first_batch_paths = (
        tmp_path / f"out/{name}.parquet/batch=0"
        for name in ("order_state", "waiter_totals")
    )
    assert [spark.read.parquet(str(path)).count() for path in first_batch_paths] == [
        1,
        2,
    ]


def test_finalized_days_are_independent_of_batch_boundaries_and_interruptions(
    spark, data_root, out
):
    session = spark.newSession()
    sample_dir = data_root / "sf0.001"
    session.conf.set(HISTORY_CHUNKS_SETTING, "4")
    with stopped_at(lambda path: path.endswith("corrections.parquet/batch=1")):
        stream_final_days(session, sample_dir, out.path)
    assert_same_table(
        stream_final_days(session, sample_dir, out.path),
        expected_table("stream_final_days", sample_dir),
    )

    daily_totals = FINAL_DAYS.read(out).drop("closed_by").union(open_days(out))
    assert max(collect_row_counts(daily_totals, "bill_day").values()) == 1
    amounts = (
        table.read(out).selectExpr("1", "paid_amount")
        for table in (CORRECTIONS, UNDATED_BILLS)
    )
    combined_totals = (
        daily_totals.select("bill_count", "revenue")
        .union(next(amounts))
        .union(next(amounts))
    )
    bills = Database.from_folders(spark, sample_dir).bills
    assert (
        combined_totals.groupBy().sum().first()
        == bills.agg(F.count("*"), F.sum("paid_amount")).first()
    )


def test_outlier_timestamp_does_not_finalize_days_and_final_totals_are_immutable(
    spark, out, tmp_path
):
    source = save_tables(tmp_path / "in", {})
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    friday = NOON
    sunday = NOON + timedelta(2)
    far_past = NOON - timedelta(400)
    far_future = datetime(2042, 1, 1)

    def ingest_bills(*bills: tuple[int, datetime | None]) -> list[tuple]:
        rows = [
            (bill_id, None, Decimal(bill_id), paid_at) for bill_id, paid_at in bills
        ]
        pq.write_table(to_arrow("bills", rows), inbox / f"{bills[0][0]}.parquet")
        stream_final_days(spark, source, out.path, inbox, witnesses=3)
        return collect_rows(FINAL_DAYS.read(out))

    assert (
        ingest_bills(
            (2, friday),
            (3, far_future),
            (4, friday),
            (5, sunday),
            (6, None),
            (7, sunday),
        )
        == []
    )
    assert ingest_bills((8, sunday), (9, friday)) == [(friday.date(), 2, 6, 8)]
    assert ingest_bills((1, friday), (10, far_past)) == [(friday.date(), 2, 6, 8)]
    assert sorted(collect_rows(CORRECTIONS.read(out), "bill_id", "closed_by")) == [
        (1, 8),
        (9, 8),
        (10, 4),
    ]
    assert sorted(collect_rows(open_days(out))) == [
        (sunday.date(), 3, 20),
        (far_future.date(), 1, 3),
    ]


@pytest.mark.parametrize(("size", "block_rows"), [(1, 4), (3, 5), (7, 2)])
def test_rolling_aggregates_span_block_boundaries(scattered, size, block_rows):
    df = scattered.range(4, 60).selectExpr("id AS place", "id * 37 % 23 AS value")
    actual = with_rolling_aggregates(
        df, "place", size, block_rows, least=lowest("value")
    )
    expected = [
        (end, min(index * 37 % 23 for index in range(end + 1 - size, end + 1)))
        for end in range(3 + size, 60)
    ]
    assert sorted(collect_rows(actual, "place", "least")) == expected
