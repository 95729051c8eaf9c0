"""Tests for bucketed and partitioned catalog tables and the date-parameterized closing report."""

import re
from datetime import date

import pytest

from tests.compare import assert_same_table, expected_table, run_sql
from tests.interruptions import stopped_at
from tests.shapes import largest_task_share, get_query_plan
from tests.tables import NOON, collect_row_counts, bistro, written
from tillwork import Database
from tillwork.jobs import expand_subqueries
from tillwork.plans.orders.change_log import apply_change_log
from tillwork.plans.reports.bucketed import (
    billed_lines,
    bucketed_line_details,
    bucketed_order_ledger,
    order_ledger,
)
from tillwork.plans.reports.headings import RUSSIAN_HEADINGS
from tillwork.plans.reports.lasting import install_reports
from tillwork.plans.reports.on_demand import serve_closing_on_demand
from tillwork.plans.reports.orders import CLOSING_DAY


@pytest.fixture
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_bucketed_tables_join_without_shuffle_after_interrupted_write(
    unbroadcast, awkward_dir, tmp_path
):
    with stopped_at(lambda path: path.endswith("bills.parquet")):
        bucketed_line_details(
            unbroadcast, awkward_dir, tmp_path, "in_buckets", buckets=5
        )
    details_df = bucketed_line_details(
        unbroadcast, awkward_dir, tmp_path, "in_buckets", buckets=7
    )
    assert_same_table(details_df, expected_table("billed_line_details", awkward_dir))

    assert not re.search(
        r"\) Exchange", get_query_plan(billed_lines(unbroadcast, "in_buckets"))
    )
    unbroadcast.sql("USE in_buckets")
    joined_df = unbroadcast.sql(
        "FROM guest_orders JOIN orders_details USING (order_id) JOIN bills USING (order_id)"
    )
    assert (
        "Exchange" not in get_query_plan(joined_df)
        and get_query_plan(joined_df).count("Bucketed: true") == 3
    )
    assert not [
        table for table in unbroadcast.catalog.listTables() if "draft" in table.name
    ]


def test_skewed_order_is_distributed_across_tasks(unbroadcast, tmp_path):
    ids_df = unbroadcast.range(0, 40_000, numPartitions=8)
    db = bistro(unbroadcast).replace(
        guest_orders=ids_df.selectExpr(
            "id order_id",
            "1 waiter",
            "NULL order_date",
            "1 discount",
            "'billed' status",
        ),
        orders_details=ids_df.selectExpr(
            "if(id % 2 = 0, 0, id) AS order_id", "1 AS meal_id", "1 AS qty"
        ),
        bills=ids_df.selectExpr(
            "id AS bill_id", "id AS order_id", "1 AS paid_amount", "NULL AS date_paid"
        ),
    )
    bucketed_line_details(unbroadcast, db, tmp_path, "house_tab", buckets=8)
    lines_df = billed_lines(unbroadcast, "house_tab")
    assert lines_df.count() == 40_000 and largest_task_share(lines_df) < 0.2
    ledger_counts = collect_row_counts(
        order_ledger(unbroadcast, "house_tab"),
        "line_count",
        "net",
        "bill_count",
        "balance",
    )
    assert ledger_counts == {
        (20_000, 2_000_000, 1, 1_999_999): 1,
        (1, 100, 1, 99): 20_000,
        (0, None, 1, -1): 19_999,
    }


def test_ledger_aggregates_and_joins_buckets_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    # High enough to broadcast meals and discounts, but none of the three large tables.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    ids_df = session.range(0, 30_000, numPartitions=4)
    db = bistro(session).replace(
        guest_orders=ids_df.selectExpr(
            "id order_id",
            "1 waiter",
            "NULL order_date",
            "2 discount",
            "'billed' status",
        ),
        orders_details=ids_df.selectExpr("id AS order_id", "1 AS meal_id", "1 AS qty"),
        bills=ids_df.selectExpr(
            "id bill_id",
            "if(id % 3 = 0, 0, id) order_id",
            "90 paid_amount",
            "NULL date_paid",
        ),
    )
    ledger_df = bucketed_order_ledger(session, db, tmp_path, buckets=6)
    plan = get_query_plan(ledger_df)
    assert not re.search(r"\) Exchange", plan)
    assert (
        plan.count("Bucketed: true") == 3
        and len(re.findall(r"\) SortMergeJoin", plan)) == 2
    )
    assert collect_row_counts(ledger_df, "bill_count", "balance") == {
        (10_000, -899_910): 1,
        (1, 0): 20_000,
        (0, 90): 9_999,
    }


def test_sessions_query_different_days_with_partition_pruning(
    spark, awkward_dir, tmp_path
):
    serve_closing_on_demand(
        spark.newSession(), awkward_dir, CLOSING_DAY, tmp_path, "by_day"
    )
    serve_closing_on_demand(spark, bistro(spark), CLOSING_DAY, tmp_path, "by_day")
    first_session = spark.newSession()
    second_session = spark.newSession()
    second_session.sql("USE by_day")
    reports_by_day = {
        date(2024, 3, 10): first_session.sql(
            "SELECT * FROM by_day_close_orders_on(DATE '2024-03-10')"
        ),
        date(2023, 11, 5): second_session.sql(
            "SELECT * FROM close_orders_on(:day)", {"day": date(2023, 11, 5)}
        ),
    }
    headings = RUSSIAN_HEADINGS["close_orders"]
    for day, report_df in reports_by_day.items():
        expected = run_sql(
            expand_subqueries("FROM ${close_orders}").replace(
                str(CLOSING_DAY), str(day)
            ),
            awkward_dir,
        )
        assert report_df.columns == list(headings.values()) and expected.num_rows
        assert (
            re.findall(r"bills\.parquet(\S*)\]", get_query_plan(report_df))
            == [f"/bill_day={day}"] * 2
        )
        assert_same_table(report_df.toDF(*headings), expected)
    for unmatched_day in ("NULL", "DATE '2001-01-01'"):
        assert first_session.sql(
            f"SELECT * FROM by_day_close_orders_on({unmatched_day})"
        ).isEmpty()


def test_all_installed_reports_support_russian_headings(spark, awkward_dir, tmp_path):
    apply_change_log(spark, awkward_dir, tmp_path / "applied")
    db = Database.from_folders(spark, awkward_dir).replace(
        frauds=written(spark, tmp_path / "applied", "frauds")
    )
    english_rows = collect_row_counts(
        install_reports(
            spark, db, CLOSING_DAY, tmp_path / "tables", "headed", bills_by_day=True
        )
    )
    assert (
        collect_row_counts(
            install_reports(
                spark, db, CLOSING_DAY, tmp_path / "tables", "headed", "russian"
            )
        )
        == english_rows
    )
    reader_session = spark.newSession()
    for name, headings in RUSSIAN_HEADINGS.items():
        expected = expected_table(name, awkward_dir).rename_columns(headings)
        assert_same_table(reader_session.table(f"headed.{name}"), expected)
    with pytest.raises(ValueError, match="english, russian"):
        install_reports(spark, awkward_dir, NOON.date(), headings="latin")
