"""Test reports against hand-computed results on a small dataset, plus the views, archive and export built on them."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_table, expected_table
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    bistro,
    command,
    collect_rows,
    save_tables,
    written,
)
from tillwork import RUSSIAN, Database
from tillwork.plans.fraud.messages import recover_audit_log
from tillwork.plans.listings.bills import bills_by_amount, bills_by_date
from tillwork.plans.listings.orders import commands_by_account, open_order_snapshot
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.billing import make_bills
from tillwork.plans.orders.change_log import apply_change_log
from tillwork.plans.orders.edits import audit_blocked
from tillwork.plans.reports.archive import close_orders_backfill
from tillwork.plans.reports.headings import RUSSIAN_HEADINGS
from tillwork.plans.reports.lasting import (
    REPORT_AMOUNTS,
    append_audit_rows,
    install_reports,
    set_business_day,
)
from tillwork.plans.reports.menus import export_menu_localized
from tillwork.plans.reports.orders import CLOSING_DAY, close_orders, open_orders
from tillwork.plans.reports.staff import employee_sheet, staff_fraud, staff_rating
from tillwork.plans.reports.views import register_views

DAY = NOON.date()
BILLED_ORDER_TABLES = {
    "guest_orders": [(7, 1, NOON, 2, "billed")],
    "bills": [(1, 7, Decimal(180), NOON)],
}


def test_duplicate_lines_are_deduplicated_in_report_but_billed_in_full(spark):
    db = bistro(
        spark, orders_details=[(7, 1, 2)] * 2, order_changes=[command(1, "bill")]
    )
    label = "10.00 % discount on card silver"
    assert collect_rows(open_orders(spark, db)) == [
        (7, NOON, "Stone Ada May", label, "Soup", 2, 180)
    ]
    assert collect_rows(make_bills(spark, db)) == [(1, 7, "issued", 1, 360, NOON)]


def test_order_that_cannot_be_priced_is_billed_with_null_amount(spark):
    db = bistro(
        spark,
        guest_orders=[
            (7, 1, NOON, 2, "open"),
            (8, 1, NOON, None, "open"),
            (9, 1, NOON, 2, "open"),
        ],
        orders_details=[(7, 1, 2), (7, 2, None), (8, 1, 2)],
        order_changes=[
            command(seq, "bill", order_id)
            for seq, order_id in enumerate([7, 8, 9, 7, 99, None])
        ],
    )
    assert collect_rows(
        make_bills(spark, db).orderBy("seq"), "outcome", "paid_amount"
    ) == [
        *[("issued", 180), ("issued", None), ("issued", None)],
        *[("duplicate", None), ("no_order", None), ("no_order", None)],
    ]


def test_rejected_orders_consume_ids(spark):
    inserts = [
        command(seq, "insert", waiter=waiter)
        for seq, waiter in enumerate([1, 2, 99, None, 3])
    ]
    outcomes = admit_orders(
        spark, bistro(spark, guest_orders=[], order_changes=inserts)
    )
    assert sorted(
        collect_rows(
            outcomes.filter("outcome = 'admitted'"), "order_id", "discount", "status"
        )
    ) == [
        (1, 1, "open"),
        (5, 1, "open"),
    ]


def test_closing_report_reprices_orders_but_not_revenue(spark):
    midnight = datetime(2024, 1, 6)
    unmatched_bills = [
        (2, None, Decimal(1), midnight - timedelta(1)),
        (3, 99, Decimal(2), midnight - timedelta.resolution),
    ]
    bills = [
        *BILLED_ORDER_TABLES["bills"],
        *unmatched_bills,
        (4, None, Decimal(4), midnight),
    ]
    db = bistro(
        spark,
        guest_orders=BILLED_ORDER_TABLES["guest_orders"],
        bills=bills,
        meals=[(1, "Soup", Decimal(150))],
    )
    assert collect_rows(close_orders(spark, db, DAY)) == [
        (7, NOON, "Stone Ada May", 300, 30, 270, 183)
    ]


def test_waiter_with_null_position_is_rated_but_not_listed(spark):
    db = bistro(
        spark, employees=[(1, "Ada", "Stone", None, None)], **BILLED_ORDER_TABLES
    )
    assert (
        close_orders(spark, db, DAY).isEmpty() and employee_sheet(spark, db).isEmpty()
    )
    assert collect_rows(staff_rating(spark, db)) == [(180, None, 1)]


def test_staff_rating_sorts_nulls_first_and_deduplicates_on_name_and_revenue(spark):
    amounts = [Decimal(180), Decimal(180), Decimal(360), None]
    db = bistro(
        spark,
        employees=[(i, "Ada", "Stone", "May", 1) for i in range(4)],
        guest_orders=[(i, i, NOON, 1, "billed") for i in range(4)],
        bills=[(i, i, amount, NOON) for i, amount in enumerate(amounts)],
    )
    assert collect_rows(staff_rating(spark, db), "revenue", "sort_pos") == [
        (None, 1),
        (360, 2),
        (180, 3),
    ]


@pytest.mark.parametrize("job", [bills_by_date, bills_by_amount])
def test_sorted_extracts_preserve_row_order(spark, awkward_dir, job):
    expected = expected_table(job.__name__, awkward_dir)["bill_id"].to_pylist()
    assert [row.bill_id for row in job(spark, awkward_dir).collect()] == expected


def test_blocked_updates_round_trip_through_audit_log(spark, tmp_path):
    log = [
        command(1, "update", discount=3),
        command(2, "bill"),
        command(3, "update", discount=None, status=""),
    ]
    source = save_tables(
        tmp_path / "in",
        {**SAMPLE_TABLES, "order_changes": [*log, command(4, "update")]},
    )
    apply_change_log(spark, source, tmp_path / "out")
    updated_db = Database.from_folders(spark, source, tmp_path / "out")
    assert collect_rows(close_orders(spark, updated_db, DAY), "net", "day_revenue") == [
        (170, 170)
    ]
    assert sorted(collect_rows(staff_fraud(spark, updated_db), "action_text")) == [
        ('Attempt to change a closed order (7,1,"2024-01-05 12:00:00",,"")',),
        ('Attempt to change a closed order (7,1,"2024-01-05 12:00:00",3,billed)',),
    ]

    # Deliberately malformed audit messages.
    malformed = [
        None,
        "Attempt to change a closed order (7,x,,,open)",
        "Attempt to change a frozen order (7,1,,,open)",
    ]
    messages = updated_db.frauds.union(
        bistro(spark, frauds=[(9, "till", NOON, text) for text in malformed]).frauds
    )
    recover_audit_log(
        spark, updated_db.replace(frauds=messages), tmp_path / "parsed", archive=False
    )
    attempts = written(spark, tmp_path / "parsed", "attempts").orderBy("fraud_id")
    assert collect_rows(attempts, "order_date", "discount", "status") == [
        (NOON, None, ""),
        (NOON, 3, "billed"),
    ]
    unparsed = collect_rows(
        written(spark, tmp_path / "parsed", "unparsed_messages"),
        "action_text",
        "verdict",
    )
    assert dict(unparsed) == dict(
        zip(malformed, ["other_text", "unreadable", "other_text"])
    )


@pytest.mark.parametrize("job", [apply_change_log, audit_blocked])
def test_applying_change_log_adds_no_rows_to_fraud_report(
    spark, data_root, tmp_path, job
):
    session = spark.newSession()
    source = data_root / "sf0.01"
    job(session, source, tmp_path)
    updated_db = Database.from_folders(session, source, tmp_path)
    register_views(updated_db, DAY)
    expected = expected_table("staff_fraud", source)
    compared_columns = (
        expected.column_names
        if job is apply_change_log
        else ["action_time", "actor", "sort_pos"]
    )
    for report in (staff_fraud(session, updated_db), session.table("staff_fraud")):
        assert_same_table(
            report.select(compared_columns), expected.select(compared_columns)
        )


def test_snapshot_uses_given_timestamp_or_defaults_to_current_time(spark, awkward_dir):
    snapshot = open_order_snapshot(spark, awkward_dir, datetime(2024, 5, 1))
    assert_same_table(snapshot, expected_table("open_orders_on_may_day", awkward_dir))
    start_time = spark.sql("SELECT localtimestamp()").first()[0]
    assert (
        start_time
        <= open_order_snapshot(spark, bistro(spark)).first().as_of
        < start_time + timedelta(minutes=10)
    )


def test_command_with_null_actor_is_attributed_to_session_user(spark):
    db = bistro(
        spark,
        order_changes=[command(1, "bill", actor=None), command(2, "bill", actor="eve")],
    )
    user = spark.sql("SELECT current_user()").first()[0]
    assert collect_row_counts(commands_by_account(spark, db)) == {
        (user, "bill", 1): 1,
        ("eve", "bill", 1): 1,
    }


def test_installed_views_persist_across_sessions_and_reflect_table_and_day_changes(
    spark, awkward_dir, tmp_path
):
    install_session = spark.newSession()
    read_session = spark.newSession()
    apply_change_log(install_session, awkward_dir, tmp_path / "applied")
    install_reports(install_session, awkward_dir, DAY, tmp_path / "tables", "chain")
    for _ in range(2):
        append_audit_rows(
            "chain", written(install_session, tmp_path / "applied", "frauds")
        )
    install_reports(
        install_session, bistro(install_session), DAY, tmp_path / "tables", "chain"
    )
    set_business_day(install_session, "chain", CLOSING_DAY)
    for name in REPORT_AMOUNTS:
        assert read_session.catalog.getTable(f"chain.{name}").tableType == "VIEW"
        assert_same_table(
            read_session.table(f"chain.{name}"), expected_table(name, awkward_dir)
        )


def test_views_match_reports_without_materializing(spark, awkward_dir):
    session = spark.newSession()
    register_views(bistro(session), DAY)
    register_views(Database.from_folders(session, awkward_dir), CLOSING_DAY)
    for name in RUSSIAN_HEADINGS:
        view = session.sql(f"SELECT * FROM {name}")
        assert all(str(awkward_dir) in path for path in view.inputFiles())
        assert_same_table(view, expected_table(name, awkward_dir))


def test_views_support_russian_data_and_column_names(spark):
    session = spark.newSession()
    db = bistro(
        session,
        RUSSIAN,
        positions=[(1, "Официант", None, None)],
        guest_orders=[
            (7, 1, NOON, 1, "Заказ открыт"),
            (8, 1, None, 1, "Счет выдан для оплаты"),
        ],
        order_changes=[command(1, "update", 8, discount=3)],
    )
    register_views(db, DAY, RUSSIAN_HEADINGS)
    assert collect_rows(
        session.sql("SELECT `Скидка`, `Стоимость` FROM open_orders")
    ) == [("0 % скидка по карте none", 200)]
    assert collect_rows(session.sql("SELECT `Действие` FROM staff_fraud")) == [
        ('Попытка изменить закрытый заказ (8,1,,3,"Счет выдан для оплаты")',)
    ]


def test_single_day_backfill_overwrites_only_its_partition(spark, tmp_path):
    next_day = date(2024, 1, 6)
    bills = [*BILLED_ORDER_TABLES["bills"], (2, 7, Decimal(5), NOON + timedelta(1))]
    close_orders_backfill(
        spark,
        bistro(spark, guest_orders=BILLED_ORDER_TABLES["guest_orders"], bills=bills),
        tmp_path,
    )
    repriced_db = bistro(
        spark, meals=[(1, "Soup", Decimal(150))], **BILLED_ORDER_TABLES
    )
    archive = close_orders_backfill(spark, repriced_db, tmp_path, DAY)
    assert collect_row_counts(archive, "bill_day", "net") == {
        (DAY, 270): 1,
        (next_day, 180): 1,
    }
    assert collect_rows(
        close_orders_backfill(spark, repriced_db, tmp_path, next_day), "bill_day", "net"
    ) == [(DAY, 270)]


def test_menu_export_is_sorted_by_russian_collation(spark, tmp_path):
    names = ["ежевика", "Ёрш", "жаркое", "Яблоко", "apple", "Bun", None]
    db = bistro(
        spark,
        meals=[(-index, name, Decimal(1)) for index, name in enumerate(names)],
        menu_level2=[(index, 1, -index, "") for index in range(len(names))],
    )
    exported = export_menu_localized(spark, db, tmp_path)
    assert collect_rows(exported, "category", "meal_name") == [
        ("", name) for name in names
    ]
    lines = "".join(
        part.read_text("utf-8") for part in sorted(tmp_path.glob("menu.csv/*.csv"))
    ).splitlines()
    assert lines[0] == "Название меню,Категория,Название блюда,Цена блюда,sort_pos"
    assert (lines[1], lines[-1]) == ('Lunch,"",ежевика,1.00,1', 'Lunch,"",,1.00,7')
