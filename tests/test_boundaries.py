"""Boundary tests for business rules, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import NOON, bistro, command, collect_rows
from tillwork.plans.dishes.sales import (
    meal_abc_classes,
    menu_coverage_gaps,
    menu_sales_rollup,
    top_meals_per_category,
)
from tillwork.plans.fraud.attempts import blocked_attempt_bursts, tampering_rings
from tillwork.plans.fraud.discounts import (
    bills_under_another_card,
    blocked_discount_value,
    discount_raised_before_bill,
    waiter_discount_outliers,
)
from tillwork.plans.integrity.sequences import bill_number_gaps, command_feed_health
from tillwork.plans.revenue.takings import top_waiters_by_month
from tillwork.plans.revenue.visits import running_orders_peak, time_to_bill_percentiles
from tillwork.plans.staff.productivity import (
    labour_cost_by_month,
    revenue_per_hour_worked,
)
from tillwork.plans.staff.shifts import (
    hours_against_standard,
    merge_overlapping_shifts,
    orders_outside_shift,
    staffing_by_hour,
)

TICK = timedelta.resolution
JANUARY = date(2024, 1, 1)


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def billed(*order_ids: int, waiter: int = 1, card: int = 2) -> list[tuple]:
    return [(order_id, waiter, NOON, card, "billed") for order_id in order_ids]


def test_shift_end_is_exclusive(spark):
    orders = [
        (7, 1, at(300), 1, "open"),
        (8, 1, at(360) - TICK, 1, "open"),
        (9, 1, at(360), 1, "open"),
    ]
    db = bistro(
        spark,
        time_sheet=[(1, at(300), at(360)), (2, at(330), at(360) + TICK)],
        guest_orders=orders,
    )
    assert sorted(collect_rows(staffing_by_hour(spark, db))) == [
        (at(300), 2, 1, 2, 2.0),
        (at(360), 1, 0, 1, None),
    ]
    assert collect_rows(orders_outside_shift(spark, db)) == [
        (9, 1, at(360), at(360), None)
    ]


def test_merges_adjacent_and_overlapping_shifts_without_double_counting(spark):
    shifts = [
        (1, at(0), at(300)),
        (1, at(240), at(480)),
        (1, at(480), at(540)),
        (1, at(1440), at(1500)),
    ]
    db = bistro(spark, time_sheet=shifts, bills=[(1, 7, Decimal(2000), NOON)])
    assert sorted(collect_rows(merge_overlapping_shifts(spark, db))) == [
        (1, at(0), at(540), 3),
        (1, at(1440), at(1500), 1),
    ]
    assert collect_rows(hours_against_standard(spark, db)) == [
        (1, JANUARY, 2, 600, 60, 420)
    ]
    assert collect_rows(
        revenue_per_hour_worked(spark, db), "worked_minutes", "revenue_per_hour"
    ) == [(600, 200.0)]
    assert collect_rows(labour_cost_by_month(spark, db)) == [
        (JANUARY, 1, 1, 500, 2000, 0.25)
    ]


def test_gap_of_exactly_30_minutes_starts_new_burst(spark):
    times = [at(0), at(30) - TICK, at(60) - TICK]
    attempts = [command(seq, "update", ts=ts) for seq, ts in enumerate(times)]
    bursts_df = blocked_attempt_bursts(
        spark, bistro(spark, guest_orders=billed(7), order_changes=attempts)
    )
    assert sorted(collect_rows(bursts_df)) == [
        ("till", times[0], times[1], 2, 1),
        ("till", times[2], times[2], 1, 1),
    ]


def test_linking_actor_to_waiter_requires_two_distinct_orders(spark):
    targets = [("eve", 1), ("eve", 2), ("eve", 3), ("eve", 4), ("eve", 5), ("eve", 5)]
    db = bistro(
        spark,
        guest_orders=billed(1, 2) + billed(3, 4, waiter=2) + billed(5, waiter=3),
        order_changes=[
            command(seq, "update", order_id, actor=actor)
            for seq, (actor, order_id) in enumerate(targets)
        ],
    )
    assert sorted(collect_rows(tampering_rings(spark, db))) == [
        (1, 1, 2, 1, 2),
        (2, 1, 2, 1, 2),
    ]


def test_flags_discount_raised_exactly_10_minutes_before_bill(spark):
    commands = [command(1, "update", 7, discount=3), command(2, "bill", 7, ts=at(10))]
    commands += [
        command(3, "update", 8, discount=3),
        command(4, "bill", 8, ts=at(10) + TICK),
    ]
    db = bistro(
        spark,
        guest_orders=[(7, 1, NOON, 2, "open"), (8, 1, NOON, 2, "open")],
        order_changes=commands,
    )
    assert collect_rows(
        discount_raised_before_bill(spark, db), "order_id", "seconds_before"
    ) == [(7, 600)]


def test_computes_revenue_impact_of_discount_card_swap(spark):
    attempts = [command(1, "update", discount=3), command(2, "update", discount=1)]
    db = bistro(
        spark,
        guest_orders=billed(7),
        bills=[(1, 7, Decimal(170), NOON)],
        order_changes=attempts,
    )
    assert collect_rows(blocked_discount_value(spark, db)) == [("till", 2, 1, 10)]
    assert collect_rows(
        bills_under_another_card(spark, db), "billed_rate", "shortfall"
    ) == [(Decimal("0.15"), 10)]


def test_outlier_flag_requires_at_least_30_orders(spark):
    orders = (
        billed(*range(30))
        + billed(*range(100, 129), waiter=2)
        + billed(*range(200, 400), waiter=3, card=1)
    )
    flags = collect_rows(
        waiter_discount_outliers(spark, bistro(spark, guest_orders=orders)),
        "waiter",
        "flagged",
    )
    assert dict(flags) == {1: True, 2: False, 3: False}


def test_class_b_starts_at_80_percent_and_tied_meals_share_rank(spark):
    db = bistro(
        spark,
        guest_orders=billed(7),
        meals=[(meal_id, f"Dish {meal_id}", Decimal(1)) for meal_id in range(7)],
        menu_level2=[
            (entry_id, 1, meal_id, "Mains")
            for entry_id, meal_id in enumerate([0, 0, 1, 2, 3, 4, 5])
        ],
        orders_details=[
            (7, meal_id, qty) for meal_id, qty in enumerate([80, 15, 2, 2, 1])
        ],
    )
    assert dict(
        collect_rows(meal_abc_classes(spark, db), "meal_id", "abc_class")
    ) == dict(enumerate("ABCCC"))
    assert dict(
        collect_rows(top_meals_per_category(spark, db), "meal_id", "place")
    ) == {0: 1, 1: 2, 2: 3, 3: 3}
    assert (
        collect_rows(menu_sales_rollup(spark, db), "meal_count", "gross")
        == [(5, 100)] * 3
    )
    assert dict(collect_rows(menu_coverage_gaps(spark, db), "meal_id", "gap")) == {
        5: "never_ordered",
        6: "unused",
    }


def test_top_waiters_includes_ties_at_rank_10(spark):
    amounts = [*range(9000, 0, -1000), 500, 500, 499]
    db = bistro(
        spark,
        employees=[(waiter, "Ada", "Stone", "May", 1) for waiter in range(12)],
        guest_orders=[(waiter, waiter, NOON, 1, "billed") for waiter in range(12)],
        bills=[
            (waiter, waiter, Decimal(amount), NOON)
            for waiter, amount in enumerate(amounts)
        ],
    )
    ranks = dict(collect_rows(top_waiters_by_month(spark, db), "employee_id", "place"))
    assert ranks == dict(enumerate([*range(1, 11), 10]))


def test_visit_ends_at_bill_timestamp(spark):
    visits = [(0, 10), (10, 30), (20, 50), (30, 70)]
    db = bistro(
        spark,
        guest_orders=[
            (order_id, 1, at(start), 1, "billed")
            for order_id, (start, _) in enumerate(visits)
        ],
        bills=[
            (order_id, order_id, None, at(end))
            for order_id, (_, end) in enumerate(visits)
        ],
    )
    assert collect_rows(running_orders_peak(spark, db)) == [(NOON.date(), 4, 2, at(20))]
    assert collect_rows(time_to_bill_percentiles(spark, db)) == [
        (5, 12, 4, 1200, 2400, 2400)
    ]


def test_detects_bill_number_gaps_and_feed_lag(spark):
    commands = [
        command(1, "bill", ts=at(2)),
        command(2, "bill", ts=at(2)),
        *[command(3, "bill", ts=at(0))] * 2,
    ]
    db = bistro(
        spark,
        bills=[(bill_id, None, None, at(bill_id)) for bill_id in (1, 2, 4, 8)],
        order_changes=commands,
    )
    assert sorted(collect_rows(bill_number_gaps(spark, db))) == [
        (3, 3, at(2), at(4)),
        (5, 7, at(4), at(8)),
    ]
    assert collect_rows(command_feed_health(spark, db)) == [("till", 3, 1, 1, 120)]
