"""Compare sketch estimates and frequent itemsets with exact results."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.compare import expected_table
from tests.tables import NOON, collect_row_counts, bistro, collect_rows, written
from tillwork.plans.dishes.baskets import frequent_meal_sets
from tillwork.plans.dishes.sketches import (
    approx_heavy_waiter_meals,
    approx_orders_per_meal,
)
from tillwork.plans.revenue.takings import approx_bill_quantiles


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else data_root / request.param


def get_exact_rows(name: str, folder) -> list[tuple]:
    return [tuple(row.values()) for row in expected_table(name, folder).to_pylist()]


def test_approx_distinct_order_counts_are_within_tolerance(spark, folder, tmp_path):
    exact_rows = get_exact_rows("exact_orders_per_meal", folder)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_orders_per_meal(spark, folder, tmp_path))
    }
    assert {key: line_count for key, (_, line_count) in estimates.items()} == {
        row[:2]: row[3] for row in exact_rows
    }
    errors = [(abs(estimates[row[:2]][0] - row[2]), row[2]) for row in exact_rows]
    assert all(error <= max(2, 0.05 * order_count) for error, order_count in errors)
    assert (
        written(spark, tmp_path, "meal_order_sketches")
        .filter("length(sketch) > 9000")
        .isEmpty()
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_month = dict(get_exact_rows("sorted_bill_amounts", folder))
    estimates = collect_rows(approx_bill_quantiles(spark, folder))
    assert {month: bill_count for month, bill_count, *_ in estimates} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, bill_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_month[month], 1)
                if amount == estimate
            ]
            assert any(
                abs(rank - probability * bill_count) <= 0.001 * bill_count + 1
                for rank in ranks
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456789.000001")
    assert set(
        collect_rows(
            approx_bill_quantiles(spark, bistro(spark, bills=[(1, 7, amount, NOON)])),
            "p50",
        )
    ) == {(amount,)}


@pytest.mark.parametrize("one_in", [200, 2000])
def test_finds_all_heavy_hitters_and_excludes_rare_pairs(spark, folder, one_in):
    exact_counts = {
        row[:2]: row[2] for row in get_exact_rows("exact_waiter_meal_lines", folder)
    }
    threshold = sum(exact_counts.values()) / one_in
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(approx_heavy_waiter_meals(spark, folder, one_in))
    }
    assert (
        estimates.keys()
        >= {
            pair for pair, line_count in exact_counts.items() if line_count >= threshold
        }
        != set()
    )
    assert all(
        exact_counts[pair] >= threshold / 2 >= abs(estimate - exact_counts[pair])
        for pair, estimate in estimates.items()
    )


def test_frequent_itemsets_match_exhaustive_search(spark, folder):
    orders_by_meal = defaultdict(set)
    for order_id, _, meal_id in get_exact_rows("order_baskets", folder):
        orders_by_meal[meal_id].add(order_id)
    all_orders = set().union(*orders_by_meal.values())
    min_support = max(3, -(-len(all_orders) // 500))

    def extend_itemset(prefix: tuple, orders: set):
        for meal_id, meal_orders in orders_by_meal.items():
            if (not prefix or meal_id > prefix[-1]) and len(
                meal_orders
            ) >= min_support <= len(shared_orders := orders & meal_orders):
                yield (*prefix, meal_id), len(shared_orders)
                yield from extend_itemset((*prefix, meal_id), shared_orders)

    itemset_counts = {
        frozenset(meals): support
        for meals, support in extend_itemset((), all_orders)
        if len(meals) > 1
    }
    assert max(map(len, itemset_counts)) > 2
    assert collect_row_counts(
        frequent_meal_sets(spark, folder, min_orders=3)
    ) == Counter(
        (
            ",".join(map(str, sorted(meals))),
            len(meals),
            support,
            not any(meals < other for other in itemset_counts),
        )
        for meals, support in itemset_counts.items()
    )


def test_frequent_itemsets_handle_basket_containing_all_meals(spark):
    meal_ids = range(3000)
    lines = (
        [(-1, meal_id, 1) for meal_id in meal_ids]
        + [(meal_id, meal_id, 1) for meal_id in meal_ids]
        + [(0, 1, 1)]
    )
    db = bistro(
        spark,
        meals=[(meal_id, None, Decimal(1)) for meal_id in meal_ids],
        guest_orders=[(order_id, 1, NOON, 1, "open") for order_id in (-1, *meal_ids)],
        orders_details=lines,
    )
    assert collect_rows(frequent_meal_sets(spark, db, min_orders=2, one_in=10_000)) == [
        ("0,1", 2, 2, True)
    ]
