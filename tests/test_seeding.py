"""Compare loading parent and child rows in a single run with sequential row-by-row inserts."""

from collections import Counter
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.inserts import simulate_sequential_inserts
from tests.interruptions import stopped_at
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    load_tables,
    collect_rows,
    save_tables,
    staged,
    written,
)
from tillwork import Database
from tillwork.plans.loading.seeding import load_related_rows, seed_database
from tillwork.plans.reports.orders import close_orders
from tillwork.sources.control_totals import read_totals
from tillwork.sources.folders import Folder
from tillwork.sources.schema import STORED_TABLES

MONEY_COLUMNS = ("title_salary", "meal_cost", "paid_amount")


def recompute_totals(output_dir: Path) -> Counter:
    totals = Counter()
    for path in set(output_dir.glob("*.parquet")) - {
        output_dir / "control_totals.parquet"
    }:
        table = pq.read_table(path)
        for name in table.column_names:
            amount = pc.sum(table[name]).as_py() if name in MONEY_COLUMNS else None
            totals[path.stem, name, len(table), table[name].null_count, amount] += 1
    return totals


def generate_conflicting_rows(num_rows: int) -> list[tuple]:
    """Generate staged rows for all tables in random order, with frequent key, name and foreign key collisions."""
    rng, rows = Random(5), []
    text_choices = {
        "title_name": ["waiter", "administrator", "cook"],
        "status": ["open", "billed"],
    }
    for row_no in range(num_rows):
        table = rng.choice(STORED_TABLES)
        upper_bound = 3 + row_no // 12
        literals = {}
        for name, data_type in table.columns.items():
            if (
                rng.random() < (0.3 if name == table.key else 0.9)
                and data_type != "timestamp_ntz"
            ):
                literals[name] = rng.choice(
                    text_choices.get(name)
                    or [str(rng.randrange(1, upper_bound))] * 20 + [None]
                )
        rows.append(staged(row_no, table.name, **literals))
    return rows


def assert_loaded(
    spark, output_dir: Path, verdicts: list[tuple], expected_tables: dict[str, Counter]
) -> None:
    for name, expected_rows in expected_tables.items():
        assert (
            Counter(
                tuple(row.values())
                for row in pq.read_table(output_dir / f"{name}.parquet").to_pylist()
            )
            == expected_rows
        ), name
    rejected = {
        row_no: verdict for row_no, _, _, verdict in verdicts if verdict != "accepted"
    }
    assert collect_row_counts(
        written(spark, output_dir, "quarantine"), "row_no", "verdict"
    ) == Counter(rejected.items())
    assert collect_row_counts(
        read_totals(Folder(spark, output_dir))
    ) == recompute_totals(output_dir)


def test_seeding_loads_dependent_tables_from_positions_to_bills(spark, tmp_path):
    cases = [
        (staged(1, "employees", firstname="Early", job_title="1"), None, "orphan"),
        (staged(2, "positions", title_name="waiter"), 1, "accepted"),
        (staged(3, "guest_orders", waiter="2"), None, "wrong_role"),
        (
            staged(
                4,
                "employees",
                firstname="Ada",
                secondname="Stone",
                middlename="May",
                job_title="1",
            ),
            2,
            "accepted",
        ),
        (staged(5, "guest_orders", waiter="2"), None, "orphan"),
        (staged(6, "discounts", discount_sum="0.1"), 1, "accepted"),
        (
            staged(7, "meals", meal_id="1", meal_name="Soup", meal_cost="100"),
            1,
            "accepted",
        ),
        (staged(8, "meals", meal_name="Tea", meal_cost="2"), None, "duplicate"),
        (staged(9, "meals", meal_name="Tea", meal_cost="2.5"), 2, "accepted"),
        (staged(10, "guest_orders", waiter="2"), 3, "accepted"),
        (staged(11, "orders_details", order_id="3", meal_id="2"), None, "accepted"),
        (staged(12, "bills", order_id="3", paid_amount="2"), 1, "accepted"),
        (staged(13, "guest_orders", waiter="2", status="billed"), 4, "accepted"),
        (staged(14, "bills", order_id="4"), 2, "accepted"),
    ]
    source = save_tables(
        tmp_path / "in",
        SAMPLE_TABLES | {"positions": [], "staged_rows": [row[0] for row in cases]},
    )
    verdicts = seed_database(spark, source, tmp_path / "out").orderBy("row_no")
    assert collect_rows(verdicts, "row_id", "verdict") == [row[1:] for row in cases]

    seeded_db = Database.from_folders(spark, tmp_path / "out")
    report = close_orders(spark, seeded_db, NOON.date())
    assert collect_rows(report, "order_id", "waiter_name", "net", "day_revenue") == [
        (3, "Stone Ada May", Decimal(2.25), 2)
    ]
    audit_message = (
        'Attempt to change a closed order (4,2,"2024-01-05 12:00:00",1,billed)'
    )
    assert collect_rows(seeded_db.frauds, "action_text") == [(audit_message,)]


@pytest.mark.parametrize("tables", ["tangled", "sample"])
def test_seeding_matches_sequential_inserts(spark, data_root, tmp_path, tables):
    conflicting_dir = save_tables(
        tmp_path / "in",
        SAMPLE_TABLES | {"staged_rows": generate_conflicting_rows(1500)},
    )
    source = conflicting_dir if tables == "tangled" else data_root / "sf0.01"
    input_tables = load_tables(source)
    verdicts, expected_tables = simulate_sequential_inserts(
        {"positions": input_tables["positions"]}, input_tables["staged_rows"]
    )
    assert collect_row_counts(
        seed_database(spark, source, tmp_path / "out")
    ) == Counter(verdicts)
    assert_loaded(spark, tmp_path / "out", verdicts, expected_tables)


def test_load_into_existing_tables_preserves_ids_and_totals_after_interruption(
    spark, awkward, awkward_dir, tmp_path
):
    with stopped_at(lambda path: path.endswith("bills.parquet")):
        load_related_rows(spark, awkward_dir, tmp_path)
    assert collect_row_counts(
        load_related_rows(spark, awkward_dir, tmp_path)
    ) == recompute_totals(tmp_path)
    assert_loaded(
        spark, tmp_path, *simulate_sequential_inserts(awkward, awkward["staged_rows"])
    )
