"""Tests for database setup and bulk loads."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import expected_table
from tests.interruptions import stopped_at
from tests.one_by_one import simulate_atomic_batch_load
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    collect_row_counts,
    bistro,
    collect_rows,
    save_tables,
    staged,
    written,
)
from tillwork import Database
from tillwork.plans.loading.catalog import create_database
from tillwork.plans.loading.imports import import_bills
from tillwork.plans.loading.loads import load_batches_all_or_nothing, load_staged_rows
from tillwork.plans.loading.price_list import upsert_price_list
from tillwork.sources.schema import STORED_TABLES


def assert_tables_grew(spark, source, out, added_counts: Counter) -> None:
    """Assert that each table gained the given number of rows and its keys are still unique and non-null."""
    before = Database.from_folders(spark, source)
    for table in STORED_TABLES:
        output_df = written(spark, out, table.name)
        assert output_df.dtypes == list(table.columns.items())
        keys = [row[0] for row in output_df.select(output_df.columns[0]).collect()]
        assert len(keys) == before[table].count() + added_counts[table.name], table.name
        assert not table.key or len(set(keys) - {None}) == len(keys), table.name


def test_retrying_interrupted_load_appends_no_duplicates(spark, awkward_dir, tmp_path):
    with stopped_at(
        lambda path: path.endswith(("meals.parquet", "quarantine.parquet"))
    ):
        load_staged_rows(spark, awkward_dir, tmp_path)
    results = collect_rows(load_staged_rows(spark, awkward_dir, tmp_path))
    assert len({status for _, _, status in results}) == 7
    accepted_counts = Counter(
        name for _, name, status in results if status == "accepted"
    )
    assert_tables_grew(spark, awkward_dir, tmp_path, accepted_counts)
    quarantined = collect_row_counts(
        written(spark, tmp_path, "quarantine"), "row_no", "target_table", "verdict"
    )
    assert quarantined == Counter(row for row in results if row[2] != "accepted")


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_atomic_batch_load_matches_sequential_load(
    spark, awkward_dir, data_root, tmp_path, tables
):
    folder = awkward_dir if tables == "awkward" else data_root / "sf0.01"
    existing_keys = set(expected_table("stored_claims", folder)["claim"].to_pylist())
    expected = simulate_atomic_batch_load(
        expected_table("staged_row_claims", folder).to_pylist(), existing_keys
    )
    assert (
        collect_row_counts(load_batches_all_or_nothing(spark, folder, tmp_path))
        == expected
    )

    before = Database.from_folders(spark, folder)
    after = Database.from_folders(spark, tmp_path)
    rows_added = sum(
        after[table].count() - before[table].count() for table in STORED_TABLES
    )
    assert rows_added == sum(rows_written for *_, rows_written in expected)
    rejected_counts = {
        (batch_id,): size
        for batch_id, size, committed, _, _ in expected
        if not committed
    }
    assert (
        collect_row_counts(written(spark, tmp_path, "refused_batches"), "batch_id")
        == rejected_counts
    )


def test_rejected_batch_does_not_reserve_unique_values(spark, tmp_path):
    names = [(1, "A"), (2, "A"), (2, "B"), (3, "B"), (3, "C"), (4, "C")]
    rows = [
        staged(row_no, "meals", batch, meal_name=name, meal_cost="1")
        for row_no, (batch, name) in enumerate(names)
    ]
    results_df = load_batches_all_or_nothing(
        spark, bistro(spark, staged_rows=rows), tmp_path
    ).orderBy("batch_id")
    assert collect_rows(results_df, "committed", "first_faulty_row") == [
        (True, None),
        (False, 1),
        (True, None),
        (False, 5),
    ]
    meals = dict(
        collect_rows(written(spark, tmp_path, "meals"), "meal_id", "meal_name")
    )
    assert meals == {1: "Soup", 2: "Tea", 3: "A", 4: "B", 5: "C"}


def test_import_bills_applies_defaults_and_closes_orders(spark, tmp_path):
    db = bistro(
        spark,
        guest_orders=[
            (7, 1, NOON, 2, "open"),
            (8, 1, None, 1, "billed"),
            (9, 1, NOON, 1, "open"),
        ],
        staged_rows=[
            staged(1, "bills", order_id="7"),
            staged(
                2, "bills", bill_id="40", order_id="8", paid_amount=None, date_paid=None
            ),
            staged(3, "bills", order_id="007"),
        ],
    )
    import_bills(spark, db, tmp_path)
    assert sorted(collect_rows(written(spark, tmp_path, "bills"))) == [
        (40, 8, None, None),
        (41, 7, Decimal(0), NOON),
    ]
    statuses = dict(
        collect_rows(written(spark, tmp_path, "guest_orders"), "order_id", "status")
    )
    assert statuses == {7: "billed", 8: "billed", 9: "open"}
    assert collect_rows(
        written(spark, tmp_path, "frauds"), "date_action", "action_text"
    ) == [(NOON, "Attempt to change a closed order (8,1,,1,billed)")]
    assert collect_rows(written(spark, tmp_path, "quarantine"), "vals", "verdict") == [
        (["007"], "duplicate")
    ]


def test_price_list_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    assert (
        len(
            collect_row_counts(
                upsert_price_list(spark, awkward_dir, tmp_path), "action"
            )
        )
        > 1
    )
    rerun_df = upsert_price_list(
        spark, Database.from_folders(spark, awkward_dir, tmp_path)
    )
    assert set(collect_rows(rerun_df, "action")) == {("unchanged",)}


def test_database_setup_creates_only_missing_tables(spark, tmp_path):
    out = tmp_path / "database"
    with stopped_at(lambda path: path.endswith("meals.parquet")):
        create_database(
            spark, save_tables(tmp_path / "first", SAMPLE_TABLES), out, "bistro"
        )
    retry_source = save_tables(
        tmp_path / "later", {"meals": SAMPLE_TABLES["meals"][:1]}
    )
    for _ in range(2):
        row_counts = dict(
            collect_rows(
                create_database(spark, retry_source, out, "bistro"),
                "table_name",
                "row_count",
            )
        )
        assert (
            len(row_counts),
            row_counts["employees"],
            row_counts["meals"],
            row_counts["frauds"],
        ) == (11, 3, 1, 0)
    assert (
        collect_rows(spark.sql("SELECT * FROM bistro.guest_orders"))
        == SAMPLE_TABLES["guest_orders"]
    )
