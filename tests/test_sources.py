"""Tests for inputs, outputs, scratch storage and the CLI."""

from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.interruptions import stopped_at
from tests.tables import (
    SAMPLE_TABLES,
    NOON,
    bistro,
    command,
    collect_rows,
    save_tables,
    to_arrow,
    written,
)
from tillwork import Database
from tillwork.cli import build_parser, main
from tillwork.plans.loading.catalog import create_tables
from tillwork.plans.loading.imports import import_meals
from tillwork.plans.orders.admission import admit_orders
from tillwork.plans.orders.billing import make_bills
from tillwork.plans.orders.change_log import apply_change_log
from tillwork.plans.orders.edits import keyed_update
from tillwork.sources.csv_files import read_csv, write_csv
from tillwork.sources.database import SchemaError
from tillwork.sources.folders import Folder
from tillwork.sources.schema import CHANGES, ORDERS
from tillwork.sources.scratch import materialize, scratch_scope, get_shared_dir
from tillwork.sources.statements import build_commands, build_staged_rows


def test_missing_table_or_column_raises_schema_error(spark, tmp_path):
    pq.write_table(
        pa.table({"meal_id": [1], "meal_name": ["Soup"]}), tmp_path / "meals.parquet"
    )
    db = Database.from_folders(spark, tmp_path)
    with pytest.raises(SchemaError, match="meal_cost"):
        db.meals.count()
    with pytest.raises(SchemaError, match="bills"):
        db.bills.count()


def test_columns_are_selected_by_name_and_cast_to_schema(spark, tmp_path):
    meals = {
        "note": ["x"],
        "meal_cost": [2.5],
        "meal_name": ["Tea"],
        "meal_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(meals), tmp_path / "meals.parquet")
    meals_df = Database.from_folders(spark, tmp_path).meals
    assert meals_df.dtypes == [
        ("meal_id", "bigint"),
        ("meal_name", "string"),
        ("meal_cost", "decimal(12,2)"),
    ]
    assert collect_rows(meals_df) == [(1, "Tea", 2.5)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: all strings of up to three characters drawn from those that CSV readers treat specially.
    special_chars = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\x85",
        "\x1a",
    ]
    texts = [None, *sorted(set(map("".join, product(special_chars, repeat=3))))]
    table = pa.table({"first": texts, "place": range(len(texts)), "last": texts[::-1]})
    df = spark.createDataFrame(table)
    target = Folder(spark, tmp_path / "texts.csv")
    write_csv(df, target)
    assert collect_rows(read_csv(target, df.schema).orderBy("place")) == collect_rows(
        df
    )


def test_ad_hoc_writes_enforce_business_rules(spark, tmp_path):
    cards_df = spark.sql(
        "VALUES (1, 7, 3), (3, 7, 1) AS cards (seq, order_id, discount)"
    )
    updates_df = build_commands(cards_df, "update", actor="eve")
    bill_df = build_commands(spark.sql("SELECT 2 AS seq, 7 AS order_id"), "bill", NOON)
    apply_change_log(
        spark, bistro(spark).replace(order_changes=updates_df.union(bill_df)), tmp_path
    )
    assert collect_rows(written(spark, tmp_path, "bills")) == [(1, 7, 170, NOON)]
    assert collect_rows(written(spark, tmp_path, "frauds"), "fraud_user") == [("eve",)]

    meals_df = spark.sql(
        "VALUES (1, 'Pie', 4.5), (2, 'Soup', 1) AS dishes (row_no, meal_name, meal_cost)"
    )
    imported_df = import_meals(
        spark, bistro(spark).replace(staged_rows=build_staged_rows(meals_df, "meals"))
    )
    assert sorted(collect_rows(imported_df)) == [
        (1, "accepted", 3, "Pie", 4.5),
        (2, "duplicate", None, None, None),
    ]


def test_job_rejects_existing_output_dir_after_input_changes(spark, tmp_path):
    keyed_update(spark, save_tables(tmp_path / "in", SAMPLE_TABLES), tmp_path / "out")
    new_source = save_tables(
        tmp_path / "in",
        {**SAMPLE_TABLES, "order_changes": [command(1, "update", discount=3)]},
    )
    with pytest.raises(FileExistsError):
        keyed_update(spark, new_source, tmp_path / "out")


def test_detects_input_change_with_same_file_size(spark, tmp_path):
    source = save_tables(
        tmp_path / "in", {**SAMPLE_TABLES, "order_changes": [command(1, "bill")]}
    )
    make_bills(spark, source, tmp_path / "out")
    size = (source / "meals.parquet").stat().st_size
    pq.write_table(
        to_arrow("meals", [(1, "Soup", Decimal(150)), SAMPLE_TABLES["meals"][1]]),
        source / "meals.parquet",
    )
    assert (source / "meals.parquet").stat().st_size == size
    with pytest.raises(FileExistsError):
        make_bills(spark, source, tmp_path / "out")


def test_dataframe_and_catalog_sources_require_new_output_dir_or_run_id(
    spark, tmp_path
):
    db = bistro(spark, order_changes=[command(1, "update", discount=3)])
    create_tables(
        db, Folder(spark, tmp_path / "tables"), "versioned", [ORDERS, CHANGES]
    )
    for name, source in {
        "frames": db,
        "catalog": Database.from_catalog(spark, "versioned"),
    }.items():
        keyed_update(spark, source, tmp_path / name)
        with pytest.raises(FileExistsError, match="with_run_id"):
            keyed_update(spark, source, tmp_path / name)

    with stopped_at(lambda path: True):
        keyed_update(spark, db.with_run_id("monday"), tmp_path / "named")
    keyed_update(spark, db.with_run_id("monday"), tmp_path / "named")
    assert collect_rows(
        written(spark, tmp_path / "named", "guest_orders"), "discount"
    ) == [(3,)]
    for other_db in (
        db.with_run_id("tuesday"),
        db.with_run_id("monday").replace(order_changes=db.changes.limit(0)),
    ):
        with pytest.raises(FileExistsError):
            keyed_update(spark, other_db, tmp_path / "named")


def test_job_rejects_output_dir_containing_other_tables(spark, tmp_path):
    source = save_tables(tmp_path / "in", SAMPLE_TABLES)
    keyed_update(spark, source, tmp_path / "out")
    for existing_dir in (source, tmp_path / "out"):
        with pytest.raises(FileExistsError):
            admit_orders(spark, source, existing_dir)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and outer_df.count() == 1


def test_cluster_does_not_fall_back_to_local_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_cli_chains_jobs(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("tillwork.cli.build_session", lambda: spark)
    source = save_tables(
        tmp_path / "in", {**SAMPLE_TABLES, "order_changes": [command(1, "bill")]}
    )
    main(["bill_and_rate_staff", str(source), "--out-dir", f"{tmp_path}/billed"])
    assert "Stone Ada May" in capsys.readouterr().out
    main(
        [
            "close_orders",
            str(source),
            f"{tmp_path}/billed",
            "--day",
            "2024-01-05",
            "--result",
            f"{tmp_path}/report",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/report"), "order_id", "net", "day_revenue"
    ) == [(7, 180, 180)]


@pytest.mark.parametrize(
    "job", ["close_orders", "open_order_aging", "recommend_meals", "install_reports"]
)
def test_cli_requires_date_options(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "tables"])
    assert "required" in capsys.readouterr().err


def test_cli_help_includes_job_descriptions():
    assert "The staff directory" in " ".join(build_parser().format_help().split())
