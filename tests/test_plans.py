"""Check query plan properties that matter at scale but do not show in results on small tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.shapes import largest_task_share, get_query_plan
from tillwork import Database
from tillwork.operators.joins import flag_key_exists, isolated_lookup, lookup
from tillwork.operators.ordering import OrderedScan, total
from tillwork.operators.ranking import amount_bucket, sorted_with_rank
from tillwork.plans.loading.staged import check_staged_rows
from tillwork.plans.orders.commands import evaluate_pending_commands
from tillwork.plans.reports.archive import close_orders_backfill
from tillwork.plans.reports.orders import (
    CLOSING_DAY,
    close_orders,
    closing_report,
    open_orders,
)
from tillwork.plans.revenue.reconciliation import bill_reconciliation
from tillwork.plans.revenue.takings import bill_revenue_shares
from tillwork.session import enable_skew_join_optimization
from tillwork.sources.schema import STORED_TABLES


@pytest.fixture
def lopsided(scattered) -> DataFrame:
    """Return skewed rows, half sharing one key, with broadcast joins disabled and a 4 KB skew threshold."""
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        scattered.conf.set(name, value)
    return scattered.range(0, 40_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_isolated_lookups_split_hot_key_unlike_plain_joins(lopsided, key_type):
    df = lopsided.withColumn("key", F.col("key").cast(key_type))
    key_counts = df.groupBy("key").count()
    min_ids = df.groupBy("key").agg(F.min("id").alias("first"))
    assert largest_task_share(df.join(key_counts, "key").join(min_ids, "key")) >= 0.5
    assert (
        largest_task_share(
            isolated_lookup(isolated_lookup(df, key_counts, "key"), min_ids, "key")
        )
        < 0.1
    )


def test_null_keys_are_salted_by_row_id_and_never_match(lopsided):
    lopsided.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    flagged = flag_key_exists(
        lopsided.replace(0, None, "key"),
        "key",
        lopsided.select("id"),
        "known",
        row_id="id",
    )
    assert (
        largest_task_share(flagged) < 0.1 and flagged.filter("known").count() == 20_000
    )


def test_ordered_scan_distributes_skewed_group_across_tasks(lopsided):
    scan = OrderedScan(["id"], within=["key"])
    assert (
        largest_task_share(scan.before(scan.slice(lopsided), earlier=total("id"))) < 0.2
    )


def test_ranking_distributes_tied_rows_across_tasks(lopsided):
    assert (
        largest_task_share(
            sorted_with_rank(
                lopsided, [F.col("key")], "place", band=amount_bucket("key")
            )
        )
        < 0.2
    )


def test_lookup_uses_skew_join_when_followed_by_aggregation_on_join_key(lopsided):
    enable_skew_join_optimization(lopsided.sparkSession)
    lookup_table = lopsided.selectExpr("id + 0 AS key", "id AS weight")
    sums = lookup(lopsided, lookup_table, "key").groupBy("key").sum("id", "weight")
    sums.toArrow()
    assert "skew=true" in get_query_plan(sums)


def test_order_id_filter_is_pushed_down_to_both_scans(spark, awkward_dir):
    db = Database.from_folders(spark, awkward_dir)
    for joined in (
        open_orders(spark, db),
        isolated_lookup(db.lines, db.orders, "order_id"),
    ):
        pushed_filters = dict(
            re.findall(
                r"(\w+)\.parquet\]\nPushedFilters: (.*)",
                get_query_plan(joined.filter("order_id = 1")),
            )
        )
        assert all(
            "EqualTo(order_id,1)" in pushed_filters[table]
            for table in ("guest_orders", "orders_details")
        )


def test_command_evaluation_scans_change_log_once(spark, awkward_dir):
    evaluated = evaluate_pending_commands(Database.from_folders(spark, awkward_dir))
    evaluated.toArrow()
    final_plan = get_query_plan(evaluated, "simple").partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[seq#", final_plan)) == 1


def test_closing_report_pushes_date_filter_down_to_bill_scans(spark, awkward_dir):
    plan = get_query_plan(
        closing_report(Database.from_folders(spark, awkward_dir), CLOSING_DAY)
    )
    bill_scans = re.findall(r"bills\.parquet\]\nPushedFilters: (.*)", plan)
    assert bill_scans and all(
        "GreaterThanOrEqual(date_paid" in pushed_filters
        for pushed_filters in bill_scans
    )


def test_day_filter_prunes_archive_partitions(spark, awkward_dir):
    filtered_archive = close_orders_backfill(spark, awkward_dir).filter(
        "bill_day = DATE '2024-04-26'"
    )
    assert re.search(
        r"PartitionFilters: .*bill_day#\d+ = 2024-04-26",
        get_query_plan(filtered_archive),
    )


@pytest.mark.parametrize(
    "job",
    [
        open_orders,
        close_orders,
        bill_revenue_shares,
        bill_reconciliation,
        lambda spark, db: evaluate_pending_commands(db),
    ],
)
def test_large_table_plans_avoid_windows_python_udfs_and_nested_loop_joins(
    spark, awkward_dir, job
):
    plan = get_query_plan(job(spark, Database.from_folders(spark, awkward_dir)))
    assert not re.search("Window|EvalPython|MapInArrow|Cartesian|NestedLoop", plan)


def test_staged_row_validation_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir
):
    validated = check_staged_rows(
        db := Database.from_folders(spark, awkward_dir), db.staged_rows, STORED_TABLES
    )
    validated.toArrow()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(validated, "codegen")
                ),
            )
        )
        < 8000
    )
