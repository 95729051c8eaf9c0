"""Year-end close: moves settled orders from the live tables to an archive partitioned by month."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.times import truncate_to_month
from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.mutations import delete_keys
from tillwork.plans.orders.billing import bill_totals
from tillwork.plans.orders.succession import cascading
from tillwork.sources.changes import Change, patch_option, write_changes
from tillwork.sources.counters import (
    to_counter_rows,
    to_key_row,
    update_counters,
    get_last_allocated_id,
)
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    ARCHIVED_REVENUE,
    BILLS,
    ID_COUNTERS,
    LINES,
    ORDERS,
    TIME,
    Table,
)
from tillwork.sources.scratch import materialize

# Default cutoff for Python callers. It is not read from the clock, so a rerun moves the same rows.
YEAR_END = datetime(2024, 1, 1)

_ARCHIVED_TABLES = (ORDERS, LINES, BILLS)


def get_settled_orders(db: Database, cutoff: datetime) -> DataFrame:
    """Return the billed orders that have at least one bill and whose bills are all dated before ``cutoff``.

    Each includes its ``waiter``, ``bill_count``, ``revenue`` and the ``archive_month`` of its latest bill.
    """
    bill_summary = db.bills.groupBy("order_id").agg(
        F.count("*").alias("bill_count"),
        F.sum("paid_amount").alias("revenue"),
        F.when(F.count("date_paid") == F.count("*"), F.max("date_paid")).alias(
            "settled_at"
        ),
    )
    before_cutoff = bill_summary.filter(
        F.col("settled_at") < F.lit(cutoff.isoformat()).cast(TIME)
    )
    settled = db.orders.filter(db.rules.is_billed()).join(before_cutoff, "order_id")
    return settled.select(
        "order_id",
        *ARCHIVED_REVENUE.columns,
        truncate_to_month("settled_at").alias("archive_month"),
    )


def archive_settled_orders(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    cutoff: datetime = YEAR_END,
    patch: bool = False,
) -> DataFrame:
    """Move the orders that were settled before ``cutoff`` into an archive, with all their lines and bills.

    Writes the three live tables without those rows, and the rows to ``archived_<table>``, partitioned by
    ``archive_month``. ``archived_revenue`` carries each waiter's totals forward, so the staff rating is unchanged, and
    ``id_counters`` prevents archived ids from being reallocated. For a later cutoff, run on the input and this
    output, into a new folder. Returns row counts and revenue per month and waiter; live rows have a null month.

    A ``patch`` skips files that contain no settled order. It is committed after the archive, and updates revenue
    and bills atomically, so the rating stays correct even while the job is running or after it is interrupted.
    """
    db, out = open_run(
        archive_settled_orders,
        spark,
        source,
        out_dir,
        options=(cutoff, *patch_option(patch)),
    )
    settled = materialize(get_settled_orders(db, cutoff))
    order_months = settled.select("order_id", "archive_month")

    def select_rows_to_archive(df: DataFrame) -> DataFrame:
        # Rebalance so that a small month is written as one file and a large one is split across tasks.
        return isolated_lookup(df, order_months, "order_id").hint(
            "rebalance", "archive_month"
        )

    last_order = to_key_row(db, ORDERS, get_last_allocated_id(db, ORDERS))
    tables = {
        **{
            f"archived_{table.name}": select_rows_to_archive(db[table])
            for table in _ARCHIVED_TABLES
        },
        ID_COUNTERS.name: update_counters(
            db, to_counter_rows(ORDERS, last_order), to_counter_rows(BILLS, db.bills)
        ),
    }
    written = out.write_tables(tables, partition_by=["archive_month"])
    deletes = cascading(
        db, order_months, partial(delete_keys, keys=order_months, key="order_id")
    )
    changes = {
        **deletes,
        BILLS: deletes[ORDERS],
        ARCHIVED_REVENUE: _carry_forward_totals(db, settled),
    }
    written |= write_changes(db, out, changes, patch)
    orders, lines, bills = (
        union_all([written[f"archived_{t.name}"], written[t.name]])
        for t in _ARCHIVED_TABLES
    )
    return _summarize_archive(orders, lines, bills)


def read_archive(
    spark: SparkSession,
    table: Table,
    folders: Sequence[Location],
    month: date | None = None,
) -> DataFrame:
    """Read the archived rows of ``table`` from the output ``folders``. Passing ``month`` prunes other partitions."""
    table_folders = (
        Folder(spark, folder).table(f"archived_{table.name}") for folder in folders
    )
    df = union_all(
        table_folder.read(f"{table.ddl}, archive_month date")
        for table_folder in table_folders
    )
    return (
        df
        if month is None
        else df.filter(F.col("archive_month") == month.replace(day=1))
    )


def _carry_forward_totals(db: Database, settled: DataFrame) -> Change:
    """Build a change that replaces all archived waiter totals with totals that include ``settled``."""
    by_waiter = union_all([db.archived_revenue, settled]).groupBy("waiter")
    totals = by_waiter.agg(
        F.sum("bill_count").alias("bill_count"), F.sum("revenue").alias("revenue")
    )
    return Change(
        totals, db.archived_revenue.select("waiter"), lambda existing: existing.limit(0)
    )


def _summarize_archive(
    orders: DataFrame, lines: DataFrame, bills: DataFrame
) -> DataFrame:
    group_keys = ["archive_month", "order_id"]
    order_totals = union_all(
        [
            lines.groupBy(*group_keys).agg(F.count("*").alias("line_count")),
            bill_totals(bills, "archive_month"),
        ]
    )
    totals_with_waiter = lookup(
        order_totals, orders.select("order_id", "waiter"), "order_id", "left"
    )
    count_columns = ["order_count", "line_count", "bill_count"]
    return (
        union_all([orders.withColumn("order_count", F.lit(1)), totals_with_waiter])
        .groupBy("archive_month", "waiter")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum("paid_total").alias("revenue"),
        )
        .fillna(0, count_columns)
    )
