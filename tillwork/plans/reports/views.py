"""Reports as session-scoped temporary views over tables from any source."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork.plans.reports.menus import discounts_view, menu
from tillwork.plans.reports.orders import CLOSING_DAY, closing_report, open_orders
from tillwork.plans.reports.staff import (
    employee_sheet,
    fraud_report,
    get_pending_attempts,
    staff_rating,
)
from tillwork.sources.database import Database, Source, open_database
from tillwork.sources.schema import FRAUDS, STORED_TABLES

_ORDERS_BY_TITLE = """
    SELECT title,
           count(*) AS staff_count,
           sum(open_count) AS open_count,
           sum(billed_count) AS billed_count,
           sum(order_count - open_count - billed_count) AS other_count
    FROM (
        SELECT waiter,
               count(*) AS order_count,
               count_if(status = :open) AS open_count,
               count_if(status = :billed) AS billed_count
        FROM guest_orders
        GROUP BY waiter
    )
    JOIN employee_sheet ON employee_id = waiter
    GROUP BY title
"""


def register_views(
    db: Database,
    day: date,
    headings: Mapping[str, dict[str, str]] | None = None,
    pending: bool = True,
) -> None:
    """Create or replace temporary views for the tables and the seven reports.

    The views are not materialized. ``day`` sets the date for ``close_orders``, and ``headings`` renames each
    report's columns. If ``pending`` is false, ``staff_fraud`` reads only the audit table and needs no command feed.
    """
    reports = {
        "menu": menu(db.spark, db),
        "open_orders": open_orders(db.spark, db),
        "close_orders": closing_report(db, day).drop("bill_day"),
        "discounts_view": discounts_view(db.spark, db),
        "employee_sheet": employee_sheet(db.spark, db),
        "staff_rating": staff_rating(db.spark, db),
        "staff_fraud": fraud_report(db, get_pending_attempts(db) if pending else None),
    }
    for name, report in reports.items():
        report.withColumnsRenamed(
            (headings or {}).get(name, {})
        ).createOrReplaceTempView(name)
    for table in (*STORED_TABLES, FRAUDS):
        db[table].createOrReplaceTempView(table.name)


def publish_report_views(
    spark: SparkSession, source: Source, day: date = CLOSING_DAY
) -> DataFrame:
    """Publish the reports as temporary views that SQL users can query and join to the tables.

    Returns an example join against ``employee_sheet``: staff and order counts per job title.
    """
    db = open_database(spark, source)
    register_views(db, day)
    return spark.sql(
        _ORDERS_BY_TITLE,
        args={"open": db.rules.open_status, "billed": db.rules.billed_status},
    )
