"""Persistent report views in a catalog namespace, available to any later SQL session.

A catalog stores a view as SQL text, so the reports are reimplemented here in Spark SQL. The views are not
materialized. ``close_orders`` uses the most recently set day in ``business_days``. A session that has already
read a table needs ``REFRESH TABLE`` to see rows added by another session, including a new business day. The
table function ``close_orders_on`` avoids ``business_days`` by taking the day as an argument.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.literals import quote_identifier, sql_text
from tillwork.functions.money import AMOUNT_TYPE, GROSS_TYPE
from tillwork.operators.joins import union_all
from tillwork.plans.loading.catalog import create_tables, default_namespace
from tillwork.plans.reports.headings import HEADINGS
from tillwork.rules import Rules
from tillwork.sources.database import Source
from tillwork.sources.folders import Location
from tillwork.sources.layouts import partition_by_bill_day
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    ARCHIVED_REVENUE,
    BILLS,
    FRAUDS,
    STORED_TABLES,
    TIME_SHEET,
)

# Maps each report to its monetary column, if any.
REPORT_AMOUNTS = {
    "menu": "price",
    "open_orders": "net",
    "close_orders": "net",
    "discounts_view": None,
    "employee_sheet": None,
    "staff_rating": "revenue",
    "staff_fraud": None,
}

_REPORTED_TABLES = (
    *(table for table in STORED_TABLES if table is not TIME_SHEET),
    FRAUDS,
    ARCHIVED_REVENUE,
)
_CLOSING_COLUMNS = {
    "order_id": "bigint",
    "order_date": "timestamp_ntz",
    "waiter_name": "string",
    "gross": GROSS_TYPE,
    "discount": AMOUNT_TYPE,
    "net": AMOUNT_TYPE,
    "day_revenue": AMOUNT_TYPE,
}
_FULL_NAME_SQL = "concat(secondname, ' ', firstname, ' ', middlename)"
_PERCENT_SQL = "if(discount_sum = 0, '0', CAST(CAST(discount_sum * 100 AS DECIMAL(7,2)) AS STRING))"


def install_reports(
    spark: SparkSession,
    source: Source,
    day: date,
    out_dir: Location | None = None,
    namespace: str | None = None,
    headings: str = "english",
    bills_by_day: bool = False,
) -> DataFrame:
    """Create the seven persistent report views and ``close_orders_on``, and set the business day to ``day``.

    Tables missing from the namespace are copied to ``out_dir`` and registered; existing tables are unchanged.
    With ``bills_by_day``, a closing report scans only that day's bills partition. Existing views are replaced,
    using ``english`` or ``russian`` column headings. Returns each report's row count and total amount.
    """
    if headings not in HEADINGS:
        raise ValueError(f"headings must be one of {', '.join(HEADINGS)}")
    db, out = open_run(install_reports, spark, source, out_dir, incremental=True)
    namespace = namespace or default_namespace(out)
    create_tables(
        db,
        out,
        namespace,
        _REPORTED_TABLES,
        {BILLS: partition_by_bill_day()} if bills_by_day else None,
    )
    business_days_dir = out.absolute().table("business_days").create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(namespace)}.business_days (revision bigint, day date) "
        f"USING parquet LOCATION {sql_text(business_days_dir.path)}"
    )
    set_business_day(spark, namespace, day)
    for name, query in build_view_queries(
        quote_identifier(namespace), db.rules, _dated_bills_query(spark, namespace)
    ).items():
        column_mapping = HEADINGS[headings].get(name, {})
        columns = ", ".join(
            f"`{column_mapping.get(column, column)}`"
            for column in spark.sql(query).columns
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(namespace)}.{name} ({columns}) AS {query}"
        )
    install_closing_function(
        spark, namespace, db.rules, HEADINGS[headings].get("close_orders", {})
    )
    return compute_report_totals(spark, namespace)


def install_closing_function(
    spark: SparkSession, namespace: str, rules: Rules, headings: Mapping[str, str]
) -> str:
    """Create or replace the closing report table function ``close_orders_on(day)`` in ``namespace``.

    Spark SQL does not support namespace-qualified table function calls, so the function is also registered in
    ``default``, prefixed with the namespace, for sessions that have not selected one. Returns the prefixed name.
    """
    columns = ", ".join(
        f"`{headings.get(name, name)}` {data_type}"
        for name, data_type in _CLOSING_COLUMNS.items()
    )
    query = _closing_query(
        quote_identifier(namespace), rules, _dated_bills_query(spark, namespace)
    )
    prefixed_name = f"{namespace.rpartition('.')[2]}_close_orders_on"
    for name in (f"{namespace}.close_orders_on", f"default.{prefixed_name}"):
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {quote_identifier(name)}(report_day DATE) RETURNS TABLE ({columns}) "
            f"RETURN {query} AND bill_day = report_day"
        )
    return prefixed_name


def set_business_day(spark: SparkSession, namespace: str, day: date) -> None:
    """Set the day for ``close_orders`` by appending a revision. Preserves history and does not redefine any view."""
    table = f"{namespace}.business_days"
    spark.catalog.refreshTable(table)
    spark.table(table).agg(
        F.coalesce(F.max("revision"), F.lit(0)) + 1, F.lit(day)
    ).write.insertInto(table)


def append_audit_rows(namespace: str, audit_df: DataFrame) -> None:
    """Idempotently append ``audit_df`` to the namespace's audit table, skipping IDs that already exist."""
    spark = audit_df.sparkSession
    table = f"{namespace}.{FRAUDS.name}"
    spark.catalog.refreshTable(table)
    audit_df.join(spark.table(table), FRAUDS.key, "left_anti").select(
        *FRAUDS.columns
    ).write.insertInto(table)


def compute_report_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Refresh the underlying tables and return the ``row_count`` and ``amount`` of each installed ``report``."""
    for table in (*(table.name for table in _REPORTED_TABLES), "business_days"):
        spark.catalog.refreshTable(f"{namespace}.{table}")

    def aggregate_report(name: str, amount_col: str | None) -> DataFrame:
        heading_to_column = {
            heading: column
            for mappings in HEADINGS.values()
            for column, heading in mappings.get(name, {}).items()
        }
        report = spark.table(f"{namespace}.{name}").withColumnsRenamed(
            heading_to_column
        )
        return report.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"sum(CAST({amount_col or 'NULL'} AS {AMOUNT_TYPE})) AS amount",
        )

    return union_all(
        aggregate_report(name, amount_col)
        for name, amount_col in REPORT_AMOUNTS.items()
    )


def build_view_queries(db: str, rules: Rules, dated_bills_sql: str) -> dict[str, str]:
    """Build each view's SQL for namespace ``db``. No view depends on another, so each can have its own headings."""
    business_day_sql = f"(SELECT max_by(day, revision) FROM {db}.business_days)"
    return {
        "employee_sheet": _staff_query(db),
        "discounts_view": f"""
            SELECT concat({_PERCENT_SQL}, ' %') AS discount_label, discount_name
            FROM {db}.discounts WHERE discount_sum != 0""",
        "menu": _ranked_query(
            f"""
            SELECT menu_l1_name AS menu_name, menu_l2_name AS category, meal_name, meal_cost AS price
            FROM {db}.menu_level2 JOIN {db}.menu_level1 ON menu_l1_id = menu_l1 JOIN {db}.meals ON meal_id = meal""",
            ["menu_name", "category", "meal_name"],
            band="menu_name",
        ),
        "open_orders": f"""
            SELECT DISTINCT order_id, order_date, full_name AS waiter_name,
                   concat({_PERCENT_SQL}, {sql_text(rules.discount_infix)}, discount_name) AS discount_label,
                   meal_name, qty, CAST(meal_cost * qty * (1 - discount_sum) AS {AMOUNT_TYPE}) AS net
            FROM {db}.guest_orders
            JOIN ({_staff_query(db)}) ON employee_id = waiter
            JOIN {db}.discounts ON discount_id = discount
            JOIN {db}.orders_details USING (order_id)
            JOIN {db}.meals USING (meal_id)
            WHERE status = {sql_text(rules.open_status)}""",
        "close_orders": _closing_query(
            db,
            rules,
            f"(SELECT * FROM {dated_bills_sql} WHERE bill_day = {business_day_sql})",
        ),
        "staff_rating": _ranked_query(
            f"""
            SELECT DISTINCT revenue, {_FULL_NAME_SQL} AS full_name
            FROM (
                SELECT waiter, sum(paid_amount) AS revenue
                FROM (
                    SELECT waiter, paid_amount FROM {db}.bills JOIN {db}.guest_orders USING (order_id)
                    UNION ALL SELECT waiter, revenue FROM {db}.archived_revenue
                )
                GROUP BY waiter
            )
            JOIN {db}.employees ON employee_id = waiter""",
            ["revenue"],
            band="floor(revenue, -3)",
            direction="DESC NULLS FIRST",
        ),
        "staff_fraud": _ranked_query(
            f"SELECT date_action AS action_time, fraud_user AS actor, action_text FROM {db}.frauds",
            ["action_time"],
            band="CAST(action_time - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL MINUTE)",
        ),
    }


def _dated_bills_query(spark: SparkSession, namespace: str) -> str:
    """Return a SQL relation for bills with ``bill_day``, using the partition column if there is one."""
    bills_table = f"{quote_identifier(namespace)}.bills"
    if "bill_day" in spark.table(bills_table).columns:
        return bills_table
    return f"(SELECT *, CAST(date_paid AS DATE) AS bill_day FROM {bills_table})"


def _staff_query(db: str) -> str:
    return f"""
        SELECT employee_id, {_FULL_NAME_SQL} AS full_name, title_name AS title
        FROM {db}.employees JOIN {db}.positions ON title_id = job_title"""


def _closing_query(db: str, rules: Rules, bills_sql: str) -> str:
    """Build the closing report SQL over ``bills_sql``. A ``bill_day`` predicate is pushed down to both bills scans."""
    return f"""
        SELECT order_id, order_date, full_name AS waiter_name, gross,
               CAST(gross * discount_sum AS {AMOUNT_TYPE}) AS discount,
               CAST(gross * (1 - discount_sum) AS {AMOUNT_TYPE}) AS net,
               day_revenue
        FROM (
            SELECT bill_day, order_id, CAST(sum(meal_cost * qty) AS {GROSS_TYPE}) AS gross
            FROM (SELECT DISTINCT bill_day, order_id FROM {bills_sql})
            JOIN {db}.orders_details USING (order_id)
            JOIN {db}.meals USING (meal_id)
            GROUP BY bill_day, order_id
        )
        JOIN {db}.guest_orders AS orders USING (order_id)
        JOIN (SELECT bill_day, sum(paid_amount) AS day_revenue FROM {bills_sql} GROUP BY bill_day) USING (bill_day)
        JOIN ({_staff_query(db)}) ON employee_id = waiter
        JOIN {db}.discounts ON discount_id = orders.discount
        WHERE status = {sql_text(rules.billed_status)}"""


def _ranked_query(
    source_query: str, keys: list[str], band: str, direction: str = "ASC NULLS LAST"
) -> str:
    """Sort ``source_query`` by ``keys`` and add ``sort_pos``. This is the SQL equivalent of ``sorted_with_rank``."""
    keys_sql = ", ".join(keys)
    order_by_sql = ", ".join(f"{key} {direction}" for key in keys)
    return f"""
        WITH entries AS ({source_query}),
        counts AS (SELECT {keys_sql}, {band} AS band, count(*) AS n FROM entries GROUP BY {keys_sql}),
        bands AS (
            SELECT band, sum(sum(n)) OVER (ORDER BY band {direction}) - sum(n) AS earlier FROM counts GROUP BY band
        ),
        places AS (SELECT *, sum(n) OVER (PARTITION BY band ORDER BY {order_by_sql}) - n AS earlier FROM counts)
        SELECT entries.*, bands.earlier + places.earlier + 1 AS sort_pos
        FROM places
        JOIN bands ON bands.band <=> places.band
        JOIN entries ON {" AND ".join(f"entries.{key} <=> places.{key}" for key in keys)}
        ORDER BY sort_pos"""
