"""On-demand closing reports for any day, for SQL sessions that share only the catalog."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import union_all
from tillwork.plans.loading.catalog import create_tables, default_namespace
from tillwork.plans.reports.headings import RUSSIAN_HEADINGS
from tillwork.plans.reports.lasting import install_closing_function
from tillwork.plans.reports.orders import CLOSING_DAY
from tillwork.sources.database import Source
from tillwork.sources.folders import Location
from tillwork.sources.layouts import partition_by_bill_day
from tillwork.sources.runs import open_run
from tillwork.sources.schema import (
    BILLS,
    DISCOUNTS,
    EMPLOYEES,
    LINES,
    MEALS,
    ORDERS,
    POSITIONS,
)
from tillwork.sources.scratch import ScratchFolder

_CLOSING_TABLES = (ORDERS, LINES, BILLS, EMPLOYEES, POSITIONS, MEALS, DISCOUNTS)


def serve_closing_on_demand(
    spark: SparkSession,
    source: Source,
    day: date = CLOSING_DAY,
    out_dir: Location | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Install the closing report as a SQL table function with Russian headings, and query it for three days.

    Bills are partitioned by day, so each call scans one partition. Existing tables in the namespace are unchanged.
    Two new sessions then alternate: ``first`` queries the day before ``day``, ``second`` queries ``day``, and
    ``first`` queries the same date a year earlier. Returns the results, tagged with ``reader`` and ``report_day``.
    """
    db, out = open_run(
        serve_closing_on_demand, spark, source, out_dir, incremental=True
    )
    namespace = namespace or default_namespace(out)
    create_tables(db, out, namespace, _CLOSING_TABLES, {BILLS: partition_by_bill_day()})
    headings = RUSSIAN_HEADINGS["close_orders"]
    function_name = install_closing_function(spark, namespace, db.rules, headings)

    sessions = {"first": spark.newSession(), "second": spark.newSession()}
    scratch_dir = ScratchFolder(spark)
    prior_year_day = date(day.year - 1, day.month, 1) + timedelta(day.day - 1)

    def query_report(reader: str, report_day: date) -> DataFrame:
        report = sessions[reader].sql(
            f"SELECT * FROM {function_name}(DATE '{report_day}')"
        )
        english_columns = (
            F.col(heading).alias(name) for name, heading in headings.items()
        )
        tagged_report = report.select(
            F.lit(reader).alias("reader"),
            F.lit(report_day).alias("report_day"),
            *english_columns,
        )
        return (scratch_dir / str(report_day)).write(tagged_report)

    return union_all(
        [
            query_report("first", day - timedelta(1)),
            query_report("second", day),
            query_report("first", prior_year_day),
        ]
    )
