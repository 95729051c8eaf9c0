"""The archive of daily closing reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import AMOUNT_TYPE, GROSS_TYPE
from tillwork.operators.joins import union_all
from tillwork.plans.reports.orders import closing_report
from tillwork.sources.database import Database, Source
from tillwork.sources.folders import Folder, Location
from tillwork.sources.runs import open_run

_ALL_DAYS = "all"
_SCHEMA = (
    f"order_id bigint, order_date timestamp_ntz, waiter_name string, gross {GROSS_TYPE}, "
    f"discount {AMOUNT_TYPE}, net {AMOUNT_TYPE}, day_revenue {AMOUNT_TYPE}, bill_day date"
)


class ClosingArchive:
    """Closing reports partitioned by day and stored as numbered versions such as ``000002_2024-04-26``.

    Each day is read from the latest version that covers it. A rebuild therefore replaces the day's rows atomically,
    even with an empty result, and previously reported figures are retained.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def rebuild(self, db: Database, day: date | None = None) -> None:
        """Recompute the report for one day, or all days, and publish it as a new version."""
        next_version = 1 + max(
            (int(name.partition("_")[0]) for name in self._folder.names()), default=0
        )
        version_folder = self._folder / f"{next_version:06d}_{day or _ALL_DAYS}"
        # Rebalance so that a small day is written as one file and a large one is split across tasks.
        version_folder.publish(
            closing_report(db, day)
            .hint("rebalance", "bill_day")
            .write.partitionBy("bill_day")
            .parquet
        )

    def read(self) -> DataFrame:
        """Read the current rows for all days. A filter on ``bill_day`` prunes other partitions."""
        dfs, superseded_days = [], []
        for name in reversed(self._folder.names()):
            dfs.append(
                (self._folder / name)
                .read(_SCHEMA)
                .filter(~F.col("bill_day").isin(superseded_days))
            )
            day_suffix = name.partition("_")[2]
            if day_suffix == _ALL_DAYS:
                break
            superseded_days.append(date.fromisoformat(day_suffix))
        if not dfs:
            raise FileNotFoundError(f"no closing reports in {self._folder.path}")
        return union_all(dfs).selectExpr("bill_day", "* EXCEPT (bill_day)")


def close_orders_backfill(
    spark: SparkSession,
    source: Source,
    out_dir: Location | None = None,
    day: date | None = None,
) -> DataFrame:
    """Rebuild the closing report of every day, or only of ``day``, in the archive ``closing_reports``.

    Returns the whole archive.
    """
    db, out = open_run(close_orders_backfill, spark, source, out_dir, incremental=True)
    archive = ClosingArchive(out / "closing_reports")
    archive.rebuild(db, day)
    return archive.read()
