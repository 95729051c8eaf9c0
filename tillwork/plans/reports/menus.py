"""Menu and discount card reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.labels import format_percent
from tillwork.operators.joins import lookup
from tillwork.operators.ranking import sorted_with_rank
from tillwork.plans.reports.headings import RUSSIAN_HEADINGS
from tillwork.sources.csv_files import read_csv, write_csv
from tillwork.sources.database import Source, open_database
from tillwork.sources.folders import Location
from tillwork.sources.runs import open_run


def menu(
    spark: SparkSession, source: Source, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Return every menu item with its current price, sorted by menu, category and meal name.

    Names sort by code point, or by another Spark ``collation`` such as ``ru``, with nulls last. ``sort_pos``
    records the sort position for consumers that do not preserve row order.
    """
    db = open_database(spark, source)
    placements = db.placements.selectExpr(
        "menu_l1 AS menu_l1_id", "meal AS meal_id", "menu_l2_name AS category"
    )
    menu_items = lookup(
        lookup(placements, db.menus, "menu_l1_id"), db.meals, "meal_id"
    ).selectExpr(
        "menu_l1_name AS menu_name", "category", "meal_name", "meal_cost AS price"
    )
    sort_keys = [
        F.collate(F.col(name), collation)
        for name in ("menu_name", "category", "meal_name")
    ]
    return sorted_with_rank(menu_items, sort_keys, "sort_pos")


def export_menu_localized(
    spark: SparkSession, source: Source, out_dir: Location | None = None
) -> DataFrame:
    """Export the menu to ``menu.csv`` for printing, with Russian column headings and collation.

    Returns the data read back from the CSV, with English column names.
    """
    db, out = open_run(export_menu_localized, spark, source, out_dir)
    menu_df = menu(spark, db, collation="ru")
    localized_df = menu_df.withColumnsRenamed(RUSSIAN_HEADINGS["menu"])
    csv_path = out / "menu.csv"
    write_csv(localized_df, csv_path)
    return (
        read_csv(csv_path, localized_df.schema)
        .toDF(*menu_df.columns)
        .orderBy("sort_pos")
    )


def discounts_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return discount cards with a non-zero, non-null rate, formatted as a label such as ``7.50 %``."""
    rate = F.col("discount_sum")
    discounts = open_database(spark, source).discounts.filter(rate != 0)
    return discounts.select(
        F.concat(format_percent(rate), F.lit(" %")).alias("discount_label"),
        "discount_name",
    )
