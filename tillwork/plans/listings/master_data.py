"""Master data extracts for meals, discount cards and staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.labels import format_percent
from tillwork.functions.literals import parse_literal
from tillwork.operators.joins import lookup
from tillwork.plans.loading.staged import literal, get_well_formed_rows
from tillwork.plans.reports.headings import RUSSIAN_HEADINGS
from tillwork.plans.staff.directory import get_employee_names, join_staff_to_positions
from tillwork.sources.database import Source, open_database
from tillwork.sources.schema import TIME, TIME_SHEET


def price_list_localized(spark: SparkSession, source: Source) -> DataFrame:
    """Return every meal and its price with Russian column headings, including meals not on a menu."""
    prices = open_database(spark, source).meals.selectExpr(
        "meal_name", "meal_cost AS price"
    )
    return prices.withColumnsRenamed(RUSSIAN_HEADINGS["menu"])


def dish_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each placement of a known meal in a known menu, with the IDs needed to edit it."""
    db = open_database(spark, source)
    placements = db.placements.selectExpr(
        "menu_l2_id", "menu_l1 AS menu_l1_id", "meal AS meal_id"
    )
    return lookup(
        lookup(placements, db.menus, "menu_l1_id"),
        db.meals.drop("meal_cost"),
        "meal_id",
    )


def card_percentages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each discount card with its rate formatted as a percentage, as in the reports."""
    discounts = open_database(spark, source).discounts
    return discounts.select(
        "discount_id",
        "discount_name",
        format_percent(F.col("discount_sum")).alias("percentage"),
    )


def staff_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return every employee's full name, including those excluded from the directory for having no position."""
    return get_employee_names(open_database(spark, source))


def staff_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the title, salary and standard daily hours of each employee who has a position."""
    staff = join_staff_to_positions(open_database(spark, source))
    return staff.select("employee_id", "title_name", "title_salary", "work_hours")


def order_taking_rights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's permission to take orders: ``allowed``, ``wrong_role`` or ``no_title``."""
    db = open_database(spark, source)
    is_server = F.col("title_name").isin(*db.rules.server_titles)
    permission = (
        F.when(is_server, "allowed")
        .when(~is_server, "wrong_role")
        .otherwise("no_title")
    )
    return join_staff_to_positions(db, "left").select(
        "employee_id", permission.alias("permission")
    )


def staged_shift_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged shift's raw and parsed start time, to identify time clocks that send unparseable values."""
    shifts = get_well_formed_rows(open_database(spark, source), [TIME_SHEET])
    raw_starts = shifts.select(
        "row_no", literal("time_start").alias("written")
    ).distinct()
    return raw_starts.withColumn("time_start", parse_literal(F.col("written"), TIME))
