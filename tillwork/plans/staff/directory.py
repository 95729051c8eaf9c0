"""Lookups for employee names and positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.labels import full_name
from tillwork.operators.joins import lookup
from tillwork.sources.database import Database


def get_employee_names(db: Database) -> DataFrame:
    """Return ``employee_id`` and ``full_name`` for all employees, including those without a position."""
    return db.employees.select("employee_id", full_name().alias("full_name"))


def join_staff_to_positions(db: Database, how: str = "inner") -> DataFrame:
    """Join employees to their positions. A ``left`` join keeps employees without a position."""
    employees = db.employees.select(
        "employee_id",
        full_name().alias("full_name"),
        F.col("job_title").alias("title_id"),
    )
    return lookup(employees, db.positions, "title_id", how)


def servers(db: Database) -> DataFrame:
    """Return the ``employee_id`` of each employee whose job title allows them to take orders."""
    return (
        join_staff_to_positions(db)
        .filter(F.col("title_name").isin(*db.rules.server_titles))
        .select("employee_id")
    )
