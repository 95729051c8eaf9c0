"""Formatting of names and discount rates for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate an employee's surname, first name and middle name without trimming; null if any part is null."""
    return F.concat("secondname", F.lit(" "), "firstname", F.lit(" "), "middlename")


def format_percent(rate: Column) -> Column:
    """Format a rate as a percentage with two decimal places (``7.50``), or as ``0`` if it is zero."""
    return F.when(rate == 0, "0").otherwise(
        (rate * 100).cast("decimal(7,2)").cast("string")
    )
