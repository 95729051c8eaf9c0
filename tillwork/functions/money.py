"""Exact money arithmetic. Prices have scale 2 and rates scale 4, so scale 6 holds their product without rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_TYPE = "decimal(38,2)"
AMOUNT_TYPE = "decimal(38,6)"


def line_gross(qty_col: str = "qty") -> Column:
    """Return the gross line amount: the meal's current price times ``qty_col``."""
    return F.col("meal_cost") * F.col(qty_col)


def discount_amount(gross: Column, rate: Column) -> Column:
    """Return the discount on ``gross`` at ``rate``, or null if either is null."""
    return (gross * rate).cast(AMOUNT_TYPE)


def net_amount(gross: Column, rate: Column) -> Column:
    """Return ``gross`` after applying the discount ``rate``, or null if either is null."""
    return (gross * (1 - rate)).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal division rounding. Return null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
