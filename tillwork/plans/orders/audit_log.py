"""Audit log of attempts to modify frozen orders, recording the user, timestamp and attempted values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.row_text import row_to_text
from tillwork.operators.mutations import append_rows
from tillwork.operators.ordering import max_key, number_rows
from tillwork.rules import Rules
from tillwork.sources.database import Database
from tillwork.sources.schema import ORDERS


def audit_text(rules: Rules) -> Column:
    """Build the audit message from a row's order columns."""
    return F.concat(
        F.lit(rules.audit_prefix), row_to_text([F.col(name) for name in ORDERS.columns])
    )


def as_audit_entries(db: Database, attempts: DataFrame) -> DataFrame:
    """Add the audit table's non-key columns to attempted order rows, which must have ``actor`` and ``ts``."""
    return attempts.withColumns(
        {
            "fraud_user": F.col("actor"),
            "date_action": F.col("ts"),
            "action_text": audit_text(db.rules),
        }
    )


def numbered_audit_entries(
    db: Database, attempts: DataFrame, after: Column
) -> DataFrame:
    """Apply ``as_audit_entries`` and assign sequential ids in ``seq`` order, starting at ``after + 1``."""
    projected = attempts.select("seq", "ts", "actor", *ORDERS.columns)
    return as_audit_entries(db, number_rows(projected, ["seq"], "fraud_id", after))


def build_audit_rows(db: Database, attempts: DataFrame) -> DataFrame:
    """Build the new audit table rows for ``attempts``."""
    return numbered_audit_entries(db, attempts, max_key(db.frauds, "fraud_id"))


def append_to_audit_log(db: Database, attempts: DataFrame) -> DataFrame:
    """Return the audit table with entries for ``attempts`` appended."""
    return append_rows(db.frauds, build_audit_rows(db, attempts))
