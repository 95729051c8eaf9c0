"""Tests for strict integrity checks and for quarantining the rows that violate them."""

import pytest

from tests.tables import collect_row_counts, bistro, staged, written
from tillwork import Database
from tillwork.operators.constraints import ConstraintViolation
from tillwork.plans.integrity import checks
from tillwork.plans.integrity.repair import quarantine_violations
from tillwork.sources.schema import STORED_TABLES


@pytest.mark.parametrize(
    ("check", "fault"),
    [
        (
            checks.primary_key_violations,
            {"staged_rows": [staged(1, "meals", meal_id="01")]},
        ),
        (
            checks.unique_violations,
            {"staged_rows": [staged(1, "meals", meal_name="Soup")]},
        ),
        (
            checks.not_null_violations,
            {"staged_rows": [staged(1, "meals", meal_name="Pie")]},
        ),
        (checks.foreign_key_violations, {"orders_details": [(7, 99, 1)]}),
    ],
)
def test_strict_checks_raise_only_on_a_violation(spark, check, fault):
    check(spark, bistro(spark), strict=True)
    with pytest.raises(ConstraintViolation):
        check(spark, bistro(spark, **fault), strict=True)


def test_repaired_tables_pass_checks_without_data_loss(spark, awkward_dir, tmp_path):
    quarantine_violations(spark, awkward_dir, tmp_path)
    before = Database.from_folders(spark, awkward_dir)
    after = Database.from_folders(spark, tmp_path).replace(
        staged_rows=before.staged_rows.limit(0)
    )
    checks.foreign_key_violations(spark, after, strict=True)
    checks.unique_violations(spark, after, strict=True)
    for table in STORED_TABLES:
        quarantined_df = written(spark, tmp_path, f"{table.name}_quarantine").drop(
            "broken"
        )
        assert collect_row_counts(after[table]) + collect_row_counts(
            quarantined_df
        ) == collect_row_counts(before[table])
