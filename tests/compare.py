"""Helpers for comparing a job's result with its SQL equivalent."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillwork.jobs import load_equivalent_sql, expand_subqueries
from tillwork.sources.schema import INPUT_TABLES


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL with in-process DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def expected_table(name: str, data_dir: Path | str) -> pa.Table:
    """Run the reference query ``name``, using the test SQL file if it exists and the job's SQL equivalent if not."""
    path = Path(__file__).with_name("sql") / f"{name}.sql"
    return run_sql(
        (
            expand_subqueries(path.read_text("utf-8"))
            if path.exists()
            else load_equivalent_sql(name)
        ),
        data_dir,
    )


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for (exact, floats), (expected_exact, expected_floats) in zip(
        _sorted_rows(actual), _sorted_rows(expected)
    ):
        assert exact == expected_exact
        assert floats == expected_floats or floats == pytest.approx(
            expected_floats, rel=1e-9, abs=1e-12
        ), exact


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple[list, list]]:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    rows = (
        ([row[name] for name in exact_cols], [row[name] for name in float_cols])
        for row in table.to_pylist()
    )
    return sorted(rows, key=lambda row: repr(row[0]))
