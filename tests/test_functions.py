"""Edge-case tests for column expressions. The unusual input strings are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.one_by_one import format_audit_row
from tests.tables import collect_rows
from tillwork.functions.labels import format_percent
from tillwork.functions.literals import parse_literal
from tillwork.functions.money import discount_amount, line_gross, net_amount
from tillwork.functions.row_text import row_to_text, text_to_fields
from tillwork.functions.times import from_micros, seconds_between, to_micros


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+2": 2, " 007 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "two", "", "1.0", "1\n", "\t1", "٣"],
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1, "0" * 40 + "1": 1},
            [str(2**63), "1e3", "- 1"],
        ),
        (
            "decimal(5,4)",
            {
                "0.00005": Decimal("0.0001"),
                "-0.00005": Decimal("-0.0001"),
                "0." + "3" * 60: Decimal("0.3333"),
            },
            ["9.99995", "12,50", ".5", "5.", "NaN", "9" * 60],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 2:30": datetime(2024, 3, 10, 2, 30),
                "0001-01-01 00:00:01": datetime(1, 1, 1, 0, 0, 1),
            },
            [
                "2023-02-29 10:00",
                "2023-01-01 24:00",
                "2023-01-01 1:00:60",
                "2023-01-01",
                "0000-01-01 1:00",
            ],
        ),
        ("string", {" a ": " a ", "": ""}, []),
    ],
)
def test_parse_literal(spark, data_type, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    text_df = spark.createDataFrame(pa.table({"text": list(expected)}))
    assert (
        dict(
            collect_rows(
                text_df.withColumn("value", parse_literal(F.col("text"), data_type))
            )
        )
        == expected
    )


_FIELDS = st.none() | st.text(alphabet='a,()"\\ \n\t\x0b\xa0ё', max_size=6)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.tuples(_FIELDS, _FIELDS, _FIELDS), min_size=30, max_size=60))
def test_row_text_serialization_round_trips(spark, rows):
    rows = [*rows, ('\\"' * 50_000, "", "x")]
    df = spark.createDataFrame(pa.table(dict(zip("abc", zip(*rows)))))
    text = row_to_text([F.col(name) for name in "abc"])
    assert collect_rows(df.select(text, text_to_fields(text, 3))) == [
        (format_audit_row(row), list(row)) for row in rows
    ]


def test_malformed_row_text_parses_to_null(spark):
    malformed = [
        "",
        "(a)",
        "(a,b,c)",
        "(a,b",
        "(a,b) ",
        '("a,b)',
        '("a"x,b)',
        "(a b,c)",
        '("\\",b)',
        None,
    ]
    parsed_df = spark.createDataFrame(pa.table({"text": malformed})).select(
        text_to_fields(F.col("text"), 2)
    )
    assert collect_rows(parsed_df) == [(None,)] * len(malformed)


def test_time_functions_ignore_daylight_saving_and_round_down(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    year_one_ts = datetime(1, 1, 1, 0, 0, 0, 1)
    times = pa.table(
        {
            "start": [dst_gap_ts, year_one_ts],
            "end": [datetime(2024, 3, 10, 3, 30), datetime(1, 1, 1)],
        }
    )
    df = spark.createDataFrame(times, "start timestamp_ntz, end timestamp_ntz")
    result_df = df.select(
        from_micros(to_micros("start")), seconds_between("start", "end")
    )
    assert collect_rows(result_df) == [(dst_gap_ts, 3600), (year_one_ts, -1)]


def test_max_line_amount_keeps_full_precision(spark):
    line_df = spark.sql(
        "SELECT 9999999999.99 AS meal_cost, 2147483647 AS qty, CAST(0.3333 AS DECIMAL(5,4)) AS rate"
    )
    gross = Decimal("9999999999.99") * 2147483647
    amounts_df = line_df.select(
        discount_amount(line_gross(), F.col("rate")),
        net_amount(line_gross(), F.col("rate")),
    )
    assert collect_rows(amounts_df) == [
        (gross * Decimal("0.3333"), gross * Decimal("0.6667"))
    ]


def test_format_percent(spark):
    rates_df = spark.sql(
        "SELECT explode(array(0, 0.1, 0.0025, -0.05, 9.9999, NULL)) AS rate"
    )
    labels = [
        label
        for (label,) in collect_rows(rates_df.select(format_percent(F.col("rate"))))
    ]
    assert labels == ["0", "10.00", "0.25", "-5.00", "999.99", None]
