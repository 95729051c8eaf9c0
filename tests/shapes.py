"""Helpers for inspecting Spark query plans and partition skew."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
