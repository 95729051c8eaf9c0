"""Run Python functions over Arrow batches, for the few operations that built-in expressions cannot express."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]


def pickle_by_value(func: Callable) -> Callable:
    """Register this package for pickling by value, so executors do not need it installed, and return ``func``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    return func


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    return df.mapInArrow(pickle_by_value(func), schema)
