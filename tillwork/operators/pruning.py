"""Filters that use a smaller table's keys to prune a large table's rows from scans and shuffles."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.times import to_micros

_NUM_RANGES = 16
_BITMAP_WORDS = 1 << 20


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few literal ranges covering all values of a numeric or time ``column`` in ``df``.

    With a single range, one late-arriving row or outlier id would widen the filter to everything in between.
    """
    data_type = dict(df.dtypes)[column]
    numeric_value = (
        to_micros(column) if data_type == "timestamp_ntz" else F.col(column)
    ).cast("double")
    min_value, max_value = (
        df.agg(agg_fn(numeric_value)).scalar() for agg_fn in (F.min, F.max)
    )
    bound_exprs = (agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
    ranges = (
        df.dropna(subset=[column])
        .groupBy(F.width_bucket(numeric_value, min_value, max_value, _NUM_RANGES))
        .agg(*bound_exprs)
    )
    predicates = (
        f"`{column}` BETWEEN '{low}'::{data_type} AND '{high}'::{data_type}"
        for _, low, high in ranges.collect()
    )
    return reduce(or_, map(F.expr, predicates), F.lit(False))


def prefilter_by_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose integer ``column`` may be in ``keys``, without shuffling ``df``.

    The keys are broadcast as a bounded-size bitmap in which distant keys can collide. An exact join must
    follow to remove false positives, and the filter becomes less selective as the bitmap fills up.
    """
    return _join_bitmap(df, keys, column, "left_semi")


def transform_prefiltered(
    df: DataFrame,
    keys: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that only affects rows matching ``keys``. Most other rows bypass it and its shuffles."""
    return _join_bitmap(df, keys, column, "left_anti").unionByName(
        transform(prefilter_by_keys(df, keys, column))
    )


def _join_bitmap(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    key_sql = f"bigint(`{column}`)"
    # Adjacent keys share a word, so dense ids stay compact. The hash separates keys a multiple of the bitmap size apart.
    word_idx = F.expr(
        f"(shiftright({key_sql}, 6) ^ xxhash64({key_sql} div {64 * _BITMAP_WORDS})) & {_BITMAP_WORDS - 1}"
    )
    bit_mask = F.expr(f"shiftleft(1L, int({key_sql} & 63))")
    bitmap = keys.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )
