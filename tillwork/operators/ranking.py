"""Global ranking, built as a lazy plan that can back a view.

Rows are counted per distinct key, and a running sum of the counts gives the rank, so any number of tied rows
takes one row in the window. For high-cardinality keys, a bucket expression ``band`` (such as the minute of a
timestamp) splits that sum in two: rows in preceding buckets, and preceding rows within the same bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.times import MICROS_PER_MINUTE, to_micros, floor_divide
from tillwork.operators.joins import isolated_lookup

Direction = Callable[[str], Column]


def minute_bucket(timestamp_col: str) -> Column:
    """Bucket a timestamp by minute."""
    return floor_divide(to_micros(timestamp_col), MICROS_PER_MINUTE)


def amount_bucket(amount_col: str) -> Column:
    """Bucket an amount by rounding down to a multiple of 1,000."""
    return F.floor(amount_col, F.lit(-3))


def with_rank(
    df: DataFrame,
    keys: Sequence[Column],
    rank_col: str,
    direction: Direction = F.asc_nulls_last,
    band: Column | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the partition that sort strictly earlier. Ties share a rank."""
    bucket_cols = {} if band is None else {"_band": band}
    sort_keys = {f"_key_{i}": key for i, key in enumerate(keys)}
    keyed_df = df.withColumns(bucket_cols | sort_keys)
    group_cols = [*partition_by, *bucket_cols]

    def count_preceding_rows(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
        ) - F.col("_rows")

    key_counts = keyed_df.groupBy(*group_cols, *sort_keys).agg(
        F.count("*").alias("_rows")
    )
    ranks = key_counts.withColumn(
        rank_col, count_preceding_rows(group_cols, sort_keys) + 1
    )
    if bucket_cols:
        bucket_sizes = key_counts.groupBy(*group_cols).agg(
            F.sum("_rows").alias("_rows")
        )
        offsets = bucket_sizes.select(
            *group_cols,
            count_preceding_rows(partition_by, bucket_cols).alias("_offset"),
        )
        ranks = isolated_lookup(ranks, offsets, group_cols, match_nulls=True)
        ranks = ranks.withColumn(rank_col, F.col(rank_col) + F.col("_offset"))
    join_keys = [*group_cols, *sort_keys]
    return isolated_lookup(
        keyed_df, ranks.select(*join_keys, rank_col), join_keys, match_nulls=True
    ).drop(*bucket_cols, *sort_keys)


def sorted_with_rank(
    df: DataFrame,
    keys: Sequence[Column],
    rank_col: str,
    direction: Direction = F.asc_nulls_last,
    band: Column | None = None,
) -> DataFrame:
    """Apply ``with_rank`` and sort by rank. Breaking ties by partition ID avoids skew when many rows share a rank."""
    return with_rank(df, keys, rank_col, direction, band).orderBy(
        rank_col, F.spark_partition_id()
    )
