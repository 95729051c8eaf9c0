"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, keeping the join key columns of ``rows``.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, provided the join shuffles both sides itself.
    """
    return _join(rows, table, on, how, match_nulls, isolated=False)


def isolated_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Like ``lookup``, for a possibly skewed key that one side has just been aggregated or joined on.

    A plain join would reuse that side's shuffle, which prevents AQE from splitting skewed partitions. To force
    its own shuffle, this join also compares a key tagged for this table, which no adjacent operator partitions by.
    """
    return _join(rows, table, on, how, match_nulls, isolated=True)


def flag_key_exists(
    rows: DataFrame,
    column: str,
    keys: DataFrame,
    flag_col: str,
    row_id: str | None = None,
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` is in ``keys``, a single-column DataFrame of distinct ids.

    If the column is mostly null, pass ``row_id``. Rows with a null key are then partitioned by that id
    instead of all being shuffled to one partition.
    """
    # Tagging the ids isolates the join's shuffles, and a single bigint key lets Spark use its fastest hash table.
    tag = crc32(flag_col.encode())
    probe_df = rows.withColumn(
        "_probe",
        (F.coalesce(column, row_id) if row_id else F.col(column)).bitwiseXOR(tag),
    )
    joined_df = lookup(
        probe_df,
        keys.toDF("id").selectExpr(f"id ^ {tag} AS _probe", f"true AS `{flag_col}`"),
        "_probe",
        "left",
    )
    return joined_df.withColumn(
        flag_col, F.expr(f"`{flag_col}` IS NOT NULL AND `{column}` IS NOT NULL")
    ).drop("_probe")


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``table`` has at most ``max_rows`` rows. Expects a stored, fixed-width table."""
    return F.broadcast(table) if table.count() <= max_rows else table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str,
    match_nulls: bool,
    isolated: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        f"`{key}` {'<=>' if match_nulls else '='} `{alias}`"
        for key, alias in aliases.items()
    ]
    if isolated:
        tag, (key, alias) = crc32(f"{how} {table.columns}".encode()), next(
            iter(aliases.items())
        )
        conditions.append(
            f"struct(`{key}` AS key, {tag}) = struct(`{alias}` AS key, {tag})"
        )
    return rows.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
