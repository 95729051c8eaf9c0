"""Helpers for processing documents as narrow keyed rows and joining the results back to the full texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.joins import isolated_lookup
from tillwork.sources.scratch import materialize

# Measured on keys cast to strings, which allows about 400,000 keys with integer ids.
_BROADCAST_BYTES = 16 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a row key that sorts by id, nulls last. The text digest only distinguishes rows with the same id."""
    return F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the UTF-8 bytes of the text.

    The bytes are bound as a lambda variable. A column would be copied out of its row on every access, which
    makes repeatedly slicing a long text quadratic.
    """
    return F.transform(F.array(text_or_empty().cast("binary")), func)[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = "_spare"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def left_join_by_key(docs: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, whose first column holds unique values of ``key``, and add its other columns."""
    key_col = unused_column_name(docs) + "key"
    value_cols = lookup_df.columns[1:]
    keyed_df = docs.withColumn(key_col, key).drop(*value_cols)
    return isolated_lookup(
        keyed_df,
        lookup_df.toDF(key_col, *value_cols),
        key_col,
        "left",
        match_nulls=True,
    ).drop(key_col)


def filter_and_deduplicate(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per ``row_key`` marked ``kept``. ``decisions_df`` has each ``key`` once, with its count in ``rows``.

    Only dropped keys and duplicate keys need processing. If their total size is at most ``_BROADCAST_BYTES``,
    they are broadcast and the other texts are not shuffled. Otherwise, all texts are shuffled once.
    Both strategies return the same rows.
    """
    key = unused_column_name(docs)
    is_kept = F.col(f"{key}kept")
    affected_keys_df = materialize(
        decisions_df.filter("NOT kept OR rows > 1")
        .select("key", "kept")
        .toDF(key, f"{key}kept")
    )
    # The join reuses the window's partitioning only if it does not have to cast the join key.
    keyed_df = docs.withColumn(
        key, row_key().cast(affected_keys_df.schema[key].dataType)
    )
    size_bytes, n_duplicate_keys = affected_keys_df.agg(
        F.sum(F.octet_length(F.col(key).cast("string"))), F.count_if(is_kept)
    ).first()
    if (size_bytes or 0) > _BROADCAST_BYTES:
        # Use a left join and a filter because an anti join would be pushed down below the window.
        flagged_df = _deduplicate_by_key(keyed_df, key).join(
            affected_keys_df, key, "left"
        )
        return flagged_df.filter(~is_kept.eqNullSafe(False)).drop(key, f"{key}kept")
    unaffected_df = keyed_df.join(F.broadcast(affected_keys_df), key, "left_anti").drop(
        key
    )
    if not n_duplicate_keys:
        return unaffected_df
    return unaffected_df.union(
        _deduplicate_by_key(
            keyed_df.join(F.broadcast(affected_keys_df.filter(is_kept)), key, "semi"),
            key,
        ).drop(key)
    )


def _deduplicate_by_key(keyed_df: DataFrame, key: str) -> DataFrame:
    # Rows with the same key may differ in other columns, so break ties on those to keep reruns deterministic.
    tiebreak_cols = [
        f"`{name.replace('`', '``')}`"
        for name in keyed_df.columns
        if name not in ("text", key)
    ]
    row_num = F.row_number().over(
        Window.partitionBy(key).orderBy(F.struct(*tiebreak_cols).cast("string"))
    )
    return (
        keyed_df.withColumn(f"{key}place", row_num)
        .filter(F.col(f"{key}place") == 1)
        .drop(f"{key}place")
    )


def sample_training_data(examples: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts as ``doc_id``, ``text``, ``label`` and ``class_size`` (before sampling).

    Sampling uses a hash of the id and is roughly balanced across classes, as far as their sizes allow. Rows with
    a null id or label are dropped, and the result is deduplicated by id and label.
    """
    labelled_df = examples.select(
        "doc_id", F.col(label).alias("label"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.dropna(subset="doc_id").dropna(subset="label")
    candidates_df = sample_candidates(labelled_df.drop("text"), max_rows)
    sample_df = materialize(
        candidates_df.orderBy("draw", "doc_id", "label").limit(max_rows).drop("draw")
    )
    # A filter is pushed down below any upstream join, so only the sampled texts are shuffled.
    digests = ", ".join(
        f"{digest}L" for (digest,) in sample_df.select(F.xxhash64("doc_id")).collect()
    )
    texts_df = labelled_df.filter(f"xxhash64(doc_id) IN ({digests or 'NULL'})")
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return materialize(
        deduplicated_df.join(F.broadcast(sample_df.distinct()), ["doc_id", "label"])
    )


def sample_candidates(ids: DataFrame, max_rows: int) -> DataFrame:
    """Prefilter the labelled ``ids`` to roughly twice ``max_rows`` candidates with the lowest ``draw`` values.

    Draws are uniform between 0 and the class size. Without this filter, every partition would send
    ``max_rows`` ids to the single task that selects the lowest draws.
    """
    class_sizes_df = materialize(
        ids.groupBy("label").agg(F.count("*").alias("class_size"))
    )
    target_rows = 2 * max_rows + 100
    largest_classes_df = (
        class_sizes_df.select("class_size")
        .orderBy(F.desc("class_size"))
        .limit(target_rows)
    )
    sizes = [size for (size,) in largest_classes_df.collect()]
    while sizes and sizes[-1] * len(sizes) < target_rows:
        target_rows -= sizes.pop()
    draws_df = isolated_lookup(ids, class_sizes_df, "label").withColumn(
        "draw", hash_to_uniform("doc_id") * F.col("class_size")
    )
    return (
        draws_df.filter(F.col("draw") < target_rows / len(sizes)) if sizes else draws_df
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
