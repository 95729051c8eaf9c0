"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972), in built-in functions.

A text is cut into blocks of a fixed size, and sorting gives equal blocks one integer name. Adjacent names
are then paired and the pairs are named in the same way, until each text has a single name. Contents are
compared, not hashes, so two texts end with the same name at the same level only if they are identical.
The texts are shuffled once, as blocks, and each further level has about half the rows of the one before.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.rows import (
    left_join_by_key,
    filter_and_deduplicate,
    apply_to_text_bytes,
    row_key,
    hash_to_uniform,
    text_or_empty,
)
from tillwork.operators.joins import isolated_lookup, union_all
from tillwork.sources.scratch import materialize

BLOCK_BYTES = 1024
# The most frequent contents in this share of the rows are named from a broadcast table of at most so many entries.
_SKEW_SAMPLE_FRACTION = 1 / 64
_FREQUENT_CONTENTS = 16_384


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, the largest id among the rows with this very text, their ``group_size``, and ``kept``.

    Nothing is normalised, but a null text equals an empty one. A null id loses to any other. Repeated
    rows all count towards the size, and share one verdict.
    """
    verdicts = _resolve_duplicates(docs, block_bytes)
    return left_join_by_key(
        docs, row_key(), verdicts.select("key", "keep_id", "group_size", "kept")
    )


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each distinct text: the one with the largest id."""
    return filter_and_deduplicate(docs, _resolve_duplicates(docs, block_bytes))


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row ``key``, its number of ``rows``, and the ``level`` and ``name`` that identify its text in this run."""
    names = _assign_content_ids(_split_into_blocks(docs, block_bytes))
    finished = []
    for level in count(1):
        names = _assign_content_ids(_pairs(names))
        finished.append(
            names.filter("last = 0").select(
                "key", "rows", F.lit(level).alias("level"), "name"
            )
        )
        names = names.filter("last > 0")
        if names.isEmpty():
            return union_all(finished)


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    identities = assign_text_ids(docs, block_bytes)
    groups = identities.groupBy("level", "name").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    return isolated_lookup(identities, groups, ["level", "name"]).withColumn(
        "kept", F.expr("key.doc_id <=> keep_id")
    )


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Each block's ``content`` and ``position``, with the ``last`` position of its text. An empty text has one."""
    last = (F.greatest(F.octet_length(text_or_empty()) - 1, F.lit(0)) / size).cast(
        "int"
    )
    blocks = apply_to_text_bytes(
        lambda data: F.transform(
            F.sequence(F.lit(0), last),
            lambda block: F.substring(data, block * size + 1, size),
        )
    )
    cut = docs.select(
        row_key().alias("key"), F.lit(1).alias("rows"), last.alias("last"), "text"
    )
    return cut.select(
        "key", "rows", "last", F.posexplode(blocks).alias("position", "content")
    )


def _pairs(names: DataFrame) -> DataFrame:
    """Adjacent names as the contents of the next level. A name left over is paired with null."""
    sides = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    halved = (F.shiftright(column, 1).alias(column) for column in ("position", "last"))
    rows = F.sum(F.when(F.col("position") == 0, F.col("rows")))
    return names.groupBy("key", *halved).agg(
        rows.alias("rows"), F.struct(*sides).alias("content")
    )


def _assign_content_ids(items: DataFrame) -> DataFrame:
    """Replace ``content`` by ``name``: the place of its first row once equal contents are sorted together.

    A frequent content would crowd one task. So those are sorted apart, into negative names, and their
    rows are spread by position instead. Which contents count as frequent changes no result.
    """
    place = F.monotonically_increasing_id()
    probed = (
        items.filter(hash_to_uniform("key", "position") < _SKEW_SAMPLE_FRACTION)
        .groupBy("content")
        .count()
        .filter("count > 1")
    )
    frequent = probed.orderBy(F.desc("count"), "content").limit(_FREQUENT_CONTENTS)
    marked = items.join(
        F.broadcast(frequent.select("content", (-1 - place).alias("name"))),
        "content",
        "left",
    )
    unnamed = F.isnull("name")
    routed = marked.withColumns(
        {
            "content": F.when(unnamed, F.col("content")),
            "spread": F.when(~unnamed, F.xxhash64("key", "position")),
        }
    )
    together = ("content", "spread")
    placed = (
        routed.repartition(*together)
        .sortWithinPartitions(*together)
        .withColumn("place", place)
    )
    first_place = F.min("place").over(Window.partitionBy(*together))
    return materialize(
        placed.select(
            "key",
            "rows",
            "last",
            "position",
            F.coalesce("name", first_place).alias("name"),
        )
    )
