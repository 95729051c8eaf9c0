"""Measure term frequency divergence between the sources of a language, using hash digests of the terms.

Texts are scanned once, and each task materializes its partial term counts. Counts, pairs and ranks are then
shuffled as integers only. Hash collisions are detected by comparing the min and max term of each frequent digest.
Colliding terms are rehashed, so their counts are never merged. Only reported terms are joined back to their strings.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.batches import (
    Words,
    to_list_array,
    offsets_to_parent_indices,
    iter_slices,
    utf8_bytes,
)
from tillwork.operators.joins import broadcast_if_small, lookup, union_all
from tillwork.operators.ordering import number_rows
from tillwork.operators.tasks import Batches, map_batches, pickle_by_value
from tillwork.sources.scratch import materialize

FREQUENCY_SCALE = 1_000_000_000
SMOOTHING = 2

_TERM_COUNTS_SCHEMA = (
    "language bigint, term string, documents bigint, uses array<bigint>"
)
# Each element of `uses` packs a group id with a count in the low bits. Even a 2 GiB text cannot overflow the count.
_COUNT_BITS = 32
_MAX_BROADCAST_GROUPS = 250_000
_BLOOM_BITS_PER_DIGEST = 3
_MIN_SHARD_TERMS = 256
_SLICE_BYTES = 8 << 20
# The low bits of a digest record how many times its term was rehashed after a collision.
_SPLIT_BITS = 6
# Byte normalization table: lowercase ASCII letters, map other ASCII to a space, and leave non-ASCII unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        b if b > 0x7F else ord(chr(b).lower() if chr(b).isalpha() else " ")
        for b in range(256)
    ],
    np.uint8,
)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    digest_bits: int = 64 - _SPLIT_BITS,
    tile_sources: int = 128,
    cell_shares: int = 1 << 20,
    sieve_rows: int = 1 << 20,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank its overused terms and its distances to the other sources.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is
    the terms that occur in at least ``min_documents`` rows. Each vocabulary term gets a smoothed relative
    frequency, scaled by ``FREQUENCY_SCALE``, per source and for the whole language. The distance between
    frequencies p and q is (p - q)^2 / (p + q), rounded down.

    Output rows have a ``part``, an ``item``, a ``value`` and a 1-based ``rank``, with ties broken by item in
    UTF-8 order. In part ``pair``, the item is another source of the language and the value is the distance summed
    over the vocabulary, or 0 if the vocabulary is empty. In part ``term``, the items are the ``top_terms`` that
    occur in the source with a higher frequency than in the whole language.

    Only ``lang``, ``source`` and ``text`` are read, with nulls treated as empty. Duplicate rows are all counted,
    and sources with no terms are included. The last four arguments tune execution and do not affect the result.
    """
    rows = docs.select(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("lang", "source", "text")
        )
    )
    groups = _assign_group_ids(rows)
    join_key = F.unhex(F.sha2(F.to_json(F.array("lang", "source")), 256)).alias("name")
    group_ids = broadcast_if_small(
        groups.select(join_key, "language", "group"), _MAX_BROADCAST_GROUPS
    )
    texts = lookup(rows.select(join_key, "text"), group_ids, "name").select(
        "language", "group", "text"
    )
    term_counts, terms = _select_frequent_terms(
        map_batches(texts, _count_terms, _TERM_COUNTS_SCHEMA),
        min_documents,
        digest_bits,
        sieve_rows,
    )

    packed_counts = _apply_bloom_filter(term_counts, terms, sieve_rows).select(
        "digest", F.explode("uses").alias("use")
    )
    group = F.shiftright("use", _COUNT_BITS)
    occurrences = F.col("use").bitwiseAND((1 << _COUNT_BITS) - 1)
    group_counts = packed_counts.groupBy("digest", group.alias("group")).agg(
        F.sum(occurrences).alias("count")
    )
    counts = materialize(_filter_by_digest(group_counts, terms))
    group_totals = _with_term_totals(groups, counts, terms)
    distances = _compute_source_distances(
        group_totals, counts, tile_sources, cell_shares
    )
    rankings = [
        _rank_items(distances, "pair"),
        _find_overused_terms(group_totals, counts, terms, top_terms),
    ]
    return lookup(union_all(rankings), groups, "group").select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _assign_group_ids(docs: DataFrame) -> DataFrame:
    """Assign a ``group`` id to each (lang, source). A language's ids are consecutive, starting at ``language``."""
    numbered = number_rows(
        docs.select("lang", "source").distinct(), ["lang", "source"], "group"
    )
    languages = numbered.groupBy("lang").agg(
        F.min("group").alias("language"), F.count("*").alias("sources")
    )
    return materialize(lookup(numbered, languages, "lang"))


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"], _SLICE_BYTES):
            yield _count_batch_terms(batch.slice(start, len(texts)).sort_by("group"))
            start += len(texts)


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count documents and per-group occurrences for each (language, term). ``batch`` must be sorted by group."""
    data, offsets = utf8_bytes(batch["text"])
    words = Words(
        pa.LargeStringArray.from_buffers(
            len(batch), pa.py_buffer(offsets), pa.py_buffer(_CASE_FOLD_TABLE[data])
        )
    )
    distinct_terms, term_indices = words.distinct()
    term_doc_keys, counts = np.unique(
        term_indices.astype(np.int64) << 32 | offsets_to_parent_indices(words.bounds),
        return_counts=True,
    )
    term = term_doc_keys >> 32
    document = term_doc_keys & 0xFFFFFFFF
    language, group = (
        batch[name].to_numpy()[document] for name in ("language", "group")
    )

    is_new_term = np.diff(term, prepend=-1) != 0
    term_starts, group_starts = (
        np.flatnonzero(is_new_term | (np.diff(key, prepend=-1) != 0))
        for key in (language, group)
    )
    packed_counts = group[group_starts] << _COUNT_BITS | np.add.reduceat(
        counts, group_starts
    )
    term_offsets = np.append(term_starts, len(term))
    fields = [
        language[term_starts],
        distinct_terms.take(term[term_starts]).cast(pa.string()),
        np.diff(term_offsets),
    ]
    names = ["language", "term", "documents", "uses"]
    return pa.record_batch(
        [
            *fields,
            to_list_array(packed_counts, np.searchsorted(group_starts, term_offsets)),
        ],
        names,
    )


def _select_frequent_terms(
    term_counts: DataFrame, min_documents: int, digest_bits: int, sieve_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the term counts with a ``digest`` of (language, term), and the frequent terms with unique digests.

    A collision can only increase a digest's document count, so infrequent digests need no collision check.
    Rehashed rows also remain under their old, colliding digest, which matches no selected term.
    """
    hashed_counts = []
    selected_terms = []
    key_columns = ("language", "term")
    for attempt in count():
        hash_bits = min(digest_bits * (attempt + 1), 64 - _SPLIT_BITS)
        term_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(attempt), *key_columns), 64 - hash_bits
        )
        term_counts = materialize(
            term_counts.withColumn(
                "digest", F.shiftleft(term_hash, _SPLIT_BITS).bitwiseOR(attempt)
            )
        )
        is_frequent = (F.sum("documents") >= min_documents).alias("is_frequent")
        frequent = materialize(
            term_counts.groupBy("digest").agg(is_frequent).filter("is_frequent")
        )
        collides = F.expr(
            "min(language) != max(language) OR min(term) != max(term) AS collides"
        )
        min_keys = (F.min(name).alias(name) for name in key_columns)
        digest_stats = (
            _apply_bloom_filter(term_counts, frequent, sieve_rows)
            .groupBy("digest")
            .agg(*min_keys, collides, is_frequent)
        )
        candidates = materialize(digest_stats.filter("is_frequent").drop("is_frequent"))
        hashed_counts.append(term_counts)
        selected_terms.append(candidates.filter("NOT collides"))
        if (collisions := candidates.filter("collides")).isEmpty():
            return union_all(hashed_counts), union_all(selected_terms).drop("collides")
        term_counts = _filter_by_digest(
            _apply_bloom_filter(term_counts, collisions, sieve_rows), collisions
        )


def _apply_bloom_filter(
    term_counts: DataFrame, digests: DataFrame, sieve_rows: int
) -> DataFrame:
    """Keep the rows matching ``digests``, plus a few false positives, without shuffling ``term_counts``.

    Most rows are for rare terms and are dropped. The Bloom filter has at most ``sieve_rows`` rows of 64 bits,
    regardless of the number of digests.
    """
    bucket = F.pmod(F.xxhash64("digest"), F.lit(sieve_rows)).alias("sieve_row")
    bit_positions = (
        f"int(xxhash64(digest, {seed}) & 63)" for seed in range(_BLOOM_BITS_PER_DIGEST)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = digests.groupBy(bucket).agg(F.bit_or(bitmask).alias("sieve_bits"))
    joined = term_counts.select("*", bucket).join(
        F.broadcast(bloom_filter), "sieve_row"
    )
    return joined.filter(F.col("sieve_bits").bitwiseAND(bitmask) == bitmask).select(
        *term_counts.columns
    )


def _filter_by_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
    return lookup(df, digests.select("digest"), "digest", "left_semi")


def _with_term_totals(
    groups: DataFrame, counts: DataFrame, terms: DataFrame
) -> DataFrame:
    """Add the language's vocabulary size as ``terms``, and total term occurrences per group and per language."""
    group_sizes = groups.join(
        counts.groupBy("group").agg(F.sum("count").alias("size")), "group", "left"
    )
    by_language = union_all([group_sizes, terms]).groupBy("language")
    totals = by_language.agg(
        F.count("digest").alias("terms"), F.sum("size").alias("language_size")
    )
    return materialize(lookup(group_sizes, totals, "language").fillna(0))


def _smoothed_frequency(occurrences: str, size: str) -> Column:
    """Return a term's smoothed, scaled frequency out of ``size``. Uses exact decimals where a bigint would overflow."""
    numerator = f"CAST({occurrences} + {SMOOTHING} AS BIGINT)"
    denominator = f"greatest({size} + {SMOOTHING} * terms, 1)"
    bigint_sql, decimal_sql = (
        f"{value} * {FREQUENCY_SCALE} div {denominator}"
        for value in (numerator, f"CAST({numerator} AS DECIMAL(20,0))")
    )
    return F.expr(
        f"1 + if({numerator} < {2**63 // FREQUENCY_SCALE}, {bigint_sql}, {decimal_sql})"
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("value"), "item")
    )
    return items.select(
        "group", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _find_overused_terms(
    groups: DataFrame, counts: DataFrame, terms: DataFrame, top_terms: int
) -> DataFrame:
    """Rank each group's overused terms, joining and sorting term strings only for scores that meet the top-k cutoff."""
    language_counts = counts.groupBy("digest").agg(
        F.sum("count").alias("language_count")
    )
    sizes = groups.select("group", "size", "language_size", "terms")
    term_stats = lookup(
        lookup(counts, materialize(language_counts), "digest"), sizes, "group"
    )
    scored = materialize(
        term_stats.withColumns(
            {
                "p": _smoothed_frequency("count", "size"),
                "q": _smoothed_frequency("language_count", "language_size"),
            }
        )
        .filter("p > q")
        .selectExpr("group", "digest", "(p - q) * (p - q) div (p + q) AS value")
    )
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value")))
    top_scores = scored.select("group", "value", rank.alias("place")).filter(
        F.col("place") <= top_terms
    )
    thresholds = top_scores.groupBy("group").agg(F.min("value").alias("needed"))
    candidates = materialize(
        lookup(scored, materialize(thresholds), "group").filter("value >= needed")
    )
    candidate_terms = candidates.join(terms.withColumnRenamed("term", "item"), "digest")
    return _rank_items(candidate_terms, "term").filter(F.col("rank") <= top_terms)


def _compute_source_distances(
    groups: DataFrame, counts: DataFrame, tile_sources: int, cell_shares: int
) -> DataFrame:
    """Compute the distance, ``value``, from each group to every other source of the same language.

    A language's terms are partitioned into shards and its sources into tiles. A task processes one shard of two
    tiles, at most about ``cell_shares`` frequencies, and returns one sum per source pair. This avoids producing
    a row for every term and pair.
    """
    num_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards_for_memory = F.ceil(
        F.col("terms") * F.least("sources", F.lit(2 * tile_sources)) / cell_shares
    )
    shards_for_parallelism = F.least(
        F.ceil(F.col("terms") / _MIN_SHARD_TERMS), F.lit(num_partitions)
    )
    tiled_groups = groups.withColumns(
        {
            "shards": F.greatest(shards_for_memory, shards_for_parallelism, F.lit(1)),
            "tile": F.expr(f"(group - language) div {tile_sources}"),
            "last_tile": F.expr(f"(sources - 1) div {tile_sources}"),
        }
    ).filter("sources > 1")
    observed = lookup(counts, tiled_groups, "group").withColumns(
        {
            "share": _smoothed_frequency("count", "size"),
            "shard": F.pmod(F.xxhash64("digest"), "shards"),
            "terms": F.lit(0),
        }
    )
    # Replicate each source's frequency for unseen terms to every shard. Only shard 0 gets the vocabulary size.
    defaults = tiled_groups.withColumns(
        {
            "share": _smoothed_frequency("0", "size"),
            "shard": F.expr("explode(sequence(0, shards - 1))"),
        }
    )
    defaults = defaults.withColumn("terms", F.expr("if(shard = 0, terms, 0)"))
    cell_key = [
        "language",
        "shard",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    ]
    distances = (
        union_all([observed, defaults])
        .withColumn("other", F.expr("explode(sequence(0, last_tile))"))
        .selectExpr(*cell_key, "tile", "group", "digest", "share", "terms")
        .groupBy("language", "shard", "low", "high")
        .applyInArrow(
            pickle_by_value(_sum_cell_distances),
            "one bigint, other bigint, value bigint",
        )
        .groupBy("one", "other")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_distances = distances.select(
        F.expr("stack(2, one, other, other, one)").alias("group", "other"), "value"
    )
    return lookup(
        symmetric_distances,
        groups.selectExpr("group AS other", "source AS item"),
        "other",
    )


def _sum_cell_distances(cell: pa.Table) -> pa.Table:
    """Sum pairwise distances from a baseline where all terms are unseen, correcting for terms seen in either source."""
    sources = cell.filter(cell["digest"].is_null()).sort_by("group")
    observed = cell.filter(cell["digest"].is_valid())
    groups, tiles, default_freqs = (
        sources[name].to_numpy() for name in ("group", "tile", "share")
    )
    digests, rows = np.unique(observed["digest"].to_numpy(), return_inverse=True)
    columns = np.searchsorted(groups, observed["group"].to_numpy())
    freqs = np.tile(default_freqs, (len(digests), 1))
    is_observed = np.zeros((len(digests), len(groups)), bool)
    freqs[rows, columns], is_observed[rows, columns] = (
        observed["share"].to_numpy(),
        True,
    )

    baseline = _chi_square_term(default_freqs[:, None], default_freqs)
    corrections = np.zeros_like(baseline)
    for source, group in enumerate(groups):
        term_indices = np.flatnonzero(is_observed[:, source])
        # Count a term seen in both sources only once, under the lower group id.
        should_count = ~is_observed[term_indices] | (groups > group)
        deltas = (
            _chi_square_term(freqs[term_indices, source, None], freqs[term_indices])
            - baseline[source]
        )
        corrections[source] = (deltas * should_count).sum(axis=0)
    distances = corrections + corrections.T + baseline * sources["terms"][0].as_py()
    left, right = np.nonzero(
        (groups[:, None] < groups) & (tiles[:, None] == tiles[0]) & (tiles == tiles[-1])
    )
    return pa.table(
        {"one": groups[left], "other": groups[right], "value": distances[left, right]}
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // (p + q)
