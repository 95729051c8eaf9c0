"""Near-duplicate detection by SimHash (Charikar, STOC 2002). Texts are read once, and only fingerprints are shuffled."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import apply_in_slices
from tillwork.llm.hamming import hamming_components
from tillwork.llm.rows import filter_and_deduplicate, row_key
from tillwork.operators.joins import isolated_lookup, lookup
from tillwork.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint, by strict bitwise majority over the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is one shingle. A null text or one with no words has fingerprint 0.
    """
    return apply_in_slices(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the row's connected component, including its own; it is null only if all those ids are null.
    """
    grouped_df = _with_canonical_keys(docs, shingle_words, max_distance)
    return grouped_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each connected component."""
    grouped_keys = _with_canonical_keys(docs, shingle_words, max_distance).groupBy(
        "key", F.expr("key = first AS kept")
    )
    return filter_and_deduplicate(docs, grouped_keys.agg(F.count("*").alias("rows")))


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    # Deduplicate fingerprints so that each is searched once, regardless of how many rows share it.
    components_df = hamming_components(
        materialize(fingerprints_df.select("fingerprint").distinct()), max_distance
    )
    members_df = lookup(
        fingerprints_df, materialize(components_df), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    return isolated_lookup(
        members_df, members_df.groupBy("root").agg(F.min("key").alias("first")), "root"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    bits = np.array(
        [_majority_bits(text.lower().split(), shingle_words) for text in encoded]
    )
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
