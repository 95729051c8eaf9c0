"""Passage-level deduplication by hashing a sliding window of sentences.

Only hashes and byte ranges are shuffled to find duplicates. A skewed span, such as one in a third of the corpus,
is partially aggregated within each task, and adaptive query execution splits its rows in the joins.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import (
    Sentences,
    Words,
    apply_in_slices,
    to_list_array,
    is_unspaced,
    decode_multibyte_chars,
)
from tillwork.llm.rows import (
    left_join_by_key,
    apply_to_text_bytes,
    row_key,
    unused_column_name,
    text_or_empty,
)
from tillwork.operators.joins import isolated_lookup
from tillwork.sources.scratch import materialize


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    span_words: tuple[int, int] | None = (20, 25),
) -> DataFrame:
    """Remove duplicate spans of sentences from ``text``, keeping the first occurrence, and add removal counts.

    A span starts at every sentence and covers ``span_sentences`` sentences. ``span_words`` is a (min, max) pair
    that evens out span length: a span is extended until it reaches min words, so that short common phrases are
    preserved, and ends early once it reaches max, so that a passage of a few long sentences is detected. With
    None, every span has exactly ``span_sentences`` sentences. Sentences end at terminal punctuation in any script
    or at a line break. In scripts without spaces, two characters count as one word.

    Spans are compared by a 64-bit hash, ignoring whitespace. Occurrences are ordered by row id (nulls last)
    and then by offset, so duplicates within a single text are removed too. Rows with the same id and text
    count as one. Texts with nothing to remove, including null texts, are unchanged.
    Adds the columns ``removed_passages`` (the number of disjoint ranges removed) and ``removed_chars``.
    """
    extract_spans = partial(
        hashed_spans, span_sentences=span_sentences, span_words=span_words
    )
    spans = apply_in_slices(
        "text", extract_spans, "array<struct<hash: bigint, start: int, end: int>>"
    )
    keyed_df = docs.select(row_key().alias("key"), "text")
    spans_df = materialize(keyed_df.select("key", F.inline(spans)))
    repeated_hashes_df = (
        spans_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    repeated_spans_df = materialize(
        isolated_lookup(spans_df, repeated_hashes_df, "hash", "left_semi")
    )
    position = F.struct("key", "start")
    first_occurrences_df = repeated_spans_df.groupBy("hash").agg(
        F.min(position).alias("first")
    )
    duplicates_df = isolated_lookup(
        repeated_spans_df, first_occurrences_df, "hash"
    ).filter(position != F.col("first"))
    # A row has at most one range per sentence, so the collected array is bounded by the size of its text.
    ranges_col = unused_column_name(docs)
    ranges_df = duplicates_df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(ranges_col)
    )
    return _remove_spans(left_join_by_key(docs, row_key(), ranges_df), ranges_col)


def hashed_spans(
    texts: pa.Array, span_sentences: int, span_words: tuple[int, int] | None
) -> pa.ListArray:
    """Return each text's spans as structs of ``hash`` and the byte offsets ``start`` and ``end`` (exclusive)."""
    words = Words(texts, all_scripts=True)
    sentences = Sentences(words)
    word_offsets = sentences.word_bounds
    end_indices = np.arange(len(sentences.starts)) + span_sentences
    if span_words:
        codepoints, char_offsets, _ = decode_multibyte_chars(words.data)
        cum_unspaced = np.searchsorted(
            char_offsets[is_unspaced(codepoints)],
            np.append(sentences.starts, len(words.data)),
        )
        cum_words = word_offsets + cum_unspaced / 2
        end_indices = np.clip(
            end_indices,
            *(
                np.searchsorted(cum_words, cum_words[:-1] + length)
                for length in span_words
            )
        )
    start_indices = np.flatnonzero(end_indices <= sentences.bounds[sentences.texts + 1])
    end_indices = end_indices[start_indices]
    text_offsets = words.text_bounds[sentences.texts[start_indices]]

    packed, offsets = words.packed()
    data = memoryview(packed)
    ranges = zip(
        offsets[word_offsets[start_indices]].tolist(),
        offsets[word_offsets[end_indices]].tolist(),
    )
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in ranges), np.uint64
    )
    starts = sentences.starts[start_indices] - text_offsets
    ends = sentences.ends[end_indices - 1] - text_offsets
    fields = [hashes.view(np.int64), starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(fields, ["hash", "start", "end"])
    return to_list_array(spans, np.searchsorted(start_indices, sentences.bounds))


def _remove_spans(docs: DataFrame, ranges_col: str) -> DataFrame:
    """Remove the sorted byte ranges in ``ranges_col`` from the text. Assumes non-decreasing end offsets."""
    ranges = F.col(ranges_col)

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    segments = F.col(ranges_col)
    cleaned_text = F.array_join(segments, "")
    inner_segments = F.filter(
        F.slice(segments, 2, F.size(segments) - 2), lambda segment: segment != ""
    )
    output_columns = {
        "text": F.coalesce(cleaned_text, "text"),
        "removed_passages": F.when(segments.isNull(), 0)
        .otherwise(F.size(inner_segments) + 1)
        .cast("long"),
        "removed_chars": F.coalesce(
            F.length(text_or_empty()) - F.length(cleaned_text), F.lit(0)
        ).cast("long"),
    }
    return (
        docs.withColumn(ranges_col, apply_to_text_bytes(extract_gaps))
        .withColumns(output_columns)
        .drop(ranges_col)
    )
