"""Queries that run each operator with its production settings on a folder of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Each classifier excludes one fold of the ids from training and flags
those rows as ``held_out`` so that they can be used to evaluate its accuracy.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.bpe import Vocabulary, round_trip
from tillwork.llm.chat import format_chats, extract_loss_text, parse_turns
from tillwork.llm.divergence import audit_sources
from tillwork.llm.exact_copies import mark_exact_duplicates
from tillwork.llm.filter_audit import (
    audit_filters,
    heuristic_filters,
    compute_text_metrics,
)
from tillwork.llm.language import train_language_model, with_language
from tillwork.llm.mixing import (
    compute_source_sizes,
    compute_source_targets,
    with_copy_counts,
    with_cyclic_weights,
    word_count,
)
from tillwork.llm.neighbours import build_index, search_index
from tillwork.llm.quality import quality_score, train_quality_model
from tillwork.llm.repeated_spans import remove_repeated_spans
from tillwork.llm.rows import text_or_empty
from tillwork.llm.rule_ensemble import RuleEnsemble
from tillwork.llm.simhash import find_near_duplicate_groups
from tillwork.llm.token_counts import TokenCounter, with_token_counts
from tillwork.llm.toxicity import train_toxicity_model, with_toxicity
from tillwork.operators.joins import isolated_lookup
from tillwork.sources.folders import Location

VOCABULARY_FILE = "word_bpe_49k.json"
COUNTING_VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def token_digests(
    spark: SparkSession, folder: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded text."""
    round_trip_col = round_trip("text", load_production_vocabulary(tokenizer_dir))
    encoded_df = (
        read_table(spark, folder, "documents")
        .select("doc_id", round_trip_col.alias("both"))
        .select("doc_id", "both.*")
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, folder: Location) -> DataFrame:
    """Group documents by identical text and mark the one with the largest id in each group as kept."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def texts_without_repeats(spark: SparkSession, folder: Location) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report how much was removed from each document."""
    cleaned_df = remove_repeated_spans(read_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", "removed_passages", "removed_chars", "text")


def toxicity_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    scored_df = with_toxicity(
        docs,
        train_toxicity_model(
            _read_labelled_docs(spark, folder, "toxic").filter(~held_out)
        ),
    )
    return scored_df.select(
        "doc_id",
        *_prediction_columns(held_out, F.col("toxicity.score")),
        "toxicity.offending",
    )


def near_copy_components(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the output.

    SHA-256 is sequential, so unlike the operator, this step must collect all parts of a conversation into one row.
    """
    parsed_part = F.struct(
        "part",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("segments")).alias("loss"),
    )
    conversations_df = (
        format_chats(turns)
        .groupBy("conv_id", "valid", "complete", "first_bad_turn")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    parsed_turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    lines = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    return conversations_df.select(
        "conv_id",
        F.size(parsed_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "complete",
        "first_bad_turn",
    )


def quality_scores(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    scored_df = docs.select(
        "doc_id",
        quality_score("text", build_quality_model(spark, folder)).alias("score"),
    )
    return scored_df.select(
        "doc_id", *_prediction_columns(_is_quality_holdout(), F.col("score"))
    )


def mixture_shares(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mixture."""
    docs = read_table(spark, folder, "documents")
    mixture_df = with_copy_counts(
        docs.withColumn("size", word_count()), compute_production_targets(docs)
    )
    return mixture_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies AS taken"),
        "copies",
    )


def language_predictions(spark: SparkSession, folder: Location) -> DataFrame:
    """Predict the language of each text with a model trained on documents that have a language label."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    return with_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )


def nearest_embeddings(spark: SparkSession, folder: Location) -> DataFrame:
    """For each vector whose id is divisible by 20, find its top 20 neighbours by inner product, excluding itself."""
    vectors_df = read_table(spark, folder, "embeddings")
    return search_index(
        build_index(vectors_df, neighbours=20),
        vectors_df.filter("vec_id % 20 = 0"),
        neighbours=20,
    )


def token_lengths(
    spark: SparkSession, folder: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counter = TokenCounter(
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_VOCABULARY_FILE)
    )
    counts_df = with_token_counts(read_table(spark, folder, "documents"), counter)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def source_divergences(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each source's divergence from the other sources and its ten most distinctive terms, per language."""
    return audit_sources(
        read_table(spark, folder, "documents"), min_documents=10, top_terms=10
    )


def filter_interactions(spark: SparkSession, folder: Location) -> DataFrame:
    """Report what five heuristic filters remove per source and filter order, and how much is high quality or toxic."""
    metrics_df = compute_text_metrics(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )
    label_aggs = (
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels_df = read_table(spark, folder, "labels").groupBy("doc_id").agg(*label_aggs)
    loss_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        isolated_lookup(metrics_df, labels_df, "doc_id", "left"),
        heuristic_filters(),
        loss_conditions,
    )


def read_table(spark: SparkSession, folder: Location, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_production_vocabulary(tokenizer_dir: Location | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return Vocabulary(_resolve_tokenizer_path(tokenizer_dir, VOCABULARY_FILE))


def compute_production_targets(docs: DataFrame) -> DataFrame:
    """Allocate the total word count of ``docs`` across sources by ``SOURCE_WEIGHTS``, capping upsampling at 3x."""
    weighted_df = with_cyclic_weights(
        compute_source_sizes(docs, word_count()), SOURCE_WEIGHTS
    )
    return compute_source_targets(weighted_df, share=1.0, max_rate=3.0)


def build_quality_model(spark: SparkSession, folder: Location) -> RuleEnsemble:
    """Train the quality model on the folder's labelled documents, excluding the held-out fold."""
    return train_quality_model(
        _read_labelled_docs(spark, folder, "quality").filter(~_is_quality_holdout())
    )


def _resolve_tokenizer_path(tokenizer_dir: Location | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_labelled_docs(spark: SparkSession, folder: Location, label: str) -> DataFrame:
    labels_df = read_table(spark, folder, "labels").select("doc_id", label)
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .join(labels_df, "doc_id")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1


def _prediction_columns(held_out: Column, score: Column) -> list[Column]:
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    ]
