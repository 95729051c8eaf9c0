"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``labels.parquet``. All stages but the last return unmodified rows of ``docs`` with all their columns. Null text
is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.bpe import tokenize
from tillwork.llm.exact_copies import drop_exact_copies
from tillwork.llm.mixing import mix_sources
from tillwork.llm.quality import drop_low_quality
from tillwork.llm.queries import (
    compute_production_targets,
    load_production_vocabulary,
    build_quality_model,
    read_table,
)
from tillwork.llm.simhash import drop_near_copies
from tillwork.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring below 0.5 under a rule model trained on the ``sf_dir`` labels. Without labels, keep all."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, keeping the row with the largest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights.

    Each row is emitted up to three times with its original id. Null is treated as a separate source.
    """
    return mix_sources(docs, compute_production_targets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` and ``token_ids`` for every row, including duplicates."""
    tokenized_df = tokenize(docs, load_production_vocabulary())
    return tokenized_df.select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
