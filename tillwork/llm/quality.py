"""Rule ensemble classifier for document quality, based on language-agnostic text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwork.llm.batches import (
    Sentences,
    Words,
    apply_in_slices,
    code_points,
    map_characters,
    offsets_to_parent_indices,
    totals,
)
from tillwork.llm.rows import sample_training_data
from tillwork.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

STATISTICS = (
    "words",
    "word_length",
    "sentence_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "letterless_word_share",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_triple_share",
)
_SMALL, _CAPITAL, _DIGIT, _SYMBOL = range(4)


def train_quality_model(
    examples: DataFrame, label: str = "quality", max_rows: int = 10_000
) -> RuleEnsemble:
    """Train on documents whose ``label`` is 1 (high quality) or 0 (low quality), using only text features.

    Training uses a sample of at most ``max_rows`` documents. If there are no labels, every text
    scores 0.5 and passes the default threshold.
    """
    sample_df = sample_training_data(examples, label, max_rows)
    features_df = sample_df.withColumn("text", text_statistics("text")).select(
        "doc_id", "label", "class_size", "text.*"
    )
    table = features_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    labels = table["label"].to_numpy().astype(int)
    sample_weights = table["class_size"].to_numpy() / np.bincount(labels)[labels]
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, labels, sample_weights / sample_weights.sum())


def quality_score(text: Column | str, model: RuleEnsemble) -> Column:
    """Return the probability that a text is high quality. Null and empty texts are scored with all-zero features."""
    return model.probability(text_statistics(text))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Keep rows with a quality score of at least ``threshold``. Requires no shuffle."""
    return docs.filter(quality_score("text", model) >= threshold)


def text_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text, as a struct. Words are split on ASCII whitespace."""
    return apply_in_slices(
        text, measure, f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    )


def measure(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    distinct_words, word_ids = words.distinct()
    codepoints, offsets = code_points(distinct_words)
    char_classes = map_characters(codepoints, _classify_character)
    lowercase, uppercase, digits, symbols = (
        totals(char_classes == char_class, offsets) for char_class in range(4)
    )
    letters = lowercase + uppercase
    text_indices = offsets_to_parent_indices(words.bounds)

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return totals(distinct_word_values[word_ids], words.bounds)

    n_words = np.diff(words.bounds)
    n_chars = sum_per_text(np.diff(offsets))
    repeats, top_repeats = _count_repeats(text_indices, word_ids, len(texts))
    adjacent_repeats = text_indices[1:][
        (word_ids[1:] == word_ids[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    within_text = text_indices[2:] == text_indices[:-2]
    trigrams = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    fractions = {
        "words": (n_words, 1),
        "word_length": (n_chars, n_words),
        "sentence_length": (n_words, np.diff(Sentences(words).bounds)),
        "capital_share": (sum_per_text(uppercase), sum_per_text(letters)),
        "digit_share": (sum_per_text(digits), n_chars),
        "symbol_share": (sum_per_text(symbols), n_chars),
        "letterless_word_share": (sum_per_text(letters == 0), n_words),
        "short_word_share": (sum_per_text((letters > 0) & (letters <= 3)), n_words),
        "repeated_word_share": (repeats, n_words),
        "top_word_share": (top_repeats, n_words),
        "stutter_share": (np.bincount(adjacent_repeats, minlength=len(texts)), n_words),
        "repeated_triple_share": (
            _count_repeats(
                text_indices[2:][within_text], trigrams[within_text], len(texts)
            )[0],
            n_words,
        ),
    }
    values = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(fractions.get, STATISTICS)
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    return _DIGIT if character.isnumeric() else _SYMBOL


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct pair."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def _count_repeats(
    text_indices: np.ndarray, items: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats (occurrences after the first) per text, both in total and for its most frequent item."""
    keys, counts = np.unique(text_indices << 32 | items, return_counts=True)
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return np.bincount(keys >> 32, counts - 1, texts), max_repeats
