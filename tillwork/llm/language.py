"""Language identification by error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and each bit has a binary naive Bayes classifier over character n-grams that
predicts its value. Decoding is loss-weighted (Escalera, Pujol and Radeva, TPAMI 2010): each bit's loss
against a language is weighted by that classifier's accuracy on the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import (
    Words,
    apply_in_slices,
    to_list_array,
    code_points,
    map_characters,
    iter_slices,
    totals,
)
from tillwork.llm.rows import sample_training_data
from tillwork.operators.tasks import Batches, map_batches

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Each class of a bit is smoothed with this fraction of the other, which bounds the weight of any one n-gram.
_SMOOTHING = 0.01
# Cap on a text's effective number of independent n-grams. A text with four times this many reaches half the cap.
_EVIDENCE = 8
# Scores are stored per character and bit, so bits are batched to keep memory independent of the language count.
_BITS_PER_BATCH = 8


@dataclass(frozen=True)
class LanguageModel:
    """Holds ``codewords`` (1 or -1) and ``reliability`` by language and bit, and ``weights`` by n-gram and bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, as a softmax over the negative weighted loss against its codeword."""
        weighted_codes = (
            self.codewords
            * self.reliability
            / self.reliability.sum(axis=1, keepdims=True)
            * margins.shape[1]
        )
        losses = sum(
            np.logaddexp(0, -sign * margins) @ np.maximum(sign * weighted_codes, 0).T
            for sign in (1, -1)
        )
        odds = np.exp(
            (losses.min(axis=1, keepdims=True) - losses)
            / np.sqrt(max(margins.shape[1], 1))
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(self, texts: pa.Array, min_lead: float) -> pa.StructArray:
        margins, has_letters = _margins(texts, self.weights)
        probs = (
            self.decode(margins)
            * (has_letters & (self.languages != [UNDETERMINED]))[:, None]
        )
        runner_up, best = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
        names = pa.array([UNDETERMINED, *self.languages]).take(
            (probs.argmax(axis=1) + 1) * has_letters
        )
        return pa.StructArray.from_arrays(
            [names, best, best - runner_up < min_lead], ["name", "score", "ambiguous"]
        )


def train_language_model(
    examples: DataFrame, label: str = "lang", max_rows: int = 20_000
) -> LanguageModel:
    """Train on at most ``max_rows`` texts with a non-null ``label``, sampled equally from each language.

    Spark counts the n-grams, and the driver collects one count per language and hash bucket. A model trained on
    data with no letters predicts ``und`` for every text.
    """
    sample = sample_training_data(examples, label, max_rows).select(
        "text", F.col("label").cast("string")
    )
    counts = map_batches(
        sample, _count_ngrams, "label string, bucket bigint, count double"
    )
    counts = (
        counts.groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("label")
    )
    languages = counts["label"].unique().to_pylist() or [UNDETERMINED]
    codewords = generate_codewords(len(languages))
    weights = _compute_bit_weights(counts, languages, codewords)
    return LanguageModel(
        languages,
        codewords,
        _estimate_reliability(sample, languages, codewords, weights),
        weights,
    )


def with_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.8
) -> DataFrame:
    """Add a ``language`` struct with the predicted ``name``, a ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if it leads the runner-up by less than ``min_lead``. Ties are broken by name. A text
    that is null or has no letters is ``und``, with a score of 0, and is flagged as ambiguous.
    """
    return_type = "struct<name: string, score: double, ambiguous: boolean>"
    return docs.withColumn(
        "language",
        apply_in_slices(
            "text", partial(model.identify, min_lead=min_lead), return_type
        ),
    )


def generate_codewords(num_classes: int) -> np.ndarray:
    """Generate a dense random code of up to 10 * ceil(log2(num_classes)) bits. With few classes, it is exhaustive.

    The first bits encode the class index in binary, so codewords are unique.
    """
    min_bits = (num_classes - 1).bit_length()
    index_bits = np.arange(num_classes) >> np.arange(min_bits)[:, None] & 1
    candidates = np.vstack(
        [
            index_bits,
            np.random.default_rng(0).integers(2, size=(200 * min_bits, num_classes)),
        ]
    )
    splits = [
        split
        for split in dict.fromkeys(map(tuple, candidates ^ candidates[:, :1]))
        if any(split)
    ]
    return 2 * np.array(splits[: 10 * min_bits], int).reshape(-1, num_classes).T - 1


def _hash_ngrams(words: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram starting at each character, per n-gram length, and the word offsets.

    An n-gram is a sequence of lowercased letters, which may begin or end with a word boundary. Bucket 0
    marks positions with no valid n-gram.
    """
    points, word_offsets = code_points(pc.utf8_replace_slice(words, 0, 0, " "))
    letters = map_characters(
        points,
        lambda character: ord(character.lower()[0]) if character.isalpha() else 0,
    )
    padded = np.pad(letters, (0, _MAX_NGRAM_LENGTH))

    def iter_buckets_by_length() -> Iterator[np.ndarray]:
        hashes = np.ones_like(letters)
        within_word = True
        has_letter = False
        for offset in range(_MAX_NGRAM_LENGTH):
            last_char = padded[offset : offset + len(letters)]
            hashes = (hashes + last_char) * _HASH_MULTIPLIER
            has_letter = has_letter | (last_char > 0)
            yield np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * (
                within_word & has_letter
            )
            within_word &= (last_char > 0) | (offset == 0)

    return iter_buckets_by_length(), word_offsets


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for label in batch["label"].unique():
            counts = np.zeros(_BUCKETS)
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                distinct_words, word_indices = Words(texts).distinct()
                ngrams, word_offsets = _hash_ngrams(distinct_words)
                occurrences = np.repeat(
                    np.bincount(word_indices), np.diff(word_offsets)
                )
                counts += sum(
                    np.bincount(buckets, occurrences, _BUCKETS) for buckets in ngrams
                )
            observed = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(observed)),
                    "bucket": observed,
                    "count": counts[observed],
                }
            )


def _compute_bit_weights(
    counts: pa.Table, languages: list[str], codewords: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio for each bit, weighting all languages equally."""
    language_idx = pc.index_in(counts["label"], pa.array(languages)).to_numpy()
    bucket = counts["bucket"].to_numpy()
    count = counts["count"].to_numpy()
    frequency = count / np.bincount(language_idx, count)[language_idx]
    unseen_freq = len(languages) / (count.sum() + 1)
    weights = np.zeros((_BUCKETS, codewords.shape[1]), np.float32)
    for bit, signs in enumerate(codewords.T):
        pos, neg = (
            np.bincount(bucket, frequency * mask[language_idx], _BUCKETS) / mask.sum()
            for mask in (signs > 0, signs < 0)
        )
        weights[:, bit] = np.log(
            (pos + _SMOOTHING * neg + unseen_freq)
            / (neg + _SMOOTHING * pos + unseen_freq)
        )
    return weights


def _margins(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log odds of each bit for each text, and whether the text contains any letters."""
    words = Words(texts)
    distinct_words, word_indices = words.distinct()
    ngrams, word_offsets = _hash_ngrams(distinct_words)
    ngrams, sums = list(ngrams), np.zeros((len(texts), weights.shape[1]), np.float32)
    for start in range(0, weights.shape[1], _BITS_PER_BATCH):
        bits = slice(start, start + _BITS_PER_BATCH)
        char_scores = reduce(
            iadd, (weights[:, bits].take(buckets, axis=0) for buckets in ngrams)
        )
        sums[:, bits] = totals(
            totals(char_scores, word_offsets, np.float32).take(word_indices, axis=0),
            words.bounds,
            np.float32,
        )
    ngram_counts = totals(
        sum(totals(buckets > 0, word_offsets) for buckets in ngrams)[word_indices],
        words.bounds,
    )
    return (
        sums * (_EVIDENCE / (ngram_counts + 4 * _EVIDENCE))[:, None],
        ngram_counts > 0,
    )


def _estimate_reliability(
    sample: DataFrame, languages: list[str], codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate the smoothed accuracy of each bit's classifier on each language's texts."""

    def predict_signs(texts: pa.Array) -> pa.ListArray:
        margins, _ = _margins(texts, weights)
        return to_list_array(
            np.sign(margins).ravel(), np.arange(len(texts) + 1) * margins.shape[1]
        )

    predictions = sample.select(
        "label",
        F.posexplode(apply_in_slices("text", predict_signs, "array<double>")).alias(
            "bit", "sign"
        ),
    )
    mean_sign_rows = (
        predictions.groupBy("label", "bit")
        .agg(F.sum("sign") / (F.count("*") + 2))
        .collect()
    )
    mean_sign_by_key = {
        (language, bit): value for language, bit, value in mean_sign_rows
    }
    mean_signs = [
        [mean_sign_by_key[language, bit] for bit in range(codewords.shape[1])]
        for language in languages
    ]
    return (1 + codewords * np.array(mean_signs)) / 2
