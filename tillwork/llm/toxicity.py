"""Toxicity scoring with multiple-instance learning: sentences are scored, but only documents are labelled.

A sentence's log odds are a bias plus the weights of its word stems. A document is clean only if all its
sentences are, so its score is their noisy-OR. Fitting that score to the labels attributes toxicity to individual
sentences, so a single insult is not diluted by a long, harmless text. Sentences with no weighted stems contribute
nothing, so length alone does not raise the score. A per-document leak term absorbs toxicity no sentence explains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.batches import (
    Sentences,
    Words,
    apply_in_slices,
    to_list_array,
    lengths_to_offsets,
    is_unspaced,
    offsets_to_parent_indices,
    iter_slices,
    totals,
    utf8_bytes,
    decode_multibyte_chars,
)
from tillwork.llm.rows import sample_training_data, hash_to_uniform
from tillwork.llm.rule_ensemble import sigmoid
from tillwork.operators.tasks import Batches, map_batches
from tillwork.sources.scratch import materialize

_STEM_LENGTHS = range(3, 9)
_MIN_LIFT = 3
# A log-likelihood ratio that about one stem in a million reaches by chance.
_STRONG_EVIDENCE_THRESHOLD = 13
_ADAM_STEPS = 400
# The bias is fixed: the leak acts as the intercept, so the labels would not keep a learned bias low.
_BIAS = -12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon of weighted stems, and the log odds of the ``leak`` term.

    A stem is a lowercase prefix of a longer word, a whole word followed by a space, or a character
    bigram from a script written without spaces.
    """

    stems: pa.Array
    weights: np.ndarray
    bias: float
    leak: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, all_scripts=True)
        sentences = Sentences(words)
        sentence_idx, stem_idx = _find_stem_matches(words, sentences, self.stems)
        log_odds = self.bias + np.bincount(
            sentence_idx, self.weights[stem_idx], len(sentences.starts)
        )
        hazards = totals(
            np.logaddexp(0, log_odds) - np.logaddexp(0, self.bias), sentences.bounds
        )
        scores = -np.expm1(
            -hazards - np.logaddexp(0, self.leak) * (np.diff(sentences.bounds) > 0)
        )

        max_log_odds = np.full(len(texts), -np.inf)
        np.maximum.at(max_log_odds, sentences.texts, log_odds)
        is_top_contributor = (
            (log_odds == max_log_odds[sentences.texts])
            & (log_odds > self.bias)
            & (scores[sentences.texts] >= 0.5)
        )
        flagged_idx = np.flatnonzero((log_odds >= 0) | is_top_contributor)
        excerpts = [
            str(words.data[sentences.starts[i] : sentences.ends[i]], "utf-8").rstrip()
            for i in flagged_idx
        ]
        sentence_positions = (
            flagged_idx - sentences.bounds[sentences.texts[flagged_idx]]
        )
        fields = [
            sentence_positions,
            sigmoid(log_odds[flagged_idx]),
            pa.array(excerpts, pa.string()),
        ]
        offending = pa.StructArray.from_arrays(fields, ["sentence", "score", "text"])
        offending_by_text = to_list_array(
            offending, np.searchsorted(flagged_idx, sentences.bounds)
        )
        return pa.StructArray.from_arrays(
            [scores, offending_by_text], ["score", "offending"]
        )


def train_toxicity_model(
    examples: DataFrame,
    label: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 64 << 20,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train on documents whose ``label`` is 1 (toxic) or 0 (clean), using at most ``max_rows`` and ``max_bytes``.

    Spark finds the stems associated with toxic documents and the sentences that contain them. Only those
    positions are collected for fitting. With no toxic examples, the model flags nothing as toxic.

    ``penalty`` is an L1 penalty that suppresses spurious stems. Stems with strong evidence are exempt;
    otherwise an insult that only co-occurs with other insults would be explained away.
    """
    sample = sample_training_data(examples, label, max_rows).withColumn(
        "label", F.col("label").cast("int")
    )
    sample = _limit_total_bytes(sample, max_bytes)
    stems, evidence = _select_candidate_stems(sample)
    schema = (
        "struct<sentences: bigint, hits: array<struct<sentence: bigint, stem: int>>>"
    )
    bags = sample.withColumn(
        "bag", apply_in_slices("text", partial(_build_stem_bags, stems=stems), schema)
    )
    table = bags.select("doc_id", "label", "class_size", "bag.*").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    weights, leak = _fit_noisy_or(
        table, penalty * (evidence < _STRONG_EVIDENCE_THRESHOLD)
    )
    return ToxicityModel(stems.filter(weights > 0), weights[weights > 0], _BIAS, leak)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, a struct of the text's ``score`` from 0 to 1 and its ``offending`` sentences.

    Each offending sentence has a zero-based index, a score and its text. Sentences scoring at least 0.5 are
    reported; if a text reaches 0.5 only in aggregate, its highest-scoring sentences are reported instead.
    Null or blank text scores 0. Sentences end at a line break or at terminal punctuation in any script.
    """
    schema = "struct<score: double, offending: array<struct<sentence: bigint, score: double, text: string>>>"
    return docs.withColumn(
        "toxicity", apply_in_slices("text", lambda texts: model.judge(texts), schema)
    )


def _limit_total_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep rows in sampling order up to ``max_bytes``. The global window only processes a bounded sample's sizes."""
    sample_window = Window.orderBy(
        hash_to_uniform("doc_id") * F.col("class_size"), "doc_id", "label"
    )
    sizes = sample.select(
        "doc_id", "label", "class_size", F.octet_length("text").alias("bytes")
    )
    within_limit = sizes.withColumn("bytes", F.sum("bytes").over(sample_window)).filter(
        F.col("bytes") <= max_bytes
    )
    return sample.join(
        F.broadcast(materialize(within_limit)), ["doc_id", "label"], "left_semi"
    )


def _extract_stems(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the stems of each length with their source word indices. Words are split on punctuation first."""
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    word_idx = offsets_to_parent_indices(tokens.offsets.to_numpy())
    lengths = pc.utf8_length(tokens.values).to_numpy()
    for length in _STEM_LENGTHS:
        yield pc.utf8_slice_codeunits(
            tokens.values.filter(lengths > length), 0, length
        ), word_idx[lengths > length]
    yield pc.binary_join_element_wise(
        tokens.values.filter(lengths > 0), "", " "
    ), word_idx[lengths > 0]

    # Characters from scripts written without spaces all take three bytes in UTF-8.
    data, offsets = utf8_bytes(tokens.values)
    codepoints, starts, _ = decode_multibyte_chars(data)
    starts = starts[is_unspaced(codepoints)]
    token_idx = np.searchsorted(offsets, starts, side="right") - 1
    first_char_idx = np.flatnonzero((np.diff(starts) == 3) & (np.diff(token_idx) == 0))
    bigrams = data[starts[first_char_idx, None] + np.arange(6)].view("S6").ravel()
    yield pa.array(bigrams, pa.binary()).cast(pa.string()), word_idx[
        token_idx[first_char_idx]
    ]


def _find_stem_matches(
    words: Words, sentences: Sentences, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and stem index of every occurrence of ``stems``, in text order."""
    unique_words, inverse_idx = words.distinct()
    candidates, word_idx = zip(*_extract_stems(unique_words))
    matches = pc.index_in(pa.concat_arrays(candidates), stems)
    word_idx = np.concatenate(word_idx)[matches.is_valid().to_numpy(False)]
    counts = np.bincount(word_idx, minlength=len(unique_words))
    word_matches = to_list_array(
        matches.drop_null().take(np.argsort(word_idx, kind="stable")),
        lengths_to_offsets(counts),
    ).take(inverse_idx)
    return (
        offsets_to_parent_indices(
            word_matches.offsets.to_numpy()[sentences.word_bounds]
        ),
        word_matches.values.to_numpy(),
    )


def _count_stems(batches: Batches) -> Batches:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["label"], label)), 1 << 20
            ):
                words = Words(texts, all_scripts=True)
                sentences = Sentences(words)
                stems = pa.concat_arrays(
                    [stems for stems, _ in _extract_stems(words.distinct()[0])]
                ).unique()
                sentence_idx, stem_idx = _find_stem_matches(words, sentences, stems)
                text_stem_keys = (
                    pa.array(sentences.texts[sentence_idx] << 32 | stem_idx)
                    .unique()
                    .to_numpy()
                )
                doc_freqs = np.bincount(
                    text_stem_keys & 0xFFFFFFFF, minlength=len(stems)
                )
                yield pa.record_batch(
                    {
                        "stem": stems,
                        "toxic": doc_freqs * label,
                        "clean": doc_freqs * (1 - label),
                    }
                )


def _select_candidate_stems(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return high-lift stems that occur in multiple toxic documents, with their log-likelihood ratios."""
    num_toxic, num_clean = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    toxic = F.col("toxic")
    clean = F.col("clean")
    counts = map_batches(
        sample.select("text", "label"),
        _count_stems,
        "stem string, toxic bigint, clean bigint",
    )
    counts = counts.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    toxic_rate = (toxic + prior) / (toxic + clean + 1)
    evidence = toxic * F.log(toxic_rate / prior) + clean * F.log(
        (1 - toxic_rate) / (1 - prior)
    )
    candidates = counts.filter(
        (toxic > 1) & (toxic * num_clean >= _MIN_LIFT * clean * num_toxic)
    )
    table = (
        candidates.select("stem", evidence.alias("evidence")).toArrow().sort_by("stem")
    )
    return table["stem"].combine_chunks(), table["evidence"].to_numpy()


def _build_stem_bags(texts: pa.Array, stems: pa.Array) -> pa.StructArray:
    words = Words(texts, all_scripts=True)
    sentences = Sentences(words)
    sentence_idx, stem_idx = _find_stem_matches(words, sentences, stems)
    sentence_positions = sentence_idx - sentences.bounds[sentences.texts[sentence_idx]]
    hits = pa.StructArray.from_arrays(
        [sentence_positions, stem_idx], ["sentence", "stem"]
    )
    hits_by_text = to_list_array(hits, np.searchsorted(sentence_idx, sentences.bounds))
    return pa.StructArray.from_arrays(
        [np.diff(sentences.bounds), hits_by_text], ["sentences", "hits"]
    )


def _fit_noisy_or(bags: pa.Table, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak term with Adam, minimising log loss plus ``penalties @ weights``."""
    labels = bags["label"].to_numpy()
    sizes = bags["sentences"].to_numpy()
    hits = bags["hits"].combine_chunks()
    sample_weights = bags["class_size"].to_numpy() / np.bincount(labels)[labels]
    sample_weights = sample_weights * len(labels) / max(sample_weights.sum(), 1)
    sentence_positions, stem_idx = (
        field.to_numpy() for field in hits.flatten().flatten()
    )
    keys, sentence_idx = np.unique(
        offsets_to_parent_indices(hits.offsets.to_numpy()) << 32 | sentence_positions,
        return_inverse=True,
    )
    bag_idx, has_sentences = keys >> 32, sizes > 0

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        log_odds = _BIAS + np.bincount(sentence_idx, weights[stem_idx], len(keys))
        hazard = np.bincount(
            bag_idx, np.logaddexp(0, log_odds) - np.logaddexp(0, _BIAS), len(labels)
        )
        hazard = hazard + has_sentences * np.logaddexp(0, leak)
        bag_grad = sample_weights * np.where(
            labels == 1, -1 / np.expm1(np.clip(hazard, 1e-30, 30)), 1
        )
        stem_grad = np.bincount(
            stem_idx,
            (bag_grad[bag_idx] * sigmoid(log_odds))[sentence_idx],
            len(weights),
        )
        return np.append(
            stem_grad + penalties, bag_grad @ has_sentences * sigmoid(leak)
        )

    # Initialise the leak low, or it would absorb a small sample's few toxic documents before any stem is learned.
    params = np.append(np.zeros(len(penalties)), _BIAS)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _ADAM_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        params -= (
            0.5
            * (1 - step / _ADAM_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 0.01)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
