"""Test the classifiers against row-by-row Python reference scorers. The insults are synthetic."""

import re
from collections import Counter
from math import exp, log1p, prod, sqrt
from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents
from tests.llm.test_repeated_spans import split_sentences
from tillwork.llm.exact_copies import mark_exact_duplicates
from tillwork.llm.language import LanguageModel, train_language_model, with_language
from tillwork.llm.mixing import with_copy_counts
from tillwork.llm.quality import quality_score
from tillwork.llm.queries import (
    compute_production_targets,
    build_quality_model,
    read_table,
)
from tillwork.llm.rule_ensemble import RuleEnsemble
from tillwork.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity


@pytest.fixture(scope="module")
def texts(sample_docs) -> list[str]:
    return ["", " ", *(row["text"] for row in sample_docs[:150])]


@pytest.fixture(scope="module")
def toxicity(spark, data_root) -> ToxicityModel:
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    return train_toxicity_model(
        docs.join(labels, "doc_id").filter("crc32(string(doc_id)) % 5 != 0")
    )


def reference_sigmoid(log_odds: float) -> float:
    return 1 / (1 + exp(-log_odds))


def reference_toxicity_score(text: str, model: ToxicityModel) -> float:
    weights = dict(zip(model.stems.to_pylist(), model.weights))
    non_toxic_probs = []
    for sentence in split_sentences(text):
        words = re.findall(r"[^\W_]+", sentence.lower())
        stems = [
            word[:length] for word in words for length in range(3, min(len(word), 9))
        ]
        weight_sum = sum(
            weights.get(stem, 0) for stem in [*stems, *(f"{word} " for word in words)]
        )
        non_toxic_probs.append(
            (1 - reference_sigmoid(model.bias + weight_sum))
            / (1 - reference_sigmoid(model.bias))
        )
    return (
        1 - prod(non_toxic_probs) * (1 - reference_sigmoid(model.leak))
        if non_toxic_probs
        else 0
    )


def reference_quality_score(text: str, model: RuleEnsemble) -> float:
    words = re.findall(r"\S+", text, re.ASCII)
    characters = "".join(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    letter_counts = [sum(map(str.isalpha, word)) for word in words]
    digit_count = sum(
        character.isnumeric() and not character.isalpha() for character in characters
    )
    fractions = {
        "words": (len(words), 1),
        "word_length": (len(characters), len(words)),
        "sentence_length": (len(words), len(split_sentences(text))),
        "capital_share": (sum(map(str.isupper, characters)), sum(letter_counts)),
        "digit_share": (digit_count, len(characters)),
        "symbol_share": (
            len(characters) - sum(letter_counts) - digit_count,
            len(characters),
        ),
        "letterless_word_share": (letter_counts.count(0), len(words)),
        "short_word_share": (
            sum(0 < count <= 3 for count in letter_counts),
            len(words),
        ),
        "repeated_word_share": (len(words) - len(set(words)), len(words)),
        "top_word_share": (max(Counter(words).values(), default=1) - 1, len(words)),
        "stutter_share": (
            sum(word == next_word for word, next_word in zip(words, words[1:])),
            len(words),
        ),
        "repeated_triple_share": (len(trigrams) - len(set(trigrams)), len(words)),
    }
    features = {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in fractions.items()
    }
    matched_rules = [
        rule
        for rule in model.weights
        if all(
            (features[name] > threshold) == is_above
            for name, is_above, threshold in rule
        )
    ]
    return reference_sigmoid(
        model.intercept + sum(map(model.weights.get, matched_rules))
    )


def reference_language_prediction(text: str, model: LanguageModel) -> tuple[str, float]:
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        for start in range(len(code_points)):
            hash_value = 1
            for length, code_point in enumerate(code_points[start : start + 5], 1):
                hash_value = (hash_value + code_point) * 0x9E3779B9 % 2**32
                buckets += (
                    [max(hash_value >> 14, 1)] if code_point or length > 1 else []
                )
    if not buckets:
        return "und", 0
    margins = model.weights[buckets].sum(axis=0, dtype=float) * 8 / (len(buckets) + 32)
    odds = {}
    for language, codeword, reliability in zip(
        model.languages, model.codewords, model.reliability
    ):
        loss = sum(
            weight * log1p(exp(-bit * margin))
            for bit, weight, margin in zip(codeword, reliability, margins)
        )
        odds[language] = exp(-loss / reliability.sum() * sqrt(len(margins)))
    return max(odds, key=odds.get), max(odds.values()) / sum(odds.values())


def test_toxicity_score_matches_leaky_noisy_or_reference(spark, texts, toxicity):
    scored_rows = with_toxicity(
        documents(spark, enumerate(texts), ["toxicity"]), toxicity
    ).collect()
    assert [row.toxicity.score for row in scored_rows] == pytest.approx(
        [reference_toxicity_score(text, toxicity) for text in texts]
    )


def test_long_text_is_toxic_only_when_it_contains_an_insult(data_root, toxicity):
    docs, labels = (
        pq.read_table(data_root / "sf0.1" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    examples = docs.join(labels, "doc_id", join_type="inner").sort_by("doc_id")
    examples = examples.filter(
        [
            crc32(str(doc_id).encode()) % 5 == 0
            for doc_id in examples["doc_id"].to_pylist()
        ]
    )
    scored_examples = list(
        zip(
            examples.to_pylist(),
            toxicity.judge(examples["text"].combine_chunks()).to_pylist(),
        )
    )
    clean_texts = [
        row["text"]
        for row, prediction in scored_examples
        if not row["toxic"] and prediction["score"] < 0.1
    ]
    insult = next(
        span["text"]
        for _, prediction in scored_examples
        for span in prediction["offending"]
        if span["score"] > 0.99
    )
    words = "\n".join(clean_texts).split(" ")[:200_000]
    assert len(words) == 200_000

    clean_result, toxic_result = toxicity.judge(
        pa.array([" ".join(words), f"{' '.join(words)}\n{insult}"])
    ).to_pylist()
    assert clean_result["score"] < 0.5 < toxic_result["score"]
    assert [span["text"] for span in toxic_result["offending"]] == [insult]


def test_toxicity_model_learns_and_locates_insult_in_text_without_spaces(spark):
    rng = Random(0)

    def make_sentence(insult: str = "") -> str:
        return (
            insult.join(
                "".join(rng.choices("山川田日月火水木金土", k=5)) for _ in range(2)
            )
            + "。"
        )

    examples = [
        (
            i,
            make_sentence() + make_sentence("咕噜" * (i % 4 == 0)) + make_sentence(),
            int(i % 4 == 0),
        )
        for i in range(120)
    ]
    model = train_toxicity_model(
        spark.createDataFrame(examples, "doc_id bigint, text string, toxic int")
    )
    clean_text = "".join(make_sentence() for _ in range(30))
    toxic_sentence = make_sentence("咕噜")
    clean_result, toxic_result = model.judge(
        pa.array([clean_text, clean_text + toxic_sentence + make_sentence()])
    ).to_pylist()
    assert clean_result["score"] < 0.5 and [
        span["text"] for span in toxic_result["offending"]
    ] == [toxic_sentence]


def test_quality_score_matches_rule_ensemble_reference(spark, sample, texts):
    model = build_quality_model(spark, sample)
    scores = [
        score
        for (score,) in documents(spark, enumerate(texts))
        .select(quality_score("text", model))
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_quality_score(text, model) for text in texts]
    )


def test_predicted_language_minimizes_weighted_codeword_loss(spark, sample, texts):
    model = train_language_model(read_table(spark, sample, "documents"))
    predictions = [
        row.language
        for row in with_language(
            documents(spark, enumerate(texts), ["language"]), model
        ).collect()
    ]
    expected_names, expected_scores = zip(
        *(reference_language_prediction(text, model) for text in texts)
    )
    assert tuple(language.name for language in predictions) == expected_names
    assert [language.score for language in predictions] == pytest.approx(
        expected_scores, abs=1e-3
    )


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    output_columns = (
        "keep_id",
        "group_size",
        "kept",
        "source_size",
        "target",
        "rate",
        "copies",
    )
    docs = documents(spark, [(1, "one two", "web")], output_columns)
    result_df = with_copy_counts(
        mark_exact_duplicates(docs), compute_production_targets(docs)
    )
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert tuple(result_df.select(*output_columns).first()) == (1, 1, True, 2, 2, 1, 1)
