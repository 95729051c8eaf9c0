"""Test classifier accuracy on held-out documents, plus small cases with synthetic labels, insults and languages."""

from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.tables import collect_rows
from tillwork.llm.language import (
    LanguageModel,
    generate_codewords,
    train_language_model,
    with_language,
)
from tillwork.llm.quality import (
    drop_low_quality,
    measure,
    quality_score,
    train_quality_model,
)
from tillwork.llm.queries import language_predictions, quality_scores, toxicity_scores
from tillwork.llm.rows import sample_candidates, sample_training_data
from tillwork.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic, sigmoid
from tillwork.llm.toxicity import train_toxicity_model, with_toxicity


def create_labelled_docs(spark, rows, label_type: str = "int"):
    docs = documents(
        spark,
        [
            (doc_id, text, None if label is None else str(label))
            for doc_id, text, label in rows
        ],
    )
    return docs.withColumn("mark", F.col("source").cast(label_type))


def held_out(scores_df, sf_dir, table_name: str) -> pd.DataFrame:
    scored = scores_df.toArrow().to_pandas()
    assert (
        scored.score.between(0, 1).all()
        and len(scored) == pq.read_metadata(sf_dir / "documents.parquet").num_rows
    )
    return scored[scored.held_out].merge(
        pq.read_table(sf_dir / f"{table_name}.parquet").to_pandas(), on="doc_id"
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (quality_scores, "quality", [0.97, 0.99]),
        (toxicity_scores, "toxic", [0.99, 0.88]),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, data_root, query, label, least_recalls
):
    rows = held_out(query(spark, data_root / "sf0.1"), data_root / "sf0.1", "labels")
    assert (
        (rows.predicted == rows[label]).groupby(rows[label]).mean() > least_recalls
    ).all()


def test_language_accuracy_on_held_out_documents(spark, sample):
    rows = held_out(language_predictions(spark, sample), sample, "documents")
    assert (rows.lang_pred == rows.lang).mean() > 0.99
    assert {crc32(str(doc_id).encode()) % 4 for doc_id in rows.doc_id} == {2}


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(quality_scores, 3, 1), (toxicity_scores, 5, 0)]
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_root, tmp_path, query, folds, fold
):
    source_dir = data_root / "sf0.001"
    labels = pq.read_table(source_dir / "labels.parquet").to_pandas()
    is_held_out = [
        crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id
    ]
    labels.loc[is_held_out, ["quality", "toxic"]] = (
        1 - labels.loc[is_held_out, ["quality", "toxic"]]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pq.read_table(source_dir / "documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert sorted(collect_rows(query(spark, tmp_path))) == sorted(
        collect_rows(query(spark, source_dir))
    )


def test_training_sample_is_bounded_and_keeps_minority_class(spark):
    examples_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'x' AS text", "if(id > 9, int(id < 30), NULL) AS mark"
    )
    class_counts_df = (
        sample_training_data(examples_df, "mark", 100)
        .groupBy("label", "class_size")
        .count()
    )
    assert sorted(collect_rows(class_counts_df)) == [(0, 2970, 80), (1, 20, 20)]


def test_sample_candidate_count_is_bounded_across_partitions(spark):
    ids_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "id AS doc_id", "least(id % 1000, 2) AS label"
    )
    assert 1000 < sample_candidates(ids_df, 1000).count() < 2500


def test_quality_features_match_hand_computed_values():
    features, blank, null = measure(
        pa.array(["Go on on. 12 Go on on. |", " ", None])
    ).to_pylist()
    char_ratios = [2 / 12, 2 / 17, 3 / 17]
    word_ratios = [2 / 8, 6 / 8, 3 / 8, 1 / 8, 0, 1 / 8]
    assert list(features.values()) == pytest.approx(
        [8, 17 / 8, 8 / 3, *char_ratios, *word_ratios]
    )
    assert not any(blank.values()) and null == blank


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((500, 8)) < 0.4
    labels = (
        rng.random(500) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(int)
    intercept, weights = fit_lasso_logistic(
        features, labels, np.full(500, 1 / 500), np.full(8, 0.03)
    )
    gradient = (sigmoid(intercept + features @ weights) - labels) @ features / 500
    assert (
        np.flatnonzero(weights).tolist() == [0, 1] and np.abs(gradient[2:]).max() < 0.03
    )
    assert gradient[:2] == pytest.approx([-0.03, 0.03], abs=1e-5)


def test_rule_ensemble_learns_conjunction(spark):
    features = dict(zip("xyz", np.random.default_rng(0).random((3, 600))))
    labels = ((features["x"] > 0.5) & (features["y"] <= 0.4)).astype(int)
    model = fit_rule_ensemble(features, labels, np.full(600, 1 / 600))
    test_df = spark.sql(
        "VALUES (0.9, 0.1, 0.5), (0.9, 0.9, 0.5), (0.1, 0.1, 0.5) AS corners (x, y, z)"
    )
    assert collect_rows(
        test_df.select(F.round(model.probability(F.struct("*")), 1))
    ) == [(1,), (0,), (0,)]
    assert {condition.feature for rule in model.weights for condition in rule} == {
        "x",
        "y",
    } and " and " in str(model)


def test_quality_model_handles_edge_cases(spark, odd_docs, no_docs):
    examples = [(i, generate_text(i, 2 + i % 9), 1) for i in range(40)] + [
        (-i, "BUY!! " * (i + 20), 0) for i in range(1, 20)
    ]
    examples += [(None, "x", 0), (50, None, 1), (51, "x", None), examples[0]]
    model = train_quality_model(create_labelled_docs(spark, examples), "mark")
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(odd_docs.select(quality_score("text", model)))
    )
    test_df = documents(spark, enumerate([generate_text(99, 5), "WIN!! " * 30]))
    assert collect_rows(drop_low_quality(test_df, model), "doc_id") == [(0,)]
    untrained_model = train_quality_model(create_labelled_docs(spark, []), "mark")
    assert collect_rows(drop_low_quality(odd_docs, untrained_model)) == [
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    ]
    assert drop_low_quality(no_docs, model).collect() == []


def test_locates_toxic_sentence_from_document_labels(spark, odd_docs, no_docs):
    labels = [int(i % 4 == 0) for i in range(80)]
    examples = [
        (
            i,
            f"{generate_text(i, 3)} You {'zorblax ' * label}lo. {generate_text(i, 2)}",
            label,
        )
        for i, label in enumerate(labels)
    ]
    model = train_toxicity_model(
        create_labelled_docs(
            spark, [*examples, (90, None, 1), (None, "x", 1), (91, "x", None)]
        ),
        "mark",
    )
    test_df = documents(
        spark,
        enumerate([f'{LONG_TEXT}\n"Mi ZORBLAXES!" {generate_text(7, 2)}', LONG_TEXT]),
    )
    toxic, clean = (row.toxicity for row in with_toxicity(test_df, model).collect())
    assert [(flagged.sentence, flagged.text) for flagged in toxic.offending] == [
        (2500, '"Mi ZORBLAXES!"')
    ]
    assert clean.score < 0.5 < toxic.score and clean.offending == []
    assert 1 - toxic.score == pytest.approx(
        (1 - clean.score) * (1 - toxic.offending[0].score), rel=0.01
    )

    scores = [row.toxicity.score for row in with_toxicity(odd_docs, model).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and max(scores) < 0.5
        and with_toxicity(no_docs, model).collect() == []
    )
    untrained_model = train_toxicity_model(create_labelled_docs(spark, []), "mark")
    assert (
        max(
            row.toxicity.score
            for row in with_toxicity(test_df, untrained_model).collect()
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("classes", "least_distance"), [(2, 1), (4, 4), (9, 12), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(classes, least_distance):
    codewords = generate_codewords(classes)
    distances = (codewords[:, None] != codewords).sum(axis=2)
    assert distances[np.triu_indices(classes, 1)].min() >= least_distance


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(4)
    reliability = np.ones((4, 7))
    single_bit_errors = codewords[2] * (1 - 2 * np.eye(7))
    model = LanguageModel(list("abcd"), codewords, reliability, np.empty((0, 7)))
    assert (model.decode(3 * single_bit_errors).argmax(axis=1) == 2).all()
    high_confidence_error = single_bit_errors[:1] * [9, 1, 1, 1, 1, 1, 1]
    assert model.decode(high_confidence_error).argmax() != 2
    reliability[2, 0] = 0.05
    assert model.decode(high_confidence_error).argmax() == 2


def test_language_model_handles_mixed_languages_and_edge_cases(
    spark, odd_docs, no_docs
):
    rng = Random(0)
    alphabets = {"latin": "abcdef", "greek": "αβγδεζ", "han": "山川田日月火"}

    def random_text(language: str) -> str:
        return " ".join(
            "".join(rng.choices(alphabets[language], k=4)) for _ in range(60)
        )

    examples = [
        (i, random_text(name), name) for i, name in enumerate(list(alphabets) * 10)
    ]
    examples += [(98, None, "han"), (99, "x", None)]
    model = train_language_model(
        create_labelled_docs(spark, examples, "string"), "mark"
    )
    texts = [
        random_text("latin").upper(),
        random_text("greek"),
        random_text("han"),
        "жук",
        f"{random_text('latin')} {random_text('greek')}",
    ]
    predictions = [
        row.language
        for row in with_language(documents(spark, enumerate(texts)), model).collect()
    ]
    assert [language.name for language in predictions[:3]] == list(
        alphabets
    ) and predictions[3].name in alphabets
    assert [language.ambiguous for language in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ]

    names = [row.language.name for row in with_language(odd_docs, model).collect()]
    assert [index for index, name in enumerate(names) if name == "und"] == [0, 1, 2, 8]
    assert with_language(no_docs, model).collect() == []
    for training_rows, expected in (
        ([], ("und", 0, True)),
        (examples[:1], ("latin", 1, False)),
    ):
        minimal_model = train_language_model(
            create_labelled_docs(spark, training_rows, "string"), "mark"
        )
        assert collect_rows(
            with_language(documents(spark, [(1, "abc")]), minimal_model), "language.*"
        ) == [expected]
