"""Tests for the ordinal regression model and its held-out accuracy. Toxic terms are synthetic."""

import math
import random

import pytest

from mobility.llm import jobs, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import rows

WEIGHTS = {"grumf": 1.5, "snörk": 3.0, "blarx": 5.0}
THRESHOLDS = [2.0, 4.0, 7.0]


def make_labels_df(spark, grades):
    return spark.createDataFrame(list(grades), "doc_id long, grade int")


def test_training_recovers_shared_weights_and_ordered_thresholds(spark):
    rng, texts, grades = random.Random(1), [], []
    for seed in range(4000):
        toxic_words = [word for word in WEIGHTS if rng.random() < 0.3]
        quantile = rng.random()
        latent = sum(WEIGHTS[word] for word in toxic_words) + math.log(
            quantile / (1 - quantile)
        )
        texts.append(f"{prose(seed, 8)} “{'! '.join(toxic_words).upper()}”")
        grades.append(sum(latent > threshold for threshold in THRESHOLDS))
    model = toxicity.train(
        make_df(spark, make_documents(texts)), make_labels_df(spark, enumerate(grades))
    )
    learned_weights = dict(zip(model.terms, model.weights))
    assert {word: learned_weights[word] for word in WEIGHTS} == pytest.approx(
        WEIGHTS, rel=0.3
    )
    assert model.grades == [0, 1, 2, 3]
    assert model.thresholds == pytest.approx(THRESHOLDS, rel=0.3)


def test_severity_is_expected_value_of_grade(spark):
    model = toxicity.SeverityModel(
        list(WEIGHTS), list(WEIGHTS.values()), [0, 1, 2, 5], THRESHOLDS
    )
    texts = [*EDGE_CASE_TEXTS, "Grumf, grumf!", f"{prose(1, 100_000)} SNÖRK blarx"]
    scored = toxicity.score(make_df(spark, make_documents(texts)), model)
    weight_sums = [0] * len(EDGE_CASE_TEXTS) + [1.5, 8]
    for (_, *actual), weight_sum in zip(
        rows(scored, "doc_id", "severity", "p_toxic", "toxic"), weight_sums
    ):
        p_above = [
            1 / (1 + math.exp(threshold - weight_sum)) for threshold in THRESHOLDS
        ]
        assert actual == pytest.approx(
            [p_above[0] + p_above[1] + 3 * p_above[2], p_above[0], weight_sum > 2]
        )


@pytest.mark.parametrize(
    ("grades", "severity"),
    [
        ([], 0.0),
        ([(None, 1), (0, None), (99, 1)], 0.0),
        ([(0, 2), (0, 2), (3, 2)], 2.0),
    ],
)
def test_scores_are_constant_with_fewer_than_two_grades(spark, grades, severity):
    docs = make_df(spark, make_documents(EDGE_CASE_TEXTS))
    scored = toxicity.score(
        docs, toxicity.train(docs, make_labels_df(spark, grades), toxic_grades=3)
    )
    assert set(rows(scored, "severity", "toxic")) == {(severity, severity > 0)}


def test_two_grade_model_predicts_class_prior_without_informative_terms(spark):
    docs = make_df(spark, make_documents("abcd"))
    model = toxicity.train(
        docs, make_labels_df(spark, enumerate([0, 0, 0, 1])), toxic_grades=3
    )
    assert toxicity.score(docs, model).first().p_toxic == pytest.approx(0.25, abs=1e-3)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root, tmp_path
):
    labels = read_rows(data_root / "sf0.1", "labels")
    test_labels = {row["doc_id"]: row["toxic"] for row in labels[::4]}
    train_labels = [row for row in labels if row["doc_id"] not in test_labels]
    data_dir = write_corpus(
        tmp_path, documents=read_rows(data_root / "sf0.1"), labels=train_labels
    )
    scored = [
        row
        for row in jobs.toxicity_severity(spark, data_dir).collect()
        if row[0] in test_labels
    ]
    toxic, clean = (
        [row for row in scored if test_labels[row.doc_id] == label] for label in (1, 0)
    )
    assert sum(row.toxic for row in toxic) >= 0.9 * len(toxic)
    assert sum(row.toxic for row in clean) <= 0.01 * len(clean)
    assert {round(row.severity) for row in toxic} >= {1, 2, 3}
