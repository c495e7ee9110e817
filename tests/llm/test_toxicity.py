"""Test the ordinal regression toxicity model on synthetic texts with placeholder insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from trailhouse.llm.corpus import read_table
from trailhouse.llm.toxicity import fit_toxicity_model

INSULTS = ["", "grumpf", "blargh", "zoglot"]
LABELS_SCHEMA = "doc_id long, grade int"


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    grades = rng.choices(range(4), [5, 2, 2, 1], k=count)
    return [
        f"{generate_text(rng, 40)} {INSULTS[grade].upper()}!" for grade in grades
    ], grades


def predict_toxicity(spark, model, texts):
    docs = create_documents_df(spark, texts, clashing="grade severity")
    return [
        prediction for (prediction,) in docs.select(model.predict("text")).collect()
    ]


def test_fits_four_grades_with_shared_weight_vector(spark):
    texts, grades = generate_labelled_texts(0, 600)
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (None, 3),
        (1, None),
        (9_999, 3),
        (600, 0),
    ]
    docs = create_documents_df(spark, [*texts, None], clashing="grade feature")
    model = fit_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, labels, "text"), max_examples=400
    )
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert (np.diff(model.thresholds) > 0).all()

    held_out_texts, expected = generate_labelled_texts(1, 100)
    predictions = predict_toxicity(spark, model, held_out_texts)
    assert [row.grade for row in predictions] == expected
    assert [row.severity for row in predictions] == pytest.approx(expected, abs=0.3)
    assert all(
        row.grade == 0 for row in predict_toxicity(spark, model, EDGE_CASE_TEXTS)
    )


def test_severity_is_mean_grade_without_informative_features(spark):
    labels = table(spark, LABELS_SCHEMA, list(enumerate([0] * 6 + [1] * 3 + [4])))
    model = fit_toxicity_model(
        create_documents_df(spark, list(map(str, range(10)))), labels
    )
    assert predict_toxicity(spark, model, [None])[0] == pytest.approx(
        (0.7, 0, 0.4), abs=0.01
    )


@pytest.mark.parametrize("labels, expected", [([], (0, 0, 0)), ([(0, 2)], (2, 2, 1))])
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, labels, expected
):
    model = fit_toxicity_model(
        create_documents_df(spark, ["text"]), table(spark, LABELS_SCHEMA, labels)
    )
    assert predict_toxicity(spark, model, ["text", None]) == [expected] * 2


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium):
    docs = read_table(spark, medium, "documents")
    is_held_out = F.col("doc_id") % 4 == 0
    labels = read_table(spark, medium, "labels").withColumnRenamed("toxic", "grade")
    model = fit_toxicity_model(docs, labels.filter(~is_held_out))
    held_out = docs.join(labels.filter(is_held_out), "doc_id")
    y_true, y_pred = np.array(
        held_out.select("grade", model.predict("text")["grade"]).collect()
    ).T
    assert y_pred[y_true == 1].mean() >= 0.6
    assert y_pred[y_true == 0].mean() <= 0.03
