"""Test the ordinal regression toxicity model on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsieve.llm import jobs
from starsieve.llm.ordinal import fit_cumulative_link
from starsieve.llm.toxicity import drop_toxic, grade_severity, train_severity
from starsieve.sources.inputs import read_table, create_small_df
from tests.helpers import to_records, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, make_documents_df, make_random_text

# Synthetic word stems representing abusive language of increasing severity.
STEMS = {0: "", 1: "zqyx", 2: "wxqz", 4: "yzwq"}


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, grade int")


def graded_text(seed, grade):
    toxic_words = (STEMS[grade] + make_random_text(-seed - n, 1) for n in range(3))
    return " ".join([make_random_text(seed, 60), *toxic_words])


@pytest.fixture(scope="module")
def model(spark):
    grades = random.Random(1).choices(list(STEMS), [6, 1, 1, 1], k=600)
    docs_df = make_documents_df(spark, [*map(graded_text, range(600), grades), None])
    return train_severity(
        docs_df,
        make_labels_df(
            spark, [*enumerate(grades), (600, 0), (0, None), (None, 1), (999, 3)]
        ),
    )


def test_fit_recovers_known_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    row_indices, feature_indices = np.indices(features.shape).reshape(2, -1)
    fitted_params = fit_cumulative_link(
        row_indices, feature_indices, features.ravel(), levels, 3, 0.5
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.12
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    assert (
        model.grades.tolist() == list(STEMS) and (np.diff(model.thresholds) > 0).all()
    )
    grades = list(STEMS) * 25
    predictions = by_id(
        grade_severity(
            make_documents_df(spark, list(map(graded_text, range(1000, 1100), grades))),
            model,
        )
    )
    assert (
        np.mean([predictions[i]["grade"] == grade for i, grade in enumerate(grades)])
        >= 0.95
    )
    assert (
        np.mean(
            [abs(predictions[i]["severity"] - grade) for i, grade in enumerate(grades)]
        )
        < 0.15
    )


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(7, 400_000),
        (3, "x"),
        (None, "no id"),
        (99, graded_text(2000, 2)),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"toxic": F.lit("own"), "row": F.lit(1)}
    )
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(
        docs_df.where(~F.col("doc_id").eqNullSafe(99))
    )
    assert grade_severity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("known", "grade"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 2)], 2)]
)
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, known, grade):
    docs_df = make_documents_df(spark, ["one", None])
    predictions_df = grade_severity(
        docs_df, train_severity(docs_df, make_labels_df(spark, known))
    )
    assert (
        to_sorted_tuples(predictions_df.select("severity", "grade", "toxic"))
        == [(grade, grade, grade > 0)] * 2
    )


def test_predicts_base_rate_without_informative_features(spark):
    docs_df = make_documents_df(spark, [None, "", "a", "b"])
    predictions_df = grade_severity(
        docs_df,
        train_severity(
            docs_df, make_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
        ),
    )
    assert [row["severity"] for row in to_records(predictions_df)] == pytest.approx(
        [0.25] * 4, abs=1e-3
    )


def test_held_out_accuracy_on_sample(spark, large_sample):
    labels_df = read_table(spark, large_sample.dir, "labels").withColumnRenamed(
        "toxic", "truth"
    )
    docs_df = read_table(spark, large_sample.dir, "documents")
    trained_model = train_severity(
        docs_df, labels_df.where("doc_id % 3 > 0").withColumnRenamed("truth", "grade")
    )
    assert trained_model.grades.tolist() == [0, 1, 2, 3]
    held_out_df = grade_severity(docs_df, trained_model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    predictions_pdf = held_out_df.select("truth", "quality", "toxic").toPandas()
    assert predictions_pdf.query("truth == 0").toxic.mean() < 0.01
    assert predictions_pdf.query("truth == 1 and quality == 1").toxic.mean() > 0.98
    # Most low-quality texts labelled toxic no longer contain abuse, so no model can detect them.
    assert predictions_pdf.query("truth == 1").toxic.mean() > 0.9


def test_job_grades_every_document(spark, sample):
    predictions = by_id(jobs.toxicity_grades(spark, sample.dir))
    assert len(predictions) == len(sample.query("FROM documents"))
    labels = to_records(sample.query("FROM labels"))
    assert (
        np.mean([predictions[row["doc_id"]]["toxic"] == row["toxic"] for row in labels])
        > 0.98
    )
