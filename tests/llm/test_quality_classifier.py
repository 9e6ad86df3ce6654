"""Test the quality classifier on held-out documents and on ratings sampled from a known model."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from quakehouse.llm import quality_classifier as classifier
from quakehouse.llm.queries import table as read_table
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id="bigint", grade="int")


def test_keeps_only_high_quality_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = read_table(spark, data_dir, "documents")
    ratings_df = classifier.ratings_from_labels(read_table(spark, data_dir, "labels"))
    model = classifier.fit(docs, ratings_df.where("doc_id % 4 > 0"))
    held_out_by_grade = (
        classifier.classify(docs, model)
        .join(ratings_df.where("doc_id % 4 = 0"), "doc_id")
        .groupBy("grade")
    )
    toxic, poor, good = sorted(
        held_out_by_grade.agg(
            F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
        ).collect()
    )
    assert toxic[1] < 0.1 and poor[1] < 0.02 and good[1] > 0.99
    assert toxic[2] < 0.5 < poor[2] < 1.5 < good[2]


def test_fit_recovers_shared_weights_and_ordered_thresholds(spark):
    rng = random.Random(0)
    true_weights = {"lucid": 1.5, "muddled": -2.0, "neutral": 0.0}
    thresholds = (-2, -0.5, 0.5, 2)
    rows, grades = [], []
    for doc_id in range(6000):
        words = [word for word in true_weights if rng.random() < 0.4]
        latent_score = sum(map(true_weights.get, words)) + math.log(
            1 / rng.random() - 1
        )
        rows.append((doc_id, " ".join(words)))
        grades.append(
            (doc_id, sum(latent_score > threshold for threshold in thresholds))
        )
    model = classifier.fit(
        documents(spark, rows), make_ratings_df(spark, grades), n_grades=5
    )
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)
    scored = (
        classifier.classify(
            documents(spark, enumerate(true_weights)), model, min_grade=2
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        list(true_weights.values()), abs=0.2
    )
    assert [row.kept for row in scored] == [True, False, True]


def test_handles_edge_case_documents_and_ratings(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30) + " spam" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    grades = [(doc_id, 2 * (doc_id % 4 > 0)) for doc_id in range(200)]
    docs = documents(spark, rows)
    model = classifier.fit(
        docs,
        make_ratings_df(
            spark, [*grades, (0, 2), (None, 0), (1, None), (2, 7), (555, 0), (8999, 2)]
        ),
    )
    assert model == classifier.fit(
        documents(spark, rows[::-1]).repartition(3),
        make_ratings_df(spark, [*grades, (8999, 2)]),
    )

    expected = [(doc_id, "spam" not in (text or "")) for doc_id, text in rows]
    assert_rows_equal(
        classifier.classify(docs, model).select("doc_id", "kept"), expected
    )
    filtered_df = classifier.filter_by_quality(docs, model)
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, is_kept in expected if is_kept],
    )
    assert_columns_preserved(filtered_df, docs)
    assert not classifier.fit(docs, make_ratings_df(spark, grades), max_rows=3).weights
    assert not classifier.fit(
        docs, make_ratings_df(spark, grades), max_features=100
    ).weights


def test_untrained_model_keeps_all_documents(spark):
    model = classifier.fit(documents(spark, []), make_ratings_df(spark, []))
    assert classifier.classify(documents(spark, []), model).isEmpty()
    assert classifier.filter_by_quality(
        documents(spark, make_edge_case_rows()), model
    ).count() == len(make_edge_case_rows())


def test_labels_map_to_grades_when_unambiguous(spark):
    cases = [
        (1, 1, 0),
        (0, 1, 0),
        (None, 1, 0),
        (0, 0, 1),
        (0, None, 1),
        (1, 0, 2),
        (1, None, None),
        (None, 0, None),
    ]
    labels = table(
        spark,
        [(doc_id, *row[:2]) for doc_id, row in enumerate(cases)],
        doc_id="bigint",
        quality="int",
        toxic="int",
    )
    assert_rows_equal(
        classifier.ratings_from_labels(labels),
        [(doc_id, row[2]) for doc_id, row in enumerate(cases)],
    )
