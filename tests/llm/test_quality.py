"""Tests for the quality classifier: held-out accuracy and agreement with Bayes' rule."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import make_edge_case_rows, documents, prose
from tests.support.tables import create_df
from tickertalk.llm import quality
from tickertalk.llm.queries import quality_scores
from tickertalk.llm.tables import load

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text using all caps, symbol noise or repetition."""
    words = prose(seed, 60 + seed % 200).split()
    variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        words[:3] * 40,
    )
    return " ".join(variants[seed % 3])


def create_features_df(spark, rows):
    return documents(spark, rows).withColumn(
        "statistics", quality.extract_features("text")
    )


def test_held_out_recall_on_sample_data(spark, larger_data):
    scores_df = (
        quality_scores(spark, larger_data)
        .join(load(spark, larger_data, "labels"), "doc_id")
        .filter("held_out")
    )
    recalls = dict(
        scores_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert min(recalls[0], recalls[1]) > 0.97


def test_filter_keeps_unlabelled_high_quality_documents_and_all_columns(spark):
    rows = [
        (
            seed,
            (
                make_low_quality_text(seed)
                if seed % 4 == 0
                else prose(seed, 20 + 3 * seed)
            ),
        )
        for seed in range(240)
    ]
    edge_case_labels = [(None, 1), (201, None), (202, 7), (1, 1), (77_777, 0)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(seed, int(seed % 4 > 0)) for seed in range(160)] + edge_case_labels,
    )
    docs = documents(spark, rows)
    filtered_df = quality.filter_by_quality(docs, labels_df, 0.7)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        seed for seed in range(240) if seed % 4
    }


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(9003, 1), (9007, 1)], 0.75), ([(9003, 1), (9007, 0)], None)],
)
def test_scores_all_edge_cases_with_few_or_no_labels(spark, labels, expected):
    features_df = create_features_df(spark, make_edge_case_rows())
    model = quality.fit_classifier(features_df, create_df(spark, LABELS_SCHEMA, labels))
    scores = [row[0] for row in features_df.select(model.score("statistics")).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    if expected:
        assert scores == pytest.approx([expected] * len(scores), abs=1e-6)


def test_empty_input(spark):
    assert (
        quality.filter_by_quality(
            documents(spark, []), create_df(spark, LABELS_SCHEMA, []), 0.7
        ).collect()
        == []
    )


def test_scores_match_bayes_rule_without_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 100
        for count in (60, 140)
    ]
    augmented = [np.insert(rows, 0, 1, axis=1) for rows in class_samples]
    model = quality.fit_from_moments(
        np.array([rows.T @ rows for rows in augmented]), pooling=0, sphering=0
    )

    points = rng.normal(size=(20, 3))
    joint_densities = []
    for rows in class_samples:
        covariance = np.cov(rows.T, bias=True)
        deviations = points - rows.mean(axis=0)
        squared_mahalanobis = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        joint_densities.append(
            (len(rows) + 1)
            * np.exp(-squared_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(points) == pytest.approx(
        joint_densities[1] / sum(joint_densities), abs=1e-3
    )
