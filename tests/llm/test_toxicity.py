"""Tests for the toxicity classifier. The "insults" are made-up nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quarterbook.llm import logistic, toxicity
from quarterbook.llm.arrays import sizes_to_offsets
from quarterbook.sources.tables import create_literal_table
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, generate_text

INSULTS = ["grubwit", "Snarflob", "zörchling"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_examples(count, seed):
    """Generate random texts, inserting two insults into every fourth one."""
    rng = random.Random(seed)
    insults = [
        " ".join(rng.choices(INSULTS, k=2)) if index % 4 == 0 else ""
        for index in range(count)
    ]
    return [
        f"{generate_text(rng, rng.randint(5, 60))} {phrase}, {generate_text(rng, 9)}"
        for phrase in insults
    ]


def labels(spark, count):
    return create_literal_table(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train_toxicity_model(
        documents(spark, generate_examples(300, 1)), labels(spark, 300)
    )


def test_classifies_unseen_texts(spark, model):
    rows = toxicity.score_toxicity(
        documents(spark, generate_examples(200, 2)), model
    ).collect()
    assert all(
        row.predicted == (row.doc_id % 4 == 0) == (row.score >= 0.3) for row in rows
    )


def test_detects_insult_variants_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(5), 200_000)
    docs_df = documents(spark, [clean_text, f"{clean_text} GRUBWITS!snarflobbing"])
    rows = index_by_id(toxicity.score_toxicity(docs_df, model).drop("text"))
    assert (rows[0].predicted, rows[1].predicted) == (0, 1)


def test_scores_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, (None, None), (None, None)]
    ).withColumn("score", lit("x"))
    rows = toxicity.score_toxicity(docs_df, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 < row.score < 0.3 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_features_have_expected_log_count_ratios(spark):
    docs_df = documents(
        spark, ["x" if doc_id % 4 == 0 else "y y" for doc_id in range(40)]
    )
    ratios = toxicity.train_toxicity_model(docs_df, labels(spark, 40)).features.ratios
    assert sorted(ratios) == pytest.approx(
        [np.log((1 / 11) / (31 / 31)), np.log((11 / 11) / (1 / 31))]
    )


def test_capped_training_sample_is_invariant_to_duplicates_and_partitioning(spark):
    texts = generate_examples(120, 1)
    dirty_labels_df = (
        labels(spark, 500)
        .union(labels(spark, 50))
        .union(create_literal_table(spark, [(None, 1), (3, None)], LABELS_SCHEMA))
    )
    clean_model = toxicity.train_toxicity_model(
        documents(spark, texts, 1), labels(spark, 120), max_examples=60
    )
    dirty_model = toxicity.train_toxicity_model(
        documents(spark, [*enumerate(texts)] * 2, 5), dirty_labels_df, max_examples=60
    )
    assert (
        np.array_equal(clean_model.weights, dirty_model.weights)
        and clean_model.bias == dirty_model.bias
    )


def test_scores_default_to_prior_without_labels(spark):
    docs_df = documents(spark, generate_examples(8, 1))
    rows = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity_model(docs_df, labels(spark, 0))
    ).collect()
    assert [row.score for row in rows] == pytest.approx([logistic.PRIOR] * 8)


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((400, 12)) < 0.3
    scales = rng.uniform(-3, 3, 12)
    targets = rng.random(400) < logistic.sigmoid(
        3 * feature_matrix[:, 0] - 2 * feature_matrix[:, 1] - 1.0
    )
    feature_indices = feature_matrix.nonzero()[1]
    offsets = sizes_to_offsets(feature_matrix.sum(axis=1))
    weights, bias = logistic.fit_logistic(
        feature_indices, offsets, scales, targets, np.ones(400), 2
    )
    residuals = logistic.sigmoid(feature_matrix @ (weights * scales) + bias) - targets
    gradient = scales * (residuals @ feature_matrix) + 2 * logistic.RIDGE * weights
    assert gradient[weights != 0] == pytest.approx(
        -2 * np.sign(weights[weights != 0]), abs=1e-2
    )
    assert np.all(np.abs(gradient[weights == 0]) <= 2.01)
