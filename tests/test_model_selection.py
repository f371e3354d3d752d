"""Test hyperparameter searches and alternative models, evaluated on held-out rows."""

import math
import re

import numpy as np
import pytest
from msgscan.models.comparison import compare_models
from msgscan.models.learning import prepare_training_data
from msgscan.models.recurrent import RecurrentModel
from msgscan.operators.feedback import join_ground_truth
from msgscan.sources.tables import read_table
from tests.support import document, write_tables


@pytest.fixture
def few_examples(tmp_path) -> str:
    """Return a data directory with synthetic messages separable by one word."""
    rows = [
        {"row_id": i, "message": ("hello", "prize")[i % 2], "is_spam": i % 2}
        for i in range(100)
    ]
    return write_tables(tmp_path / "in", labelled_messages=rows)


def test_tree_models_learn_rare_spam_token(spark):
    examples_df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "int(id % 1000 = 0 OR id % 2 = 1) AS is_spam",
        "CASE WHEN id % 1000 = 0 THEN 'jackpot' WHEN id % 2 = 1 THEN 'prize' END AS message",
    )
    false_negatives = dict(
        compare_models(examples_df, examples_df.filter("row_id < 3000"))
        .select("model_name", "fn")
        .collect()
    )
    assert false_negatives["boosted_trees"] == false_negatives["random_forest"] == 0


def test_recurrent_gradient_matches_finite_differences():
    model = RecurrentModel.untrained()
    labels = np.array([1.0, 0.0, 1.0])
    sequences = [np.array([3, 5, 3, 9]), np.array([], int), np.array([5])]

    def compute_loss(weights: np.ndarray) -> float:
        probs = RecurrentModel(weights).forward(sequences)[0]
        return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()

    perturbation = 1e-6 * np.random.default_rng(0).normal(size=len(model.weights))
    central_diff = (
        compute_loss(model.weights + perturbation)
        - compute_loss(model.weights - perturbation)
    ) / 2
    assert model.gradient(sequences, labels) @ perturbation == pytest.approx(
        central_diff, rel=1e-5
    )


def test_recurrent_model_is_sensitive_to_token_order():
    score, reversed_score = RecurrentModel.untrained().forward(
        [np.array([1, 2, 3]), np.array([3, 2, 1])]
    )[0]
    assert abs(score - reversed_score) > 1e-6


def test_recurrent_sparse_gradient_excludes_unused_embeddings():
    model = RecurrentModel.untrained()
    labels = np.array([1.0, 0.0])
    num_shared_weights = 16 * 16 + 16 + 1
    indices, gradient = model.sparse_gradient(
        [np.array([3, 5, 3]), np.array([5])], labels
    )
    assert (
        len(set(indices)) == np.count_nonzero(gradient) == 2 * 16 + num_shared_weights
    )
    assert (
        len(model.sparse_gradient([np.array([], int)] * 2, labels)[1])
        == num_shared_weights
    )


def test_rows_per_task_controls_training_partition_count(spark):
    examples_df = spark.range(200_000).selectExpr(
        "id AS row_id", "int(id % 2) AS is_spam"
    )
    training_df = prepare_training_data(examples_df, 200_000, rows_per_task=20_000)
    assert (training_df.rdd.getNumPartitions(), training_df.count()) == (10, 200_000)
