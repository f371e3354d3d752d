"""Tests for random forests on sparse data that is too wide to densify, using synthetic features."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from msgscan.models import sparse_rows
from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.models.learning import classify, prepare_training_data
from msgscan.plans.common import train_default_model
from msgscan.sources.tables import read_examples
from tests.support import write_tables


def scores(scored_df) -> list[float]:
    return [row.spam_probability for row in scored_df.orderBy("row_id").collect()]


def test_forest_fits_wide_data_without_densifying_and_uses_rare_terms(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("The rows were unpacked")
    )
    df = spark.range(10_000).selectExpr(
        "id AS row_id",
        "int(id % 500 = 0 OR id % 3 = 1) AS is_spam",
        "concat('w', id % 5000, CASE WHEN id % 500 = 0 THEN ' jackpot' WHEN id % 3 = 1 THEN ' prize' ELSE '' END)"
        " AS message",
    )
    model = ForestModel.fit(df, ForestSettings(trees=60))
    top_terms = model.term_importances(spark).orderBy("term_rank").collect()
    assert (
        top_terms[0].term == "prize"
        and {row.term: row.importance for row in top_terms}["jackpot"] > 0
    )
    model.save(spark, str(tmp_path))
    assert scores(ForestModel.load(spark, str(tmp_path)).score(df)) == scores(
        model.score(df)
    )


def test_tree_matches_mllib_without_random_sampling(spark, monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.integers(12, size=(3_000, 2))
    labels = rng.random(3_000) < values.prod(axis=1) / 121
    rows = [
        (i, int(label), Vectors.dense(row))
        for i, (label, row) in enumerate(zip(labels, values))
    ]
    weight = (0.75 + col("is_spam")).alias("weight")
    df = prepare_training_data(
        spark.createDataFrame(rows, ["row_id", "is_spam", "features"]),
        3_000,
        "features",
        weight,
    )
    estimator = (
        ForestSettings(trees=1, min_split=60, bins=16).learner().setBootstrap(False)
    )
    expected = estimator.fit(df)
    monkeypatch.setattr(sparse_rows, "MOST_UNPACKED_BYTES", 0)
    model = estimator.fit(df)
    assert model.totalNumNodes == expected.totalNumNodes > 7
    assert scores(classify(model, df)) == pytest.approx(scores(classify(expected, df)))
    assert model.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_forest_is_accurate_and_independent_of_block_count(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(sparse_rows, "MOST_UNPACKED_BYTES", 0)
    examples = read_examples(spark, data_dir)
    baseline_df = train_default_model(spark, data_dir).score(examples)
    monkeypatch.setattr(sparse_rows, "_FEWEST_ROWS_PER_BLOCK", 300)
    assert scores(train_default_model(spark, data_dir).score(examples)) == scores(
        baseline_df
    )
    assert baseline_df.filter("prediction = is_spam").count() >= 0.93 * examples.count()


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_or_empty_vocabulary_gives_constant_predictions(
    spark, tmp_path, monkeypatch, label
):
    monkeypatch.setattr(sparse_rows, "MOST_UNPACKED_BYTES", 0)
    rows = [
        {"row_id": i, "message": "same" * label or None, "is_spam": label}
        for i in range(30)
    ]
    input_dir = write_tables(tmp_path, labelled_messages=rows)
    assert set(
        scores(
            train_default_model(spark, input_dir).score(read_examples(spark, input_dir))
        )
    ) == {label}


def test_weighted_average_of_subforests_matches_full_forest(spark, monkeypatch):
    monkeypatch.setattr(sparse_rows, "MOST_UNPACKED_BYTES", 0)
    rows = [
        (i, int(i % 7 < 2 + 3 * (i % 2)), Vectors.dense([i % 2]), 1.0)
        for i in range(200)
    ]
    examples = spark.createDataFrame(rows, ["row_id", "is_spam", "features", "weight"])
    df = prepare_training_data(examples, 200, "features", "weight")
    estimator = ForestSettings(trees=5).learner()
    scores_a, scores_b = (
        np.array(scores(classify(model, df)))
        for model in estimator.fit_in_parts(df, [0, 2, 5])
    )
    assert (2 * scores_a + 3 * scores_b) / 5 == pytest.approx(
        scores(classify(estimator.fit(df), df))
    )


def test_bin_thresholds_use_fewer_tasks_than_small_input_partitions(spark):
    rows = [(Vectors.sparse(2, [0], [i % 3 + 1]),) for i in range(90)]
    df = spark.createDataFrame(rows, ["features"]).repartition(40).localCheckpoint()
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "bin borders")
    try:
        assert sparse_rows.thresholds(df, 4).tolist() == [[0.5, 1.5, 2.5], [np.inf] * 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("bin borders")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(
            stage_info.numTasks
            for stage_info in map(tracker.getStageInfo, stages)
            if stage_info
        )
        < 40
    )
