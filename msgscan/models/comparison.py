"""Comparison of four classifiers trained on the same features and evaluated on the same test set."""

import time

from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from msgscan.models.boosting import BoostSettings
from msgscan.models.forest import ForestSettings
from msgscan.operators import metrics
from msgscan.session import cached, materialize
from msgscan.sources.tables import create_small_df

BOOSTED_TREES = 30
RESULT_SCHEMA = """
    model_name string, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double,
    precision double, recall double, f1 double, false_positive_rate double, training_seconds double,
    scoring_ms_per_message double"""


def compare_models(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row of metrics and timings per model. Models run sequentially so their timings are comparable."""
    settings = ForestSettings()
    with cached(
        settings.with_terms(train_df).select("row_id", "is_spam", "terms")
    ) as documents:
        vocabulary = settings.fit_vocabulary(documents)
        prepared_df = settings.prepare(documents, vocabulary)
    holdout_df = materialize(
        settings.vectorize(settings.with_terms(test_df), vocabulary).select(
            "is_spam", "features"
        )
    )

    candidates = {
        "naive_bayes": NaiveBayes(),
        "random_forest": settings.learner(),
        "svm": LinearSVC(regParam=1e-3, maxIter=30, standardization=False),
        "boosted_trees": BoostSettings(learning_rate=0.3).learner(BOOSTED_TREES),
    }
    results = []
    for name, learner in candidates.items():
        fit_start = time.monotonic()
        # Copying drops the training summary, whose session reference can't always be serialized to the executors.
        model = learner.fit(prepared_df).copy()
        fit_end = time.monotonic()
        outcomes_df = model.transform(holdout_df).select(
            col("is_spam").alias("truth"), (col("prediction") == 1).alias("flagged")
        )
        summary = metrics.classification_metrics(outcomes_df).first()
        results.append(
            (
                name,
                *summary,
                fit_end - fit_start,
                1000 * (time.monotonic() - fit_end) / max(summary.n, 1),
            )
        )
    return create_small_df(train_df.sparkSession, results, RESULT_SCHEMA)
