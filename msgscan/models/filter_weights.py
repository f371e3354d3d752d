"""Weights for the four filters, fitted from user feedback."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, forall

from msgscan.functions import stats
from msgscan.operators.feedback import FILTERS
from msgscan.session import materialize
from msgscan.sources.tables import create_small_df

L2_PENALTY = 0.0005


def fit_filter_weights(
    labelled_log_df: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a logistic regression of `truth` on the filter contributions, with L2 term `penalty` * sum(weight ** 2).

    Returns one row for the intercept and one per filter, or no rows unless both classes are present. Duplicate rows
    are aggregated first and weighted by their count, which does not change the optimum.
    """
    contributions = array(*(f"details.{name}" for name in FILTERS))
    weighted_df = materialize(
        labelled_log_df.filter(
            forall(contributions, lambda value: value.between(0.0, 1.0))
        )
        .groupBy("truth", contributions.alias("contributions"))
        .count()
        .withColumn("features", array_to_vector("contributions"))
    )
    row_count, class_count = weighted_df.agg(
        stats.total("count"), count_distinct("truth")
    ).first()
    weights = {}
    if class_count == 2:
        learner = LogisticRegression(
            labelCol="truth",
            weightCol="count",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=1_000,
        )
        model = learner.fit(weighted_df)
        weights = {
            "intercept": model.intercept,
            **dict(zip(FILTERS, model.coefficients.toArray().tolist())),
        }
    rows = ((term, weight, row_count) for term, weight in weights.items())
    return create_small_df(
        labelled_log_df.sparkSession, rows, "term string, weight double, n bigint"
    )
