"""Shared helpers for preparing MLlib training data and post-processing predictions.

Labelled examples have the columns row_id, message and is_spam (0 or 1).
"""

import math

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from msgscan.session import materialize

DECISION_THRESHOLD = 0.5
# A term's weight is 0 in most rows. MLlib splits there first, and would spend more bins on the smallest weights.
BINS_PER_TERM = 4
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MIN_ROWS_PER_TASK = 250
_MOST_ROWS_PER_TASK = 10_000
_SMALL_DATASET_TASKS = 8


def part(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the named dataset split."""
    return df.filter(col("split") == split_name)


def prepare_training_data(
    examples_df: DataFrame,
    row_count: int,
    *columns: Column | str,
    side_by_side: bool = False,
    rows_per_task: int = _MOST_ROWS_PER_TASK,
) -> DataFrame:
    """Materialize `row_id`, `label` and the given columns for iterative training.

    Learners generate random numbers per partition, so rows are partitioned and sorted by ID, with a partition count
    derived from the row count. The same examples and seed therefore give the same model on any cluster.
    Partitions are kept small because tree learners densify each row. Small datasets are still spread over several
    partitions, unless concurrent fits (`side_by_side`) already keep the cores busy.
    """
    if row_count == 0:
        raise ValueError("There are no rows labelled 0 or 1 to train on")
    min_partitions = (
        1
        if side_by_side
        else min(_SMALL_DATASET_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    )
    num_partitions = max(min_partitions, math.ceil(row_count / rows_per_task))
    label = (
        col("is_spam").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return materialize(
        examples_df.select("row_id", label, *columns)
        .repartition(num_partitions, "row_id")
        .sortWithinPartitions("row_id")
    )


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add `spam_probability` and the thresholded `prediction`."""
    prediction = (col("spam_probability") > DECISION_THRESHOLD).cast("int")
    return df.withColumn("spam_probability", probability).withColumn(
        "prediction", prediction
    )


def classify(model: ProbabilisticClassificationModel, df: DataFrame) -> DataFrame:
    """Score the rows, replacing `features` with `spam_probability` and `prediction`."""
    scored_df = model.transform(
        df, {model.rawPredictionCol: "", model.predictionCol: ""}
    )
    return with_prediction(scored_df, vector_to_array("probability")[1]).drop(
        "features", "probability"
    )


def to_outcomes(scored_df: DataFrame, label_column: str = "is_spam") -> DataFrame:
    """Convert scored examples to the `truth`, `flagged` and `score` schema that the metrics expect."""
    return scored_df.select(
        col(label_column).alias("truth"),
        (col("prediction") == 1).alias("flagged"),
        col("spam_probability").alias("score"),
    )
