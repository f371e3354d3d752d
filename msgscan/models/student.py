"""A small linear model trained from the forest by knowledge distillation."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    lit,
    unwrap_udt,
    zip_with,
)

from msgscan.functions.vectors import constant_array
from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.models.learning import classify, prepare_training_data, with_prediction
from msgscan.operators.tfidf import Vocabulary
from msgscan.sources import filesystem

STUDENT_TERMS = 800
_DECIMALS = 4
# Use large partitions: a linear learner keeps rows sparse and pays task startup overhead on each of its many iterations.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class StudentModel:
    """Logistic regression on the TF-IDF weights of the teacher model's most important terms."""

    settings: ForestSettings
    vocabulary: Vocabulary
    coefficients: list[float]
    intercept: float

    @classmethod
    def distil(
        cls, teacher: ForestModel, messages: DataFrame, num_terms: int = STUDENT_TERMS
    ) -> "StudentModel":
        """Fit to the teacher's predicted probabilities on unlabelled rows with `message_id` and `message`.

        Each message is duplicated as a spam and a non-spam example, weighted by the teacher's probability for that
        class. The weighted log loss then equals the cross-entropy against the teacher's soft labels.
        """
        top_indices = np.argsort(
            -teacher.forest.featureImportances.toArray(), kind="stable"
        )[:num_terms]
        vocabulary = teacher.vocabulary.at_places(set(top_indices.tolist()))
        documents = teacher.settings.with_terms(messages).select(
            "message_id", "terms", col("terms").alias("kept")
        )
        scored = classify(
            teacher.forest, teacher.settings.vectorize(documents, teacher.vocabulary)
        )
        soft_labelled = teacher.settings.vectorize(
            scored.withColumnRenamed("kept", "terms"), vocabulary
        )
        examples = soft_labelled.withColumnRenamed("message_id", "row_id").withColumn(
            "is_spam", explode(lit([0, 1]))
        )
        weight = F.abs(1 - col("is_spam") - col("spam_probability")).alias("weight")
        learner = LogisticRegression(
            weightCol="weight", regParam=1e-5, standardization=False, maxIter=40
        )
        train_df = prepare_training_data(
            examples,
            2 * messages.count(),
            "features",
            weight,
            rows_per_task=_ROWS_PER_TASK,
        )
        model = learner.fit(train_df)
        coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(
            teacher.settings,
            vocabulary,
            coefficients,
            round(model.intercept, _DECIMALS),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `spam_probability` and `prediction` to a DataFrame with a `message` column."""
        features = unwrap_udt("features")
        coefficients = constant_array(self.coefficients, "double")
        products = zip_with(
            features["indices"],
            features["values"],
            lambda index, value: coefficients[index] * value,
        )
        log_odds = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        vectors = self.settings.vectorize(self.settings.with_terms(df), self.vocabulary)
        return with_prediction(vectors, 1 / (1 + exp(-log_odds))).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(
            spark,
            path,
            json.dumps(asdict(self), ensure_ascii=False, separators=(",", ":")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StudentModel":
        saved = json.loads(filesystem.read_text(spark, path))
        feature_config = ForestSettings(**saved["settings"]), Vocabulary.from_dict(
            saved["vocabulary"]
        )
        return cls(*feature_config, saved["coefficients"], saved["intercept"])
