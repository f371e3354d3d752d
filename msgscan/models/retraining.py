"""Champion/challenger retraining on user feedback. The challenger is promoted only if it beats the active model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from msgscan.functions.stats import QUALITY_METRICS
from msgscan.models.forest import ForestModel
from msgscan.models.learning import to_outcomes
from msgscan.models.registry import ModelRegistry
from msgscan.operators import metrics
from msgscan.operators.feedback import get_latest_labels
from msgscan.sources.tables import create_small_df

RESULT_SCHEMA = """
    version int, labelled_rows bigint, feedback_rows bigint, test_rows bigint, accuracy double, precision double,
    recall double, f1 double, active boolean"""


def retrain(
    registry: ModelRegistry,
    train_df: DataFrame,
    test_df: DataFrame,
    feedback_df: DataFrame,
) -> DataFrame:
    """Train and register a challenger with each decision's latest feedback label, promoting it if test F1 improves.

    An empty registry is first initialized with a model fitted on `train_df` only. Returns one row per compared version.
    """

    def evaluate(model: ForestModel, feedback_rows: int) -> dict:
        summary = metrics.classification_metrics(
            to_outcomes(model.score(test_df))
        ).first()
        row_counts = {
            "labelled_rows": model.vocabulary.documents - feedback_rows,
            "feedback_rows": feedback_rows,
        }
        return (
            row_counts
            | {"test_rows": summary.n}
            | {name: summary[name] for name in QUALITY_METRICS}
        )

    if registry.is_serving():
        champion_version = registry.active_version()
        champion = registry.load(champion_version)
        results = {
            champion_version: evaluate(
                champion,
                registry.describe(champion_version)["metrics"].get("feedback_rows", 0),
            )
        }
    else:
        champion = ForestModel.fit(train_df)
        model_metrics = evaluate(champion, 0)
        champion_version = registry.register(
            champion, "term-weight forest", model_metrics
        )
        registry.activate(champion_version)
        results = {champion_version: model_metrics}

    challenger = ForestModel.fit(
        _with_feedback(train_df, feedback_df), champion.settings
    )
    model_metrics = evaluate(
        challenger, challenger.vocabulary.documents - train_df.count()
    )
    challenger_version = registry.register(
        challenger, "term-weight forest with feedback", model_metrics
    )
    results[challenger_version] = model_metrics
    if model_metrics["f1"] > results[champion_version]["f1"]:
        registry.activate(challenger_version)

    active_version = registry.active_version()
    rows = (
        (version, *result.values(), version == active_version)
        for version, result in results.items()
    )
    return create_small_df(registry.spark, rows, RESULT_SCHEMA)


def _with_feedback(train_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
    def to_examples(
        df: DataFrame, source: str, id_column: str, label_column: str
    ) -> DataFrame:
        key = struct(lit(source).alias("source"), col(id_column).alias("id"))
        return df.select(
            key.alias("row_id"), "message", col(label_column).alias("is_spam")
        )

    feedback_examples_df = to_examples(
        get_latest_labels(feedback_df, "message"), "feedback", "log_id", "truth"
    )
    return to_examples(train_df, "labelled", "row_id", "is_spam").union(
        feedback_examples_df
    )
