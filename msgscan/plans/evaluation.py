"""Jobs that evaluate logged predictions against user feedback, using the latest 0 or 1 label as ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from msgscan.functions import stats
from msgscan.models.filter_weights import fit_filter_weights
from msgscan.operators import feedback, metrics
from msgscan.session import materialize
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import read_table


def _read_log_and_feedback(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "detection_log"), read_table(
        spark, data_dir, "user_feedback"
    )


def _outcomes(log: DataFrame, labels: DataFrame) -> DataFrame:
    scored = feedback.join_ground_truth(
        log.filter(stats.is_valid_score("spam_score")), labels
    )
    return scored.select(
        "model_version",
        "truth",
        col("is_spam").alias("flagged"),
        col("spam_score").alias("score"),
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the logged predictions and scores, overall and per model version, and save the report."""
    output = OutputFolder(spark, "evaluation_report", output_dir)
    log = read_table(spark, data_dir, "detection_log", ["is_spam", "spam_score"])
    outcomes = _outcomes(
        log, read_table(spark, data_dir, "user_feedback", ["user_label"])
    )
    report = metrics.evaluate_with_overall(
        outcomes.dropna(subset=["flagged"]), "model_version"
    ).select(
        "model_version",
        "n",
        *stats.CONFUSION_COLUMNS,
        *stats.QUALITY_METRICS,
        "roc_auc",
        "average_precision"
    )
    version_metrics = output.embed(
        "model_versions", metrics.with_error_summary(report).orderBy("model_version")
    )
    output.document("evaluation_report", {"model_versions": version_metrics})
    return report


def misclassified_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all misclassified messages and their error types to CSV for manual review."""
    output = OutputFolder(spark, "misclassified_messages", output_dir)
    misclassified = materialize(
        feedback.find_misclassified(*_read_log_and_feedback(spark, data_dir))
    )
    output.export("misclassified.csv", misclassified, for_excel=True)
    counts = misclassified.agg(
        count("*").alias("total"),
        count_if(col("truth") == 0).alias("false_positives"),
        count_if(col("truth") == 1).alias("false_negatives"),
    )
    output.figures("error_counts", counts.first().asDict())
    return misclassified


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the logged spam scores."""
    return metrics.roc_points(_outcomes(*_read_log_and_feedback(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve of the logged spam scores."""
    return metrics.precision_recall_points(
        _outcomes(*_read_log_and_feedback(spark, data_dir))
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, metric: str = "f1"
) -> DataFrame:
    """Compute classification metrics at thresholds from 0.1 to 0.9 and flag the best threshold by `metric`."""
    return metrics.sweep_thresholds(
        _outcomes(*_read_log_and_feedback(spark, data_dir)), metric=metric
    )


def threshold_for_false_positive_target(
    spark: SparkSession, data_dir: str, target: float = feedback.FALSE_POSITIVE_TARGET
) -> DataFrame:
    """Find the threshold per model version that maximises recall within the target false positive rate."""
    outcomes = _outcomes(*_read_log_and_feedback(spark, data_dir)).dropna(
        subset=["model_version"]
    )
    return metrics.find_threshold_for_target_fpr(outcomes, ["model_version"], target)


def weekly_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly quality metrics per model version and flag the weeks that miss a target."""
    return feedback.weekly_model_quality(*_read_log_and_feedback(spark, data_dir))


def filter_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total detections, exclusive detections and quality metrics for each of the four filters."""
    return feedback.filter_quality(*_read_log_and_feedback(spark, data_dir))


def filter_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the four filters to the user feedback labels."""
    return fit_filter_weights(
        feedback.join_ground_truth(*_read_log_and_feedback(spark, data_dir))
    )


def logged_pattern_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count production matches and user disputes for each keyword or pattern."""
    return feedback.pattern_feedback_stats(*_read_log_and_feedback(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily dashboard KPIs: throughput, detection rate, and false positive and false negative rates."""
    return feedback.daily_kpis(*_read_log_and_feedback(spark, data_dir))
