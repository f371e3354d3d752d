"""Evaluate logged decisions and spam filters, using user feedback as ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
)

from msgscan.functions import stats, times
from msgscan.operators import metrics
from msgscan.operators.grouping import latest_per_key
from msgscan.operators.screening import SPAM_THRESHOLD

FILTERS = ("keyword_filter", "pattern_filter", "blacklist", "ml_model")
FEEDBACK_ORDER = ("submitted_at", "feedback_id")
ACCURACY_TARGET = 0.9
FALSE_POSITIVE_TARGET = 0.05


def is_valid_feedback() -> Column:
    """Return whether a feedback row has a `log_id` and a label of 0 or 1."""
    return (
        col("log_id").isNotNull()
        & col("user_label").isNotNull()
        & stats.is_label("user_label")
    )


def get_latest_labels(feedback: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid label per `log_id` as `truth`, with the given columns from the same feedback row."""
    labels = feedback.filter(is_valid_feedback()).select(
        "log_id", *FEEDBACK_ORDER, col("user_label").alias("truth"), *columns
    )
    return latest_per_key(labels, ["log_id"], FEEDBACK_ORDER).drop(*FEEDBACK_ORDER)


def join_ground_truth(
    log: DataFrame, feedback: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join log rows to their ground truth labels. `log_id` is unique on both sides, so the join can't be skewed."""
    return log.join(get_latest_labels(feedback, *columns), "log_id", how)


def find_misclassified(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the decisions that disagree with the ground truth, with the message text from the feedback."""
    return (
        join_ground_truth(log, feedback, "message")
        .filter(col("is_spam") != (col("truth") == 1))
        .select(
            "log_id",
            "sender",
            "message",
            "truth",
            "spam_score",
            metrics.error_type("truth").alias("error_type"),
        )
    )


def weekly_model_quality(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Evaluate the `ml_model` score per model version and week, setting `alert` when a target is missed."""
    predictions = (
        join_ground_truth(log, feedback)
        .filter(
            col("model_version").isNotNull() & stats.is_valid_score("details.ml_model")
        )
        .withColumns(
            {
                "week_start": times.week_of("detected_at"),
                "score": col("details.ml_model"),
            }
        )
        .withColumn("flagged", col("score") > 0.5)
    )
    alert = (col("accuracy") < ACCURACY_TARGET) | (
        col("false_positive_rate") > FALSE_POSITIVE_TARGET
    )
    return metrics.evaluate(predictions, ["model_version", "week_start"]).select(
        "model_version",
        "week_start",
        "n",
        *stats.QUALITY_METRICS,
        "false_positive_rate",
        "roc_auc",
        alert.alias("alert"),
    )


def filter_quality(
    log: DataFrame, feedback: DataFrame, threshold: float = SPAM_THRESHOLD
) -> DataFrame:
    """Compute how often each filter fires, in total and alone, and its precision, recall and false positive rate."""
    fired_flags = (
        stats.is_true(col(f"details.{name}").between(threshold, 1.0)).alias(name)
        for name in FILTERS
    )
    counts = (
        join_ground_truth(log.select("log_id", *fired_flags), feedback, how="left")
        .groupBy(*FILTERS, "truth")
        .count()
    )

    is_spam = col("truth") == 1
    is_ham = col("truth") == 0
    exactly_one_fired = sum(col(name).cast("int") for name in FILTERS) == 1

    def build_filter_metrics(name: str) -> Column:
        fired = col(name)
        tp = stats.total("count", fired & is_spam)
        fp = stats.total("count", fired & is_ham)
        return struct(
            lit(name).alias("filter_name"),
            stats.total("count", fired).alias("fired"),
            stats.total("count", fired & exactly_one_fired).alias("fired_alone"),
            tp.alias("true_hits"),
            fp.alias("false_hits"),
            stats.ratio_or_zero(tp, tp + fp).alias("precision"),
            stats.ratio_or_zero(tp, stats.total("count", is_spam)).alias("recall"),
            stats.ratio_or_zero(fp, stats.total("count", is_ham)).alias(
                "false_positive_rate"
            ),
        )

    return counts.agg(
        array(*map(build_filter_metrics, FILTERS)).alias("filters")
    ).select(inline("filters"))


def pattern_feedback_stats(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Count the hits per logged keyword or pattern, and how many of its detections users confirmed or disputed."""
    hit_rows = log.filter(size("detected_patterns") > 0)
    detected = col("is_spam")
    return (
        join_ground_truth(hit_rows, feedback, how="left")
        .withColumn("detected_pattern", explode(array_distinct("detected_patterns")))
        .filter(col("detected_pattern").isNotNull())
        .groupBy("detected_pattern")
        .agg(
            count("*").alias("hits"),
            count_if(detected).alias("detections"),
            count_distinct("sender").alias("senders"),
            F.max("detected_at").alias("last_hit_at"),
            count_if(detected & (col("truth") == 1)).alias("confirmed"),
            count_if(detected & (col("truth") == 0)).alias("disputed"),
        )
        .withColumn(
            "dispute_rate", stats.ratio("disputed", col("confirmed") + col("disputed"))
        )
    )


def daily_kpis(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute throughput and detection rate per UTC day, plus error rates for the decisions with feedback."""
    tp, fp, fn, tn = map(col, stats.CONFUSION_COLUMNS)
    return (
        join_ground_truth(log, feedback, how="left")
        .groupBy(times.day_of("detected_at").alias("log_date"))
        .agg(
            count("*").alias("checked"),
            count_if("is_spam").alias("detections"),
            *stats.confusion_counts(col("truth") == 1, col("is_spam")),
        )
        .select(
            "log_date",
            "checked",
            "detections",
            stats.ratio("detections", "checked").alias("detection_rate"),
            (col("checked") / times.SECONDS_PER_DAY).alias("per_second"),
            (tp + fp + fn + tn).alias("reviewed"),
            fp.alias("false_positives"),
            fn.alias("false_negatives"),
            stats.ratio(fp, fp + tn).alias("false_positive_rate"),
            stats.ratio(fn, fn + tp).alias("false_negative_rate"),
        )
    )
