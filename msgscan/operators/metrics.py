"""Evaluate predictions and scores against ground truth. All metrics are exact, regardless of data size.

Unless otherwise specified, functions read the columns `truth` (1 for spam, else 0), `flagged` (the prediction) and
`score`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from msgscan.functions import stats
from msgscan.operators.grouping import with_running_aggregates, with_row_numbers
from msgscan.session import materialize
from msgscan.sources.tables import require_columns

THRESHOLDS = tuple(0.1 + step * 0.1 for step in range(9))


def _is_spam() -> Column:
    return col("truth") == 1


def error_type(label_col: str) -> Column:
    """Label a misclassified row as a false negative (FN) or false positive (FP)."""
    return when(col(label_col) == 1, "FN").otherwise("FP")


def classification_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and derived metrics per group."""
    counts = df.groupBy(*by).agg(
        count("*").alias("n"), *stats.confusion_counts(_is_spam(), col("flagged"))
    )
    return counts.withColumns(stats.quality_metrics())


def _count_per_score(
    df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*by, "score").agg(
        count_if(_is_spam()).alias("spam"),
        count_if(~_is_spam()).alias("ham"),
        *extra_aggs,
    )


def _with_cumulative_counts(
    score_counts: DataFrame,
    by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add true positive (`caught`) and false positive (`false_alarms`) counts at or above each distinct score."""
    cumulative_df = with_running_aggregates(
        score_counts, by, ["score"], ["spam", "ham", *sums], maxima
    )
    return cumulative_df.withColumns(
        {
            "caught": col("spam_total") - col("spam_before"),
            "false_alarms": col("ham_total") - col("ham_before"),
        }
    )


def _auc_aggregates() -> list[Column]:
    spam = col("spam")
    ham = col("ham")
    true_positives = col("caught")
    has_both_classes = (F.sum(spam) > 0) & (F.sum(ham) > 0)
    mann_whitney_u = F.sum(spam * (col("ham_before") + ham / 2))
    precision_sum = F.sum(
        spam * (true_positives / (true_positives + col("false_alarms")))
    )
    return [
        when(has_both_classes, mann_whitney_u / F.sum(spam) / F.sum(ham)).alias(
            "roc_auc"
        ),
        when(has_both_classes, precision_sum / F.sum(spam)).alias("average_precision"),
    ]


def ranking_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and average precision per group. They are null unless the group contains both classes."""
    return (
        _with_cumulative_counts(_count_per_score(df, by), by)
        .groupBy(*by)
        .agg(*_auc_aggregates())
    )


def evaluate(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `classification_metrics` and `ranking_metrics` in a single pass."""
    require_columns(df, "truth", "flagged", "score")
    score_counts = _count_per_score(
        df, by, *stats.confusion_counts(_is_spam(), col("flagged"))
    )
    count_aggs = [stats.total(name).alias(name) for name in stats.CONFUSION_COLUMNS]
    row_count = stats.total(col("spam") + col("ham")).alias("n")
    return (
        _with_cumulative_counts(score_counts, by)
        .groupBy(*by)
        .agg(row_count, *count_aggs, *_auc_aggregates())
        .withColumns(stats.quality_metrics())
    )


def evaluate_with_overall(df: DataFrame, group_col: str) -> DataFrame:
    """Run `evaluate` per non-null group and overall in a single pass. Empty input still yields the overall row."""
    metrics = materialize(
        evaluate(
            df.withColumn(group_col, stats.explode_with_overall_group(group_col)),
            [group_col],
        )
    )
    if metrics.isEmpty():
        metrics = metrics.unionByName(evaluate(df), allowMissingColumns=True)
    return metrics.withColumn(group_col, stats.label_overall_group(group_col))


def with_error_summary(metrics: DataFrame) -> DataFrame:
    """Add the report columns `confusion_matrix` (one row per true class) and `errors` (counts by error type)."""
    errors = struct(
        (col("fp") + col("fn")).alias("total"),
        col("fp").alias("false_positives"),
        col("fn").alias("false_negatives"),
    )
    return metrics.withColumns(
        {
            "confusion_matrix": array(array("tn", "fp"), array("fn", "tp")),
            "errors": errors,
        }
    )


@dataclass(frozen=True)
class Ranking:
    """Cumulative class counts per distinct score, reused to compute AUC metrics, curves and threshold sweeps."""

    levels: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Ranking":
        extra_cols = {"points": lit(1), "level": struct("score", "spam", "ham")}
        score_counts = _count_per_score(df, []).withColumns(extra_cols)
        return cls(
            materialize(
                _with_cumulative_counts(
                    score_counts, [], sums=["points"], maxima=["level"]
                )
            )
        )

    def areas(self) -> DataFrame:
        return self.levels.agg(*_auc_aggregates())

    def roc_points(self) -> DataFrame:
        """Return the ROC curve starting at the origin, dropping intermediate points between two equal steps."""
        prev_counts = col("level_before")
        is_endpoint = prev_counts.isNull() | (
            col("caught") + col("false_alarms") == col("spam") + col("ham")
        )
        is_corner = (prev_counts["spam"] != col("spam")) | (
            prev_counts["ham"] != col("ham")
        )
        points = self.levels.filter(is_endpoint | is_corner).select(
            col("score").alias("threshold"),
            col("caught").alias("tp"),
            col("false_alarms").alias("fp"),
            stats.ratio("caught", "spam_total").alias("tpr"),
            stats.ratio("false_alarms", "ham_total").alias("fpr"),
        )
        # A rate is 0 at the origin, unless it is undefined along the whole curve.
        origin = points.agg(
            *(lit(0).cast("long").alias(name) for name in ("point_no", "tp", "fp")),
            *((F.max(rate) * 0).alias(rate) for rate in ("tpr", "fpr")),
        )
        numbered_df = with_row_numbers(
            points, ["threshold"], "point_no", descending=True
        )
        return numbered_df.unionByName(origin, allowMissingColumns=True)

    def precision_recall_points(self) -> DataFrame:
        """Return precision and recall at each distinct score, numbered ascending, plus a final point at recall 0."""
        points = self.levels.select(
            (col("points_before") + 1).alias("point_no"),
            col("score").alias("threshold"),
            (col("caught") / (col("caught") + col("false_alarms"))).alias("precision"),
            coalesce(stats.ratio("caught", "spam_total"), lit(1.0)).alias("recall"),
        )
        endpoint = self.levels.agg(
            (count("*") + 1).alias("point_no"),
            lit(1.0).alias("precision"),
            lit(0.0).alias("recall"),
        )
        return points.unionByName(endpoint, allowMissingColumns=True)

    def sweep(
        self, thresholds: Sequence[float] = THRESHOLDS, metric: str = "f1"
    ) -> DataFrame:
        """Compute the same result as `sweep_thresholds` from the precomputed counts."""

        def build_confusion_aggs(flagged: Column) -> list[Column]:
            cells = {
                "tp": ("spam", flagged),
                "fp": ("ham", flagged),
                "fn": ("spam", ~flagged),
                "tn": ("ham", ~flagged),
            }
            return [
                stats.total(*cells[name]).alias(name)
                for name in stats.CONFUSION_COLUMNS
            ]

        return _sweep(self.levels, build_confusion_aggs, thresholds, metric)


def roc_points(df: DataFrame) -> DataFrame:
    return Ranking.of(df).roc_points()


def precision_recall_points(df: DataFrame) -> DataFrame:
    return Ranking.of(df).precision_recall_points()


def sweep_thresholds(
    df: DataFrame, thresholds: Sequence[float] = THRESHOLDS, metric: str = "f1"
) -> DataFrame:
    """Compute classification metrics per threshold in a single pass. Mark the first to maximize `metric` as best."""
    return _sweep(
        df,
        lambda flagged: stats.confusion_counts(_is_spam(), flagged),
        thresholds,
        metric,
    )


def _sweep(
    df: DataFrame,
    build_confusion_aggs: Callable[[Column], list[Column]],
    thresholds: Sequence[float],
    metric: str,
) -> DataFrame:
    if metric not in stats.QUALITY_METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose from {', '.join(stats.QUALITY_METRICS)}"
        )
    steps = (
        struct(
            lit(step_no).alias("step_no"),
            lit(float(threshold)).alias("threshold"),
            *build_confusion_aggs(col("score") >= threshold),
        )
        for step_no, threshold in enumerate(thresholds)
    )
    counts = df.agg(array(*steps).alias("steps")).select(inline("steps"))
    is_best = row_number().over(Window.orderBy(desc(metric), "step_no")) == 1
    return counts.withColumns(stats.quality_metrics()).select(
        *counts.columns, *stats.QUALITY_METRICS, is_best.alias("is_best")
    )


def find_threshold_for_target_fpr(
    df: DataFrame, by: Sequence[str], target_fpr: float
) -> DataFrame:
    """Find the lowest score that meets the target false positive rate, for each group containing both classes."""
    target = Fraction(str(target_fpr))
    meets_target = (
        col("false_alarms") * target.denominator <= col("ham_total") * target.numerator
    )
    return (
        _with_cumulative_counts(_count_per_score(df, by), by)
        .groupBy(*by)
        .agg(
            F.sum("spam").alias("positives"),
            F.sum("ham").alias("negatives"),
            F.min(when(meets_target, col("score"))).alias("threshold"),
            stats.total("spam", meets_target).alias("tp"),
            stats.total("ham", meets_target).alias("fp"),
        )
        .filter((col("positives") > 0) & (col("negatives") > 0))
        .withColumns(
            {
                "recall": stats.ratio("tp", "positives"),
                "false_positive_rate": stats.ratio("fp", "negatives"),
            }
        )
    )


def per_class_report(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages and accuracy."""
    counts = (
        df.dropna(subset=[label_col, pred_col])
        .groupBy(label_col, pred_col)
        .agg(count("*").alias("n"))
    )
    return per_class_report_from_counts(counts, label_col, pred_col)


def per_class_report_from_counts(
    counts: DataFrame, label_col: str, pred_col: str
) -> DataFrame:
    """Compute `per_class_report` from the row count `n` of each (label, prediction) pair."""
    is_actual = col("class_name") == col(label_col)
    is_predicted = col("class_name") == col(pred_col)
    true_positives = stats.total("n", is_actual & is_predicted)
    support = stats.total("n", is_actual)
    predicted_count = stats.total("n", is_predicted)
    class_df = materialize(
        counts.withColumn(
            "class_name", explode(array_distinct(array(label_col, pred_col)))
        )
        .groupBy("class_name")
        .agg(
            stats.ratio_or_zero(true_positives, predicted_count).alias("precision"),
            stats.ratio_or_zero(true_positives, support).alias("recall"),
            stats.ratio_or_zero(2 * true_positives, support + predicted_count).alias(
                "f1"
            ),
            support.alias("support"),
            true_positives.alias("correct"),
        )
    )

    metric_names = ("precision", "recall", "f1")
    average_fns = {
        "macro": avg,
        "weighted": lambda metric: stats.ratio(
            F.sum(col(metric) * col("support")), F.sum("support")
        ),
        "accuracy": lambda _: stats.ratio(F.sum("correct"), F.sum("support")),
    }
    summaries = (
        struct(
            lit(row_type).alias("row_type"),
            lit(stats.ALL).alias("class_name"),
            *(average_fn(metric).alias(metric) for metric in metric_names),
            F.sum("support").alias("support"),
        )
        for row_type, average_fn in average_fns.items()
    )
    overall_df = (
        class_df.agg(array(*summaries).alias("rows"))
        .select(inline("rows"))
        .filter(col("support") > 0)
    )
    report_df = class_df.select(
        lit("class").alias("row_type"),
        col("class_name").cast("string"),
        *metric_names,
        "support",
    )
    return report_df.unionByName(overall_df)
