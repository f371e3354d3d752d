"""Model evaluation sections for JSON reports, built from the output of `to_outcomes`."""

from pyspark.sql import DataFrame

from msgscan.operators import metrics
from msgscan.session import run_concurrently
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import create_small_df


def decision_report(output: OutputFolder, outcomes_df: DataFrame) -> dict:
    """Compute the confusion matrix in a single pass and derive overall and per-class metrics from it."""
    summary = (
        metrics.with_error_summary(metrics.classification_metrics(outcomes_df))
        .first()
        .asDict(recursive=True)
    )
    matrix = summary["confusion_matrix"]
    cells = [
        (truth, predicted, n)
        for truth in (0, 1)
        for predicted, n in enumerate(matrix[truth])
        if n
    ]
    counts_df = create_small_df(
        output.spark, cells, "truth int, predicted int, n bigint"
    )
    return summary | {
        "per_class": output.embed(
            "per_class",
            metrics.per_class_report_from_counts(counts_df, "truth", "predicted"),
        )
    }


def ranking_report(output: OutputFolder, outcomes_df: DataFrame) -> dict:
    """Compute ROC and precision-recall curves, their AUCs and a threshold sweep from one table of counts per score."""
    ranking = metrics.Ranking.of(outcomes_df)
    builders = {
        "areas": ranking.areas,
        "thresholds": lambda: ranking.sweep().orderBy("step_no"),
        "roc_curve": lambda: ranking.roc_points().orderBy("point_no"),
        "precision_recall_curve": lambda: ranking.precision_recall_points().orderBy(
            "point_no"
        ),
    }
    results = run_concurrently(
        output.spark, lambda name: output.embed(name, builders[name]()), builders
    )
    sections = dict(zip(builders, results))
    best_threshold = next(step for step in sections["thresholds"] if step["is_best"])
    return sections.pop("areas")[0] | {"best_threshold": best_threshold} | sections
