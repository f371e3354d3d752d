import numpy as np
import pytest
from pyspark.sql.functions import col

from msgscan.operators import metrics
from msgscan.operators.feedback import FILTERS
from msgscan.plans import evaluation
from msgscan.plans.common_sql import LATEST_LABELS
from msgscan.sources.tables import create_small_df
from tests.support import collect_by_key, document, collect_rows, run_sql, write_tables


def make_predictions(spark, spam_scores, ham_scores):
    rows = [(1, score) for score in spam_scores] + [(0, score) for score in ham_scores]
    return create_small_df(spark, rows, "truth int, score double").withColumn(
        "flagged", col("score") > 0.5
    )


@pytest.fixture
def separable(spark):
    tie_counts = (1, 1, 1, 2, 1, 1, 1, 1, 1, 2, 2)
    ham_scores = [
        0.27 - 0.02 * rank
        for rank, count in enumerate(tie_counts)
        for _ in range(count)
    ]
    return make_predictions(spark, [0.95, 0.92, 0.89, 0.89, 0.86, 0.83], ham_scores)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_roc_curve_drops_intermediate_points(separable):
    points = collect_rows(metrics.roc_points(separable).orderBy("point_no"))
    assert [point["fp"] for point in points] == [0, 0, 0, 0, 0, 3, 5, 10, 14]
    assert [point["tp"] for point in points] == [0, 1, 2, 4, 6, 6, 6, 6, 6]


def test_separable_scores_give_perfect_metrics_and_select_lowest_optimal_threshold(
    separable,
):
    result = metrics.evaluate(separable).first()
    assert (result.roc_auc, result.average_precision, result.tp, result.tn) == (
        1,
        1,
        6,
        14,
    )
    steps = collect_rows(metrics.sweep_thresholds(separable).orderBy("step_no"))
    assert [step["accuracy"] for step in steps[:3]] == [0.5, 0.75, 1.0]
    assert [step["threshold"] for step in steps if step["is_best"]] == [
        0.30000000000000004
    ]


def test_roc_auc_counts_ties_as_half(spark):
    assert (
        metrics.ranking_metrics(make_predictions(spark, [0.5, 0.5], [0.5]))
        .first()
        .roc_auc
        == 0.5
    )


def test_ranking_metrics_require_both_classes(spark):
    result = metrics.evaluate(make_predictions(spark, [], [0.1, 0.2])).first()
    assert (
        result.roc_auc,
        result.average_precision,
        result.precision,
        result.accuracy,
    ) == (None, None, 0, 1)
    assert {
        point["tpr"]
        for point in collect_rows(
            metrics.roc_points(make_predictions(spark, [], [0.1]))
        )
    } == {None}


def test_evaluate_raises_on_missing_column(separable):
    with pytest.raises(ValueError, match="Missing columns: score"):
        metrics.evaluate(separable.drop("score"))


def test_evaluation_report_is_saved(spark, small_dir, tmp_path):
    overall = collect_by_key(
        evaluation.evaluation_report(spark, small_dir, tmp_path), "model_version"
    )["(all)"]
    saved = document(tmp_path, "evaluation_report")["model_versions"][0]
    assert saved["confusion_matrix"] == [
        [overall["tn"], overall["fp"]],
        [overall["fn"], overall["tp"]],
    ]
    assert saved["errors"]["total"] == overall["fp"] + overall["fn"]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_filter_weights_match_newton_method_solution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    in_range_sql = " AND ".join(f"details.{name} BETWEEN 0 AND 1" for name in FILTERS)
    rows = run_sql(
        input_dir,
        f"SELECT truth, details.* FROM detection_log JOIN {LATEST_LABELS} USING (log_id) WHERE {in_range_sql}",
    )
    features = np.array([[1, *(row[name] for name in FILTERS)] for row in rows])
    labels = np.array([row["truth"] for row in rows])
    l2_penalty = np.diag([0, 0.001, 0.001, 0.001, 0.001])
    weights = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(rows) + l2_penalty @ weights
        weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features / len(rows) + l2_penalty,
            gradient,
        )

    fitted = collect_by_key(evaluation.filter_weight_fit(spark, input_dir), "term")
    assert [
        fitted[term]["weight"] for term in ("intercept", *FILTERS)
    ] == pytest.approx(weights, abs=1e-6)
    assert {row["n"] for row in fitted.values()} == {len(rows)}


def test_filter_weights_require_both_classes(spark, tmp_path):
    assert evaluation.filter_weight_fit(spark, write_tables(tmp_path)).isEmpty()
