"""Test the main model's lifecycle from training to retraining, evaluated on held-out rows."""

from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql.functions import lit
from msgscan.models.forest import ForestModel, ForestSettings
from msgscan.models.registry import ModelRegistry
from msgscan.models.retraining import retrain
from msgscan.plans import reported
from msgscan.sources.samples import generate_sample_messages
from msgscan.streaming.feedback import get_label_table
from tests.support import collect_by_key, document, only, read_table_rows


def extract_probabilities(rows_by_key: dict) -> dict:
    return {key: row["spam_probability"] for key, row in rows_by_key.items()}


def test_rollback_skips_versions_never_activated(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    model = ForestModel.fit(generate_sample_messages(spark), ForestSettings(trees=2))
    assert [
        registry.register(model, name) for name in ("first", "rejected", "third")
    ] == [1, 2, 3]
    registry.activate(1)
    registry.activate(3)
    assert registry.roll_back() == registry.active_version() == 1
    with pytest.raises(ValueError, match="No version before 1"):
        registry.roll_back()
    with pytest.raises(FileNotFoundError):
        registry.activate(4)


def test_retrains_active_model_from_stored_labels(spark, tmp_path):
    examples_df = generate_sample_messages(spark)
    registry = ModelRegistry(spark, tmp_path / "model")
    ham_df = examples_df.filter("is_spam = 0")
    registry.activate(
        registry.register(
            ForestModel.fit(ham_df, ForestSettings(trees=5)), "knows no spam"
        )
    )
    label_table = get_label_table(spark, tmp_path / "labels")
    spam_feedback_df = examples_df.filter("is_spam = 1").selectExpr(
        "row_id AS log_id",
        "row_id AS feedback_id",
        "timestamp AS submitted_at",
        "1 AS user_label",
        "message",
    )
    label_table.upsert(
        spam_feedback_df.withColumns({"votes": lit(1), "disputed": lit(False)})
    )

    def run_retraining() -> list[tuple]:
        versions_df = retrain(
            registry,
            ham_df,
            generate_sample_messages(spark, seed=1),
            label_table.read(),
        )
        return [
            tuple(row)
            for row in versions_df.select(
                "version", "labelled_rows", "feedback_rows", "active"
            ).collect()
        ]

    assert run_retraining() == [(1, 70, 0, False), (2, 70, 30, True)]
    assert run_retraining() == [(2, 70, 30, True), (3, 70, 30, False)]


def test_report_classifier(spark, data_dir, tmp_path):
    human_labels = {
        row["seq_no"]: row["human_class"]
        for row in read_table_rows(data_dir, "spam_reports")
    }
    rows = collect_by_key(
        reported.report_classifier(spark, data_dir, tmp_path), "seq_no"
    )
    assert {key: row["is_spam"] for key, row in rows.items()} == {
        key: label != "비스팸" for key, label in human_labels.items()
    }
    is_correct = [
        row["prediction"] == row["is_spam"]
        for row in rows.values()
        if row["split"] == "test"
    ]
    assert len(is_correct) == -(-3 * len(rows) // 10) and fmean(is_correct) >= 0.88
    assert (
        f"## Test accuracy\n{fmean(is_correct):.4f}"
        in only(tmp_path, "report_classifier_*.txt").read_text()
    )
