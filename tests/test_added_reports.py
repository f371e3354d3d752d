"""Test detection log reports against hand-computed results. All senders and companies are fictional."""

import math

import pytest

from msgscan.plans import log_reports, rule_admin
from tests.support import at, collect_rows, write_tables


def make_log_rows(*groups: tuple[int, dict]) -> list[dict]:
    rows = [
        {"detected_at": at("2025-01-10"), **values}
        for count, values in groups
        for _ in range(count)
    ]
    return [{"log_id": log_id, **row} for log_id, row in enumerate(rows)]


def test_company_detections_aggregates_senders_by_month(spark, tmp_path):
    log = make_log_rows(
        (2, {"sender": "1", "is_spam": True, "action_taken": "blocked"}),
        (1, {"sender": "1", "is_spam": True, "action_taken": "tagged"}),
        (1, {"sender": "2", "is_spam": False}),
        (1, {"sender": "2", "detected_at": at("2025-02-01")}),
        (1, {"sender": "3", "is_spam": True}),
    )
    registry = [{"sender": sender, "company": "Acme"} for sender in "12"]
    report = log_reports.company_detections(
        spark, write_tables(tmp_path, detection_log=log, sender_registry=registry)
    )
    assert sorted((row[0], row[1].month, *row[2:]) for row in report.collect()) == [
        ("(unknown)", 1, 1, 1, 1, 1, 0, 1.0),
        ("Acme", 1, 2, 1, 4, 3, 2, 0.75),
        ("Acme", 2, 1, 0, 1, 0, 0, 0.0),
    ]


def test_score_drift_alerts_when_all_scores_shift_to_another_bin(spark, tmp_path):
    scores = {"2025-01-06": 0.15, "2025-01-13": 0.15, "2025-01-20": 0.95}
    rows = (
        {"detected_at": at(day), "model_version": "v", "details": {"ml_model": score}}
        for day, score in scores.items()
    )
    input_dir = write_tables(
        tmp_path, detection_log=make_log_rows(*((45, row) for row in rows))
    )
    actual = collect_rows(
        log_reports.score_drift(spark, input_dir).orderBy("week_start")
    )
    # With additive smoothing of 0.5 in each of ten bins, two bins swap the proportions 0.91 and 0.01.
    expected_psi = pytest.approx(2 * 0.9 * math.log(91))
    assert [(week["drift"], week["alert"]) for week in actual] == [
        (None, False),
        (0, False),
        (expected_psi, True),
    ]


def test_blacklist_candidates_exclude_senders_blocked_or_cleared_by_feedback(
    spark, tmp_path
):
    senders = ("cleared", "unlisted", "blocked", "lapsed", "mostly clean")
    log = make_log_rows(
        *((5, {"sender": name, "is_spam": True}) for name in senders),
        (6, {"sender": "mostly clean"})
    )
    labels = [
        {
            "feedback_id": log_id,
            "log_id": log_id,
            "submitted_at": at("2025-01-11"),
            "user_label": label,
        }
        for log_id, label in ((0, 0), (5, 1))
    ]
    blacklist = [
        {"entry_id": 1, "sender": "blocked"},
        {"entry_id": 2, "sender": "lapsed", "expires_at": at("2025-01-01")},
    ]
    input_dir = write_tables(
        tmp_path, detection_log=log, user_feedback=labels, sender_blacklist=blacklist
    )
    candidates_df = rule_admin.blacklist_candidates(spark, input_dir).select(
        "sender", "checked", "spam", "confirmed"
    )
    assert sorted(candidates_df.collect()) == [
        ("lapsed", 5, 5, 0),
        ("unlisted", 5, 5, 1),
    ]
