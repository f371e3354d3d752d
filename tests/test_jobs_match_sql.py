"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from msgscan.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    judging,
    judging_sql,
    log_reports,
    log_reports_sql,
    profiling,
    profiling_sql,
    reported,
    reported_sql,
    rule_admin,
    rule_admin_sql,
    screening,
    screening_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

SQL_BY_JOB = {
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT_SQL,
    evaluation.misclassified_messages: evaluation_sql.MISCLASSIFIED_MESSAGES_SQL,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE_SQL,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE_SQL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP_SQL,
    evaluation.threshold_for_false_positive_target: evaluation_sql.THRESHOLD_FOR_FALSE_POSITIVE_TARGET_SQL,
    evaluation.weekly_model_monitor: evaluation_sql.WEEKLY_MODEL_MONITOR_SQL,
    evaluation.filter_effectiveness: evaluation_sql.FILTER_EFFECTIVENESS_SQL,
    evaluation.logged_pattern_stats: evaluation_sql.LOGGED_PATTERN_STATS_SQL,
    evaluation.dashboard_kpis: evaluation_sql.DASHBOARD_KPIS_SQL,
    features.tfidf_fit_transform: features_sql.TFIDF_FIT_TRANSFORM_SQL,
    features.ngram_vocabulary: features_sql.NGRAM_VOCABULARY_SQL,
    features.text_stat_features: features_sql.TEXT_STAT_FEATURES_SQL,
    features.time_features: features_sql.TIME_FEATURES_SQL,
    features.sender_features: features_sql.SENDER_FEATURES_SQL,
    ingest.validate_labelled: ingest_sql.VALIDATE_LABELLED_SQL,
    ingest.mask_personal_data: ingest_sql.MASK_PERSONAL_DATA_SQL,
    judging.judge_reply_parse: judging_sql.JUDGE_REPLY_PARSE_SQL,
    judging.judge_agreement_report: judging_sql.JUDGE_AGREEMENT_REPORT_SQL,
    judging.judge_contingency: judging_sql.JUDGE_CONTINGENCY_SQL,
    judging.judge_mismatch_samples: judging_sql.JUDGE_MISMATCH_SAMPLES_SQL,
    judging.judge_comparison: judging_sql.JUDGE_COMPARISON_SQL,
    log_reports.log_page: log_reports_sql.LOG_PAGE_SQL,
    log_reports.periodic_report: log_reports_sql.PERIODIC_REPORT_SQL,
    log_reports.daily_stats_upsert: log_reports_sql.DAILY_STATS_SQL,
    log_reports.log_retention: log_reports_sql.LOG_RETENTION_SQL,
    log_reports.hourly_trend: log_reports_sql.HOURLY_TREND_SQL,
    log_reports.sender_frequency: log_reports_sql.SENDER_FREQUENCY_SQL,
    log_reports.company_detections: log_reports_sql.COMPANY_DETECTIONS_SQL,
    log_reports.score_drift: log_reports_sql.SCORE_DRIFT_SQL,
    log_reports.latency_throughput: log_reports_sql.LATENCY_THROUGHPUT_SQL,
    profiling.dataset_profile: profiling_sql.DATASET_PROFILE_SQL,
    profiling.length_quantiles: profiling_sql.LENGTH_QUANTILES_SQL,
    profiling.size_histograms: profiling_sql.SIZE_HISTOGRAMS_SQL,
    reported.report_features: reported_sql.REPORT_FEATURES_SQL,
    reported.report_analysis: reported_sql.REPORT_ANALYSIS_SQL,
    reported.length_boxplot: reported_sql.LENGTH_BOXPLOT_SQL,
    reported.pattern_ratio_by_class: reported_sql.PATTERN_RATIO_BY_CLASS_SQL,
    reported.class_weights: reported_sql.CLASS_WEIGHTS_SQL,
    reported.ai_human_confusion: reported_sql.AI_HUMAN_CONFUSION_SQL,
    reported.classification_report: reported_sql.CLASSIFICATION_REPORT_SQL,
    rule_admin.rule_upsert: rule_admin_sql.RULE_UPSERT_SQL,
    rule_admin.blacklist_feed_merge: rule_admin_sql.BLACKLIST_FEED_MERGE_SQL,
    rule_admin.rule_effectiveness: rule_admin_sql.RULE_EFFECTIVENESS_SQL,
    rule_admin.rule_change_impact: rule_admin_sql.RULE_CHANGE_IMPACT_SQL,
    rule_admin.keyword_candidates: rule_admin_sql.KEYWORD_CANDIDATES_SQL,
    rule_admin.blacklist_candidates: rule_admin_sql.BLACKLIST_CANDIDATES_SQL,
    screening.screen_messages: screening_sql.SCREEN_MESSAGES_SQL,
    screening.route_by_policy: screening_sql.ROUTE_BY_POLICY_SQL,
    screening.keyword_hits: screening_sql.KEYWORD_HITS_SQL,
    screening.pattern_hits: screening_sql.PATTERN_HITS_SQL,
    screening.blacklist_check: screening_sql.BLACKLIST_CHECK_SQL,
    streams.stream_screen_messages: screening_sql.SCREEN_MESSAGES_SQL,
    streams.stream_rule_reload: streams_sql.SCORES_UNDER_RULES_IN_FORCE_SQL,
    streams.stream_dashboard: streams_sql.MINUTE_DASHBOARD_SQL,
    streams.stream_sender_bursts: streams_sql.SENDER_BURSTS_SQL,
    streams.stream_feedback_labels: streams_sql.CURRENT_LABELS_SQL,
    streams.stream_feedback_errors: streams_sql.ERROR_ALERTS_SQL,
    text.normalize_messages: text_sql.NORMALIZE_MESSAGES_SQL,
    text.tokenize_messages: text_sql.TOKENIZE_MESSAGES_SQL,
    text.number_tokens: text_sql.NUMBER_TOKENS_SQL,
    text.top_tokens: text_sql.TOP_TOKENS_SQL,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, data_dir, job):
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(collect_rows(job(spark, data_dir)), expected)


@parametrize_jobs
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    expected = run_sql(awkward_dir, SQL_BY_JOB[job])
    assert expected
    assert_same_rows(collect_rows(job(spark, awkward_dir)), expected)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    input_dir = write_tables(tmp_path)
    assert_same_rows(
        collect_rows(job(spark, input_dir)), run_sql(input_dir, SQL_BY_JOB[job])
    )
