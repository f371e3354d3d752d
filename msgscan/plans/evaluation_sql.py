"""DuckDB reference queries for the jobs that evaluate predictions against user feedback."""

from msgscan.plans.common_sql import (
    QUALITY_METRICS,
    LATEST_LABELS,
    confusion_counts,
    ratio_or_zero,
    to_utc,
)

_LOG = f"(SELECT * FROM detection_log LEFT JOIN {LATEST_LABELS} USING (log_id))"
_SCORED = f"(SELECT *, spam_score AS score FROM {_LOG} WHERE truth IS NOT NULL AND spam_score BETWEEN 0 AND 1)"
_FILTER_NAME = "unnest(['keyword_filter', 'pattern_filter', 'blacklist', 'ml_model']) AS filter_name"


def _rank_by_score(relation: str, partition_by: str) -> str:
    """Build a subquery that adds each row's mean score rank and the precision at its score threshold, per group."""
    return f"""(
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(truth) OVER falling AS precision_here
    FROM {relation}
    WINDOW rising AS (PARTITION BY {partition_by} ORDER BY score), falling AS (PARTITION BY {partition_by} ORDER BY score DESC))"""


def _counts_by_threshold(group_key: str) -> str:
    return f"""(
    SELECT {group_key} AS scope, score, sum(truth) AS spam, sum(1 - truth) AS ham,
           (sum(spam) OVER falling)::BIGINT AS tp, (sum(ham) OVER falling)::BIGINT AS fp,
           (sum(spam) OVER whole)::BIGINT AS positives, (sum(ham) OVER whole)::BIGINT AS negatives
    FROM {_SCORED} GROUP BY scope, score
    WINDOW whole AS (PARTITION BY scope), falling AS (PARTITION BY scope ORDER BY score DESC))"""


_ROC_AUC = "(sum(mean_rank * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0)"

EVALUATION_REPORT_SQL = f"""
WITH scoped AS (SELECT *, unnest(['(all)', model_version]) AS scope FROM {_SCORED} WHERE is_spam IS NOT NULL)
SELECT scope AS model_version, count(truth) AS n, {confusion_counts("truth = 1", "is_spam")}, {QUALITY_METRICS},
       {_ROC_AUC} AS roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN avg(precision_here) FILTER (truth = 1) END AS average_precision
FROM {_rank_by_score("scoped", "scope")} FULL JOIN (SELECT '(all)' AS scope) USING (scope)
WHERE scope IS NOT NULL GROUP BY scope"""

MISCLASSIFIED_MESSAGES_SQL = f"""
SELECT log_id, sender, message, truth, spam_score, if(truth = 1, 'FN', 'FP') AS error_type
FROM {_LOG} WHERE is_spam::INT <> truth"""

ROC_CURVE_SQL = f"""
WITH corners AS (
    SELECT * FROM {_counts_by_threshold("0")} WINDOW falling AS (ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([spam, ham]) OVER falling IS DISTINCT FROM [spam, ham])
SELECT row_number() OVER (ORDER BY score DESC) AS point_no, score AS threshold, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM corners
UNION ALL SELECT 0, NULL, 0, 0, 0 / nullif(max(positives), 0), 0 / nullif(max(negatives), 0) FROM corners"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH levels AS {_counts_by_threshold("0")}
SELECT row_number() OVER (ORDER BY score) AS point_no, score AS threshold, tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(positives, 0), 1) AS recall
FROM levels
UNION ALL SELECT count(*) + 1, NULL, 1, 0 FROM levels"""

THRESHOLD_SWEEP_SQL = f"""
SELECT range::INT AS step_no, 0.1e0 + range * 0.1e0 AS threshold,
       {confusion_counts("truth = 1", "score >= 0.1e0 + range * 0.1e0")}, {QUALITY_METRICS},
       row_number() OVER (ORDER BY f1 DESC, step_no) = 1 AS is_best
FROM range(9) LEFT JOIN {_SCORED} ON true GROUP BY range"""

THRESHOLD_FOR_FALSE_POSITIVE_TARGET_SQL = f"""
WITH chosen AS (
    SELECT scope AS model_version, positives, negatives, min(score) FILTER (allowed) AS threshold,
           coalesce(max(tp) FILTER (allowed), 0) AS tp, coalesce(max(fp) FILTER (allowed), 0) AS fp
    FROM (SELECT *, 20 * fp <= negatives AS allowed FROM {_counts_by_threshold("model_version")})
    WHERE scope IS NOT NULL AND positives > 0 AND negatives > 0 GROUP BY ALL)
SELECT *, tp / positives AS recall, fp / negatives AS false_positive_rate FROM chosen"""

WEEKLY_MODEL_MONITOR_SQL = f"""
WITH weekly AS (
    SELECT *, details.ml_model AS score, date_trunc('week', {to_utc("detected_at")})::DATE AS week_start
    FROM {_LOG} WHERE truth IS NOT NULL AND model_version IS NOT NULL AND details.ml_model BETWEEN 0 AND 1),
counts AS (
    SELECT model_version, week_start, count(*) AS n, {confusion_counts("truth = 1", "score > 0.5")}, {_ROC_AUC} AS roc_auc
    FROM {_rank_by_score("weekly", "model_version, week_start")} GROUP BY model_version, week_start)
SELECT model_version, week_start, n, {QUALITY_METRICS}, {ratio_or_zero("fp", "fp + tn")} AS false_positive_rate, roc_auc,
       accuracy < 0.9 OR false_positive_rate > 0.05 AS alert
FROM counts"""

FILTER_EFFECTIVENESS_SQL = f"""
WITH each_filter AS (
    SELECT log_id, truth, {_FILTER_NAME},
           unnest([details.keyword_filter, details.pattern_filter, details.blacklist, details.ml_model]) AS part
    FROM {_LOG}),
firing AS (
    SELECT *, part BETWEEN 0.7 AND 1 AS fires,
           count(*) FILTER (part BETWEEN 0.7 AND 1) OVER (PARTITION BY log_id) AS together
    FROM each_filter)
SELECT filter_name, count(*) FILTER (fires) AS fired, count(*) FILTER (fires AND together = 1) AS fired_alone,
       count(*) FILTER (fires AND truth = 1) AS true_hits, count(*) FILTER (fires AND truth = 0) AS false_hits,
       {ratio_or_zero("true_hits", "true_hits + false_hits")} AS "precision",
       {ratio_or_zero("true_hits", "count(*) FILTER (truth = 1)")} AS recall,
       {ratio_or_zero("false_hits", "count(*) FILTER (truth = 0)")} AS false_positive_rate
FROM (SELECT {_FILTER_NAME}) LEFT JOIN firing USING (filter_name) GROUP BY filter_name"""

LOGGED_PATTERN_STATS_SQL = f"""
SELECT detected_pattern, count(*) AS hits, count(*) FILTER (is_spam) AS detections,
       count(DISTINCT sender) AS senders, max(detected_at) AS last_hit_at,
       count(*) FILTER (is_spam AND truth = 1) AS confirmed, count(*) FILTER (is_spam AND truth = 0) AS disputed,
       disputed / nullif(confirmed + disputed, 0) AS dispute_rate
FROM (SELECT *, unnest(list_distinct(detected_patterns)) AS detected_pattern FROM {_LOG}) GROUP BY detected_pattern"""

DASHBOARD_KPIS_SQL = f"""
WITH days AS (
    SELECT {to_utc("detected_at")}::DATE AS log_date, count(*) AS checked, count(*) FILTER (is_spam) AS detections,
           {confusion_counts("truth = 1", "is_spam")}
    FROM {_LOG} GROUP BY log_date)
SELECT log_date, checked, detections, detections / checked AS detection_rate, checked / 86400 AS per_second,
       tp + fp + fn + tn AS reviewed, fp AS false_positives, fn AS false_negatives,
       fp / nullif(fp + tn, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate
FROM days"""
