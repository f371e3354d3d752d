"""DuckDB SQL equivalents of the detection log reports."""

from msgscan.plans.common_sql import to_utc

_LOG = f"(SELECT *, {to_utc('detected_at')}::DATE AS log_date FROM detection_log)"

LOG_PAGE_SQL = f"""
SELECT log_id, row_number() OVER (ORDER BY detected_at, log_id) AS row_no, count(*) OVER () AS total, detected_at,
       sender, recipient, message_type, is_spam, spam_score, action_taken
FROM {_LOG} WHERE is_spam AND log_date BETWEEN '2025-01-01' AND '2025-02-28' QUALIFY row_no BETWEEN 11 AND 20"""

PERIODIC_REPORT_SQL = f"""
WITH periods AS (
    SELECT *, date_trunc(period_type, log_date)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_type FROM {_LOG})),
totalled AS (
    SELECT *, count(*) OVER period AS checked, count(*) FILTER (is_spam) OVER period AS all_detections
    FROM periods WINDOW period AS (PARTITION BY period_type, period_start))
SELECT period_type, period_start, scope AS spam_type, checked, count(*) FILTER (is_spam) AS detections,
       count(*) FILTER (is_spam AND action_taken = 'blocked') AS blocked,
       detections / nullif(all_detections, 0) AS type_share
FROM (SELECT *, unnest(['(all)', CASE WHEN is_spam THEN coalesce(spam_type, '(unknown)') END]) AS scope FROM totalled)
WHERE scope IS NOT NULL GROUP BY period_type, period_start, scope, checked, all_detections"""

DAILY_STATS_SQL = f"""
SELECT log_date, coalesce(upper(message_type), '(unknown)') AS message_type, count(*) AS checked,
       count(*) FILTER (is_spam) AS detections, count(*) FILTER (is_spam IS NULL) AS failed,
       count(*) FILTER (action_taken = 'blocked') AS blocked,
       avg(spam_score) FILTER (spam_score BETWEEN 0 AND 1) AS mean_score
FROM {_LOG} GROUP BY 1, 2"""

LOG_RETENTION_SQL = f"""
SELECT log_date, count(*) AS rows_before, if(max(log_date) OVER () - log_date < 90, count(*), 0) AS rows_after,
       rows_before - rows_after AS rows_removed
FROM {_LOG} GROUP BY log_date"""

HOURLY_TREND_SQL = f"""
SELECT range::INT AS hour_of_day, count(log_id) AS checked, count(*) FILTER (is_spam) AS detections,
       detections / nullif(checked, 0) AS detection_rate,
       detections / nullif(sum(detections) OVER (), 0) AS detection_share
FROM range(24) LEFT JOIN detection_log ON hour({to_utc("detected_at")} + INTERVAL 9 HOUR) = range GROUP BY range"""

SENDER_FREQUENCY_SQL = f"""
WITH top_types AS (
    SELECT sender, spam_type AS top_spam_type FROM detection_log WHERE is_spam AND spam_type IS NOT NULL
    GROUP BY sender, spam_type
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY count(*) DESC, spam_type) = 1)
SELECT sender, count(*) AS checked, count(*) FILTER (is_spam) AS detections, detections / checked AS detection_rate,
       min(detected_at) FILTER (is_spam) AS first_spam_at, max(detected_at) FILTER (is_spam) AS last_spam_at,
       count(DISTINCT log_date) FILTER (is_spam) AS spam_days, top_spam_type,
       rank() OVER (ORDER BY detections DESC) AS sender_rank
FROM {_LOG} LEFT JOIN top_types USING (sender) WHERE sender IS NOT NULL GROUP BY sender, top_spam_type"""

LATENCY_THROUGHPUT_SQL = """
WITH checks AS (
    SELECT coalesce(model_version, '(unknown)') AS version, date_trunc('second', detected_at) AS tick,
           count(*) OVER (PARTITION BY version, tick) AS in_tick,
           CASE WHEN isfinite(processing_time) AND processing_time >= 0 THEN processing_time END AS took
    FROM detection_log)
SELECT version AS model_version, count(*) AS checked, max(in_tick) AS peak_per_second,
       first(tick ORDER BY in_tick DESC, tick) AS peak_at, count(took) AS timed, avg(took * 1000) AS mean_ms,
       max(took * 1000) AS max_ms, quantile_cont(took * 1000, 0.5) AS p50_ms,
       quantile_cont(took * 1000, 0.99) AS p99_ms, quantile_cont(took * 1000, 0.999) AS p999_ms,
       avg((took <= 0.01)::INT) AS within_target
FROM checks GROUP BY version"""

COMPANY_DETECTIONS_SQL = f"""
SELECT coalesce(company, '(unknown)') AS company, date_trunc('month', log_date)::DATE AS month_start,
       count(DISTINCT sender) AS senders, count(DISTINCT sender) FILTER (is_spam) AS spam_senders,
       count(*) AS checked, count(*) FILTER (is_spam) AS detections,
       count(*) FILTER (action_taken = 'blocked') AS blocked, detections / checked AS detection_rate
FROM {_LOG} LEFT JOIN sender_registry USING (sender) GROUP BY 1, 2"""

SCORE_DRIFT_SQL = f"""
WITH scored AS (
    SELECT model_version, date_trunc('week', log_date)::DATE AS week_start, details.ml_model AS score,
           unnest(range(10)) AS band
    FROM {_LOG} WHERE model_version IS NOT NULL AND details.ml_model BETWEEN 0 AND 1),
bands AS (
    SELECT model_version, week_start, count(*) AS n, avg(score) AS mean_score,
           (count(*) FILTER (least(floor(score * 10), 9) = band) + 0.5) / (n + 5) AS share,
           lag(share) OVER (PARTITION BY model_version, band ORDER BY week_start) AS earlier
    FROM scored GROUP BY model_version, week_start, band)
SELECT model_version, week_start, n, max(mean_score) AS mean_score,
       sum((share - earlier) * ln(share / earlier)) AS drift,
       coalesce(drift > 0.25 AND drift > 21.67 * (1 / n + 1 / lag(n) OVER weeks), false) AS alert
FROM bands GROUP BY model_version, week_start, n
WINDOW weeks AS (PARTITION BY model_version ORDER BY week_start)"""
