"""Expected final output of the streaming jobs, as DuckDB SQL batch queries over the full tables."""

from msgscan.plans.common_sql import TRAFFIC
from msgscan.plans.rule_admin_sql import RULE_HISTORY
from msgscan.plans.screening_sql import screening_subquery

_IS_EFFECTIVE = (
    "coalesce(edited_at <= queued_at, true) AND coalesce(queued_at < replaced_at, true)"
)
_VALID_FEEDBACK = "(SELECT DISTINCT * FROM user_feedback WHERE log_id IS NOT NULL AND user_label IN (0, 1))"

SCORES_UNDER_RULES_IN_FORCE_SQL = f"""
SELECT message_id, keyword_score, pattern_score, spam_score, is_spam, rule_ids
FROM {screening_subquery(RULE_HISTORY, _IS_EFFECTIVE, blacklisted="false")}"""

MINUTE_DASHBOARD_SQL = """
SELECT date_trunc('minute', detected_at) AS window_start, count(*) AS checked,
       count(*) FILTER (is_spam) AS detections, count(*) FILTER (action_taken = 'blocked') AS blocked,
       detections / checked AS detection_rate, checked / 60 AS per_second,
       1000 * avg(processing_time) FILTER (isfinite(processing_time) AND processing_time >= 0) AS mean_ms
FROM detection_log WHERE stored_at <= detected_at + INTERVAL 10 MINUTE GROUP BY window_start"""

SENDER_BURSTS_SQL = f"""
SELECT sender, date_trunc('minute', sent_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages, count(DISTINCT recipient) AS recipients
FROM (SELECT *, unnest(range(10)) AS back FROM {TRAFFIC})
WHERE sender IS NOT NULL AND queued_at <= sent_at + INTERVAL 10 MINUTE
GROUP BY sender, window_start HAVING messages >= 20"""

CURRENT_LABELS_SQL = f"""
SELECT log_id, feedback_id, submitted_at, user_label, message, count(*) OVER decision AS votes,
       count(DISTINCT user_label) OVER decision = 2 AS disputed
FROM {_VALID_FEEDBACK} WINDOW decision AS (PARTITION BY log_id)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY submitted_at DESC, feedback_id DESC) = 1"""

ERROR_ALERTS_SQL = f"""
SELECT feedback_id, log_id, if(is_spam, 'FP', 'FN') AS error_type, sender, spam_score,
       (epoch_us(submitted_at) - epoch_us(detected_at)) // 1000000 AS delay_seconds
FROM {_VALID_FEEDBACK} JOIN detection_log USING (log_id)
WHERE is_spam::INT <> user_label AND submitted_at BETWEEN detected_at AND detected_at + INTERVAL 24 HOUR"""
