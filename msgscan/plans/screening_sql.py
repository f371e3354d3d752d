"""DuckDB SQL equivalents of the screening jobs. Patterns use DuckDB regex, which matches Java's for typical rules."""

from msgscan.plans.common_sql import TRAFFIC

IS_VALID_RULE = """coalesce(rule_text <> '' AND weight > 0 AND weight <= 1
    AND (kind = 'keyword' OR kind = 'pattern' AND try(regexp_matches('', rule_text)) IS NOT NULL), false)"""
IS_HIT = """CASE WHEN kind = 'keyword' THEN contains(lower(message), lower(rule_text))
    ELSE try(regexp_matches(message, rule_text)) END"""
IS_BLACKLISTED = """EXISTS (
    SELECT 1 FROM sender_blacklist entry
    WHERE entry.sender = sent.sender AND (expires_at IS NULL OR expires_at > sent.sent_at))"""


def hits(messages: str, rules: str = "filter_rules", condition: str = "true") -> str:
    return f"(SELECT * FROM {messages} JOIN (SELECT * FROM {rules} WHERE {IS_VALID_RULE}) ON {IS_HIT} AND {condition})"


def screening_subquery(
    rules: str = "filter_rules",
    condition: str = "true",
    blacklisted: str = IS_BLACKLISTED,
) -> str:
    return f"""(
    WITH summed AS (
        SELECT message_id, sum(weight) FILTER (kind = 'keyword') AS keywords,
               sum(weight) FILTER (kind = 'pattern') AS patterns, list(rule_id ORDER BY rule_id) AS ids
        FROM {hits(TRAFFIC, rules, condition)} GROUP BY message_id),
    scored AS (
        SELECT sent.*, round(least(coalesce(keywords, 0), 1), 6) AS keyword_score,
               round(least(coalesce(patterns, 0), 1), 6) AS pattern_score, {blacklisted} AS blacklisted,
               coalesce(ids, []) AS rule_ids
        FROM {TRAFFIC} sent LEFT JOIN summed USING (message_id))
    SELECT *, CASE WHEN blacklisted THEN 1
                   WHEN keyword_score > 0 AND pattern_score > 0 THEN round((keyword_score + pattern_score) / 2, 6)
                   ELSE keyword_score + pattern_score END AS spam_score,
           spam_score >= 0.7 AS is_spam
    FROM scored)"""


SCREEN_MESSAGES_SQL = f"""
SELECT message_id, keyword_score, pattern_score, blacklisted, spam_score, is_spam,
       if(is_spam, 'blocked', 'passed') AS action_taken, rule_ids
FROM {screening_subquery()}"""

ROUTE_BY_POLICY_SQL = f"""
SELECT message_id, recipient, is_spam,
       CASE WHEN NOT is_spam THEN 'passed' WHEN upper(message_type) = 'SMS' THEN 'blocked'
            WHEN upper(message_type) = 'MMS' THEN 'tagged' ELSE 'logged' END AS action_taken,
       action_taken <> 'blocked' AS delivered,
       CASE WHEN action_taken = 'tagged' THEN '[스팸] ' || coalesce(message, '') WHEN delivered THEN message END
           AS outgoing_message
FROM {screening_subquery()}"""

KEYWORD_HITS_SQL = f"""
SELECT message_id, rule_id, rule_text AS keyword, weight,
       strpos(lower(message), lower(rule_text))::INT AS first_position,
       (len(string_split(lower(message), lower(rule_text))) - 1)::INT AS occurrences
FROM {hits(TRAFFIC)} WHERE kind = 'keyword'"""

PATTERN_HITS_SQL = f"""
SELECT message_id, rule_id, weight, regexp_extract(message, rule_text) AS first_match,
       len(regexp_extract_all(message, rule_text))::INT AS occurrences
FROM {hits(TRAFFIC)} WHERE kind = 'pattern'"""

BLACKLIST_CHECK_SQL = f"""
SELECT message_id, sender,
       CASE WHEN count(entry_id) = 0 THEN 'unlisted' WHEN bool_or(entry.expires_at IS NULL) THEN 'permanent'
            WHEN bool_or(entry.expires_at > sent_at) THEN 'temporary' ELSE 'expired' END AS status,
       status IN ('permanent', 'temporary') AS blocked,
       CASE WHEN status <> 'permanent' THEN max(entry.expires_at) END AS expires_at
FROM {TRAFFIC} LEFT JOIN sender_blacklist entry USING (sender) GROUP BY message_id, sender"""
