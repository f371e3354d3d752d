"""DuckDB SQL equivalents of the rule and blacklist maintenance jobs."""

from msgscan.plans.common_sql import (
    EXAMPLES,
    LATEST_LABELS,
    parse_timestamp,
    ratio_or_zero,
    tokens,
)
from msgscan.plans.screening_sql import IS_VALID_RULE, hits, screening_subquery

RULE_HISTORY = """(
    SELECT *, lead(edited_at) OVER (PARTITION BY rule_id ORDER BY edited_at NULLS FIRST, edit_id) AS replaced_at
    FROM (SELECT *, 'add' AS edit_type FROM filter_rules
          UNION ALL BY NAME SELECT * FROM rule_edits WHERE edit_type IN ('add', 'update', 'delete'))
    QUALIFY edit_type <> 'delete')"""

RULE_UPSERT_SQL = f"""
SELECT rule_id, kind, rule_text, weight, description, edited_at, {IS_VALID_RULE} AS usable
FROM {RULE_HISTORY} WHERE replaced_at IS NULL"""

BLACKLIST_FEED_MERGE_SQL = f"""
WITH fed AS (
    SELECT replace(replace(sender_text, '-', ''), ' ', '') AS sender, coalesce(expires_text, '') = '' AS permanent,
           {parse_timestamp("expires_text", "%Y-%m-%dT%H:%M:%SZ")} AS expiry
    FROM blacklist_feed),
merged AS (
    SELECT sender, 'local' AS origin, expires_at AS expiry FROM sender_blacklist
    UNION ALL
    SELECT sender, 'feed', expiry FROM fed ANTI JOIN sender_blacklist USING (sender)
    WHERE regexp_full_match(sender, '[0-9]+') AND (permanent OR expiry IS NOT NULL))
SELECT sender, origin, if(origin = 'feed', 1, count(*)) AS entries,
       CASE WHEN NOT bool_or(expiry IS NULL) THEN max(expiry) END AS expires_at
FROM merged GROUP BY sender, origin"""

RULE_EFFECTIVENESS_SQL = f"""
WITH hit AS (SELECT rule_id, is_spam, count(*) OVER (PARTITION BY row_id) = 1 AS alone FROM {hits(EXAMPLES)})
SELECT rule_id, kind, count(*) FILTER (is_spam = 1) AS spam_hits, count(*) FILTER (is_spam = 0) AS ham_hits,
       count(*) FILTER (is_spam = 1 AND alone) AS sole_spam_hits,
       {ratio_or_zero("spam_hits", "spam_hits + ham_hits")} AS "precision",
       {ratio_or_zero("spam_hits", "(SELECT count(*) FROM labelled_messages WHERE is_spam = 1)")} AS recall,
       {ratio_or_zero("ham_hits", "(SELECT count(*) FROM labelled_messages WHERE is_spam = 0)")}
           AS false_positive_rate
FROM filter_rules LEFT JOIN hit USING (rule_id) WHERE {IS_VALID_RULE} GROUP BY rule_id, kind"""

RULE_CHANGE_IMPACT_SQL = f"""
SELECT message_id, earlier.sender, earlier.spam_score AS old_score, later.spam_score AS new_score,
       if(later.is_spam, 'newly_blocked', 'newly_passed') AS direction
FROM {screening_subquery()} earlier JOIN {screening_subquery(f"({RULE_UPSERT_SQL})")} later USING (message_id)
WHERE earlier.is_spam <> later.is_spam"""

KEYWORD_CANDIDATES_SQL = f"""
WITH keywords AS (SELECT lower(rule_text) AS keyword FROM filter_rules WHERE kind = 'keyword' AND {IS_VALID_RULE}),
held AS (
    SELECT is_spam, NOT EXISTS (SELECT 1 FROM keywords WHERE contains(lower(message), keyword)) AS missed,
           unnest(list_distinct({tokens("message")})) AS token
    FROM {EXAMPLES})
SELECT token, count(*) FILTER (is_spam = 1) AS spam_rows, count(*) FILTER (is_spam = 0) AS ham_rows,
       count(*) FILTER (is_spam = 1 AND missed) AS missed_spam_rows, spam_rows / count(*) AS "precision"
FROM held
WHERE token NOT IN ('URL', 'EMAIL', 'PHONE') AND NOT EXISTS (SELECT 1 FROM keywords WHERE contains(token, keyword))
GROUP BY token HAVING spam_rows >= 5 AND spam_rows >= 9 * ham_rows"""

BLACKLIST_CANDIDATES_SQL = f"""
WITH senders AS (
    SELECT sender, count(*) AS checked, count(*) FILTER (is_bad) AS spam, count(*) FILTER (truth = 1) AS confirmed,
           max(detected_at) FILTER (is_bad) AS last_spam_at, spam / checked AS spam_share
    FROM (SELECT *, coalesce(truth = 1, is_spam) AS is_bad FROM detection_log LEFT JOIN {LATEST_LABELS} USING (log_id))
    WHERE sender IS NOT NULL GROUP BY sender HAVING spam >= 5 AND 2 * spam >= checked)
SELECT *, if(sender IN (SELECT sender FROM sender_blacklist), 'expired', 'unlisted') AS status
FROM senders
WHERE NOT EXISTS (
    SELECT 1 FROM sender_blacklist entry
    WHERE entry.sender = senders.sender AND (expires_at IS NULL OR expires_at > last_spam_at))"""
