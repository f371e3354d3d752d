"""DuckDB reference queries for the feature tables."""

from msgscan.plans.common_sql import (
    SPACES,
    TRAFFIC,
    URL,
    match_count,
    number_tokens,
    ratio_or_zero,
    to_utc,
)

TFIDF_FIT_TRANSFORM_SQL = r"""
WITH fitted AS (
    SELECT seq_no, unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]{2,}')) AS term FROM spam_reports),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM spam_reports)) / (1 + count(DISTINCT seq_no))) + 1 AS idf
    FROM fitted GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000),
applied AS (
    SELECT feedback_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT * FROM user_feedback))
SELECT feedback_id, term, count(*)::INT AS tf,
       tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY feedback_id)) AS weight
FROM applied JOIN vocabulary USING (term) GROUP BY feedback_id, term, idf"""

NGRAM_VOCABULARY_SQL = f"""
WITH sized AS (
    SELECT row_id, {number_tokens("message")} AS words, unnest([1, 2, 3]) AS gram_size FROM labelled_messages),
placed AS (SELECT *, unnest(range(1, len(words) - gram_size + 2)) AS place FROM sized)
SELECT array_to_string(words[place:place + gram_size - 1], ' ') AS term,
       row_number() OVER (ORDER BY count(*) DESC, term)::INT AS term_rank, gram_size, count(*) AS term_count,
       count(DISTINCT row_id) AS doc_freq
FROM placed GROUP BY term, gram_size QUALIFY term_rank <= 3000"""

TEXT_STAT_FEATURES_SQL = f"""
SELECT message_id, length(body)::INT AS text_length,
       {ratio_or_zero(match_count("body", r"\p{Lu}"), "text_length")} AS upper_ratio,
       {ratio_or_zero(match_count("body", rf"[^\p{{L}}\p{{N}}_{SPACES}]"), "text_length")} AS special_ratio,
       {match_count("body", URL)} AS url_count,
       {match_count("body", r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]")} AS emoji_count
FROM (SELECT message_id, coalesce(message, '') AS body FROM {TRAFFIC})"""

TIME_FEATURES_SQL = f"""
SELECT message_id, sent::DATE AS local_date, hour(sent)::INT AS send_hour, isodow(sent)::INT AS weekday,
       local_date IN ('2025-01-01', '2025-01-27', '2025-01-28', '2025-01-29', '2025-01-30', '2025-03-01',
                      '2025-03-03') AS is_holiday
FROM (SELECT message_id, {to_utc("sent_at")} + INTERVAL 9 HOUR AS sent FROM {TRAFFIC})"""

SENDER_FEATURES_SQL = f"""
SELECT message_id, count(log_id) AS past_checks, count(*) FILTER (is_spam) AS past_spam,
       max(detected_at) FILTER (is_spam) AS last_spam_at,
       coalesce(bool_or(registered_at <= sent_at), false) AS is_registered,
       (past_checks - past_spam + 1) / (past_checks + 2) AS trust_score
FROM {TRAFFIC} sent LEFT JOIN sender_registry USING (sender)
LEFT JOIN detection_log ON detection_log.sender = sent.sender AND detected_at < sent_at
GROUP BY message_id"""
