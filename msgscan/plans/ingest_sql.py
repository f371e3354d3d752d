"""DuckDB reference queries for labelled message validation and PII masking."""

from msgscan.plans.common_sql import (
    EMAIL_LIKE,
    PHONE,
    URL,
    match_count,
    parse_timestamp,
    word_count,
)

VALIDATE_LABELLED_SQL = f"""
SELECT row_id, {parse_timestamp("sent_time", "%Y-%m-%d %H:%M:%S")} AS sent_at,
       list_filter([
           CASE WHEN coalesce({word_count("message")}, 0) = 0 THEN 'no_text' END,
           CASE WHEN is_spam IS NULL OR is_spam NOT IN (0, 1) THEN 'bad_label' END,
           CASE WHEN sent_at IS NULL THEN 'bad_time' END], lambda problem: problem IS NOT NULL) AS problems,
       len(problems) = 0 AS is_valid
FROM labelled_messages"""

MASK_PERSONAL_DATA_SQL = f"""
WITH steps AS (
    SELECT *, regexp_replace(message, '(?i){URL}', '[URL]', 'g') AS no_urls,
           regexp_replace(no_urls, '{EMAIL_LIKE}', '[EMAIL]', 'g') AS no_emails
    FROM labelled_messages)
SELECT row_id, is_spam, regexp_replace(no_emails, '{PHONE}', '[PHONE]', 'g') AS masked,
       coalesce({match_count("message", f"(?i){URL}")}, 0) AS urls,
       coalesce({match_count("no_urls", EMAIL_LIKE)}, 0) AS emails,
       coalesce({match_count("no_emails", PHONE)}, 0) AS phones
FROM steps"""
