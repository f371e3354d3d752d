"""DuckDB SQL equivalents of the text jobs."""

from msgscan.plans.common_sql import (
    TRAFFIC,
    normalized,
    number_tokens,
    mask_numbers,
    tokens,
)

NORMALIZE_MESSAGES_SQL = (
    f"SELECT message_id, {normalized('message')} AS processed FROM {TRAFFIC}"
)

TOKENIZE_MESSAGES_SQL = f"""
SELECT row_id, {tokens("message")} AS tokens, len(tokens)::INT AS token_count FROM labelled_messages"""

NUMBER_TOKENS_SQL = f"""
SELECT row_id, {mask_numbers("message")} AS normalized, {number_tokens("message")} AS tokens
FROM labelled_messages"""

TOP_TOKENS_SQL = f"""
WITH placed AS (
    SELECT message_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT message_id, {tokens("message")} AS tokens FROM {TRAFFIC}))
SELECT row_number() OVER (ORDER BY count(*) DESC, min([message_id, place]))::INT AS token_rank,
       token, count(*) AS occurrences
FROM placed GROUP BY token QUALIFY token_rank <= 20"""
