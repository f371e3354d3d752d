"""DuckDB reference queries for the jobs that process recorded judge replies."""

from msgscan.plans.common_sql import SPACES, group_by_rollup

_REPLIES = rf"""(
    SELECT *, CASE WHEN json_valid(body) THEN body END AS reply,
           CASE WHEN http_status = 200 AND json_type(reply, '$.content[0].text') = 'VARCHAR'
                THEN json_extract_string(reply, '$.content[0].text') END AS answer,
           CASE WHEN answer IS NULL THEN '판정 불가' WHEN contains(answer, '판정: 스팸') THEN '스팸'
                WHEN contains(answer, '판정: 비스팸') THEN '비스팸' ELSE '판정 불확실' END AS verdict,
           CASE WHEN answer IS NULL THEN 'API 오류'
                WHEN NOT contains(answer, '판정 근거: ') THEN '판정 근거를 찾을 수 없음'
                ELSE regexp_replace(regexp_extract(answer, '(?s)판정 근거: (.*?)(?:\n\n|$)', 1),
                                    '^[{SPACES}]+|[{SPACES}]+$', '', 'g') END AS reason
    FROM judge_replies)"""
_JUDGED = f"""(
    SELECT spam_reports.*, coalesce(verdict, '판정 불가') AS verdict, coalesce(reason, 'API 오류') AS reason
    FROM spam_reports LEFT JOIN (
        SELECT * FROM {_REPLIES} WHERE judge = 'alpha'
        QUALIFY row_number() OVER (PARTITION BY seq_no ORDER BY called_at DESC, call_id DESC) = 1) USING (seq_no))"""
_EXPECTED_VERDICT = "if(human_class = '비스팸', '비스팸', '스팸')"

JUDGE_REPLY_PARSE_SQL = (
    f"SELECT call_id, seq_no, judge, verdict, reason FROM {_REPLIES}"
)

JUDGE_AGREEMENT_REPORT_SQL = f"""
SELECT coalesce(report.human_class, '(all)') AS human_class, count(*) AS n,
       count(*) FILTER (verdict = '스팸') AS spam, count(*) FILTER (verdict = '비스팸') AS not_spam,
       count(*) FILTER (verdict = '판정 불확실') AS uncertain, count(*) FILTER (verdict = '판정 불가') AS unavailable,
       count(*) FILTER (verdict = report.human_class) / nullif(n, 0) AS human_agreement,
       count(*) FILTER (verdict = ai_class) / nullif(n, 0) AS ai_agreement,
       count(*) FILTER (verdict = {_EXPECTED_VERDICT}) / nullif(n, 0) AS binary_agreement,
       count(*) FILTER (verdict IS DISTINCT FROM report.human_class) AS mismatches,
       100 * mismatches / nullif(n, 0) AS mismatch_percent
FROM {_JUDGED} report {group_by_rollup("report.human_class")}"""

JUDGE_CONTINGENCY_SQL = f"""
SELECT human_class, avg((verdict = '스팸')::INT) AS spam_share, avg((verdict = '비스팸')::INT) AS not_spam_share,
       avg((verdict = '판정 불확실')::INT) AS uncertain_share, avg((verdict = '판정 불가')::INT) AS unavailable_share
FROM {_JUDGED} WHERE human_class IS NOT NULL GROUP BY human_class"""

JUDGE_MISMATCH_SAMPLES_SQL = f"""
SELECT row_number() OVER (ORDER BY seq_no)::INT AS case_no, seq_no, human_class, verdict,
       left(coalesce(content, ''), 100) || '...' AS content_excerpt, left(reason, 200) || '...' AS reason_excerpt
FROM {_JUDGED} WHERE verdict IS DISTINCT FROM human_class QUALIFY case_no <= 10"""

JUDGED_NOTES_SQL = f"""
SELECT seq_no, verdict, reason,
       coalesce(nullif(uploaded_at_note, ''),
                'alpha 판정: ' || verdict || ' - ' || if(length(reason) > 50, left(reason, 50) || '...', reason)) AS note
FROM {_JUDGED}"""


def _tokens_used(field: str) -> str:
    is_integer = f"json_type(reply, '$.usage.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"coalesce(sum(CASE WHEN {is_integer} THEN (reply ->> '$.usage.{field}')::BIGINT END), 0)::BIGINT AS {field}"


JUDGE_COMPARISON_SQL = f"""
WITH calls AS (
    SELECT *, human_class IS NOT NULL AND row_number() OVER latest_first = 1 AS counts
    FROM {_REPLIES} LEFT JOIN spam_reports USING (seq_no)
    WINDOW latest_first AS (PARTITION BY judge, prompt_style, seq_no ORDER BY called_at DESC, call_id DESC))
SELECT judge, prompt_style, count(*) AS calls,
       avg(elapsed_seconds) FILTER (isfinite(elapsed_seconds)) AS mean_seconds,
       {_tokens_used("input_tokens")}, {_tokens_used("output_tokens")}, count(*) FILTER (counts) AS judged,
       avg((verdict = {_EXPECTED_VERDICT})::INT) FILTER (counts) AS accuracy,
       avg((verdict = '스팸')::INT) FILTER (counts AND human_class = '비스팸') AS false_positive_rate,
       coalesce(accuracy >= 0.95, false) AS meets_target
FROM calls GROUP BY judge, prompt_style"""
