"""DuckDB SQL equivalents of the reported message analysis jobs."""

from msgscan.plans.common_sql import (
    PHONE,
    URL_HINT,
    group_by_rollup,
    ratio_or_zero,
    word_count,
)

_REPORTS_WITH_FEATURES = f"""(
    SELECT *, length(content)::INT AS msg_len, regexp_matches(content, '{URL_HINT}') AS has_url,
           regexp_matches(content, '{PHONE}') AS has_phone
    FROM spam_reports)"""
_CLASSIFIED_REPORTS = "(SELECT * FROM spam_reports WHERE human_class IS NOT NULL AND ai_class IS NOT NULL)"

REPORT_FEATURES_SQL = f"""
SELECT seq_no, msg_len, coalesce({word_count("content")}, 1) AS word_count, has_url, has_phone,
       (human_class IS DISTINCT FROM '비스팸')::INT AS is_spam
FROM {_REPORTS_WITH_FEATURES}"""

REPORT_ANALYSIS_SQL = f"""
SELECT coalesce(report.human_class, '(all)') AS human_class, count(*) AS n, count(content) AS len_count,
       avg(msg_len) AS len_mean, stddev_samp(msg_len) AS len_std, min(msg_len) AS len_min,
       quantile_cont(msg_len, 0.25) AS len_q25, quantile_cont(msg_len, 0.5) AS len_median,
       quantile_cont(msg_len, 0.75) AS len_q75, max(msg_len) AS len_max,
       avg(has_url::INT) AS url_ratio, avg(has_phone::INT) AS phone_ratio,
       avg(coalesce(ai_class = report.human_class, false)::INT) AS ai_agreement
FROM {_REPORTS_WITH_FEATURES} report {group_by_rollup("report.human_class")}"""

LENGTH_BOXPLOT_SQL = f"""
WITH fenced AS (
    SELECT human_class, msg_len, quantile_cont(msg_len, 0.25) OVER class AS q1,
           quantile_cont(msg_len, 0.5) OVER class AS median, quantile_cont(msg_len, 0.75) OVER class AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM {_REPORTS_WITH_FEATURES} WHERE human_class IS NOT NULL AND content IS NOT NULL
    WINDOW class AS (PARTITION BY human_class))
SELECT human_class, count(*) AS n, least(min(msg_len) FILTER (msg_len >= low), q1) AS whisker_low, q1, median, q3,
       greatest(max(msg_len) FILTER (msg_len <= high), q3) AS whisker_high,
       count(*) FILTER (msg_len < low) AS outliers_low, count(*) FILTER (msg_len > high) AS outliers_high
FROM fenced GROUP BY human_class, q1, median, q3"""

PATTERN_RATIO_BY_CLASS_SQL = f"""
SELECT human_class, feature, count(*) FILTER (present) AS hits, avg(present::INT) AS ratio
FROM (SELECT *, unnest(['url', 'phone']) AS feature, unnest([has_url, has_phone]) AS present FROM {_REPORTS_WITH_FEATURES})
WHERE human_class IS NOT NULL GROUP BY ALL"""

CLASS_WEIGHTS_SQL = """
WITH classes AS (
    SELECT human_class, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM spam_reports GROUP BY human_class)
SELECT *, 100 * share AS "percent", sum(n) OVER () / (count(*) OVER () * n) AS weight
FROM classes WHERE human_class IS NOT NULL"""

AI_HUMAN_CONFUSION_SQL = f"""
WITH counted AS (SELECT coalesce(ai_model, '(unknown)') AS ai_model, human_class, ai_class, seq_no FROM {_CLASSIFIED_REPORTS}),
classes AS (SELECT DISTINCT ai_model, unnest([human_class, ai_class]) AS name FROM counted),
cells AS (SELECT ai_model, a.name AS human_class, b.name AS ai_class FROM classes a JOIN classes b USING (ai_model))
SELECT ai_model, human_class, ai_class, count(seq_no) AS n,
       n / nullif(sum(n) OVER (PARTITION BY ai_model, human_class), 0) AS row_share
FROM cells LEFT JOIN counted USING (ai_model, human_class, ai_class) GROUP BY ai_model, human_class, ai_class"""

CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT name, count(*) FILTER (human_class = name) AS support, count(*) FILTER (ai_class = name) AS chosen,
           count(*) FILTER (human_class = ai_class) AS correct
    FROM (SELECT *, unnest(list_distinct([human_class, ai_class])) AS name FROM {_CLASSIFIED_REPORTS}) GROUP BY name),
classes AS (
    SELECT *, {ratio_or_zero("correct", "chosen")} AS p, {ratio_or_zero("correct", "support")} AS r,
           {ratio_or_zero("2 * p * r", "p + r")} AS f
    FROM counts)
SELECT 'class' AS row_type, name AS class_name, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT unnest(['macro', 'weighted', 'accuracy']), '(all)',
       unnest([avg(p), sum(p * support) / sum(support), sum(correct) / sum(support)]),
       unnest([avg(r), sum(r * support) / sum(support), sum(correct) / sum(support)]),
       unnest([avg(f), sum(f * support) / sum(support), sum(correct) / sum(support)]), sum(support)::BIGINT
FROM classes HAVING count(*) > 0"""
