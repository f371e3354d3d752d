"""DuckDB SQL equivalents of the profiling jobs."""

from msgscan.plans.common_sql import PHONE, TRAFFIC, URL, group_by_rollup, word_count

DATASET_PROFILE_SQL = rf"""
WITH sized AS (SELECT *, length(message) AS len, {word_count("message")} AS words FROM labelled_messages)
SELECT coalesce(is_spam::VARCHAR, '(all)') AS scope, count(*) AS n,
       count(*) / (SELECT nullif(count(*), 0) FROM labelled_messages) AS share,
       count(*) FILTER (message IS NULL) AS null_count, count(*) FILTER (message = '') AS empty_count,
       avg(len) AS len_mean, stddev_samp(len) AS len_std, min(len)::INT AS len_min, max(len)::INT AS len_max,
       quantile_cont(len, 0.5) AS len_median,
       avg(words) AS words_mean, stddev_samp(words) AS words_std, min(words) AS words_min,
       max(words) AS words_max, quantile_cont(words, 0.5) AS words_median,
       count(*) FILTER (regexp_matches(message, '{URL}')) AS url_count,
       count(*) FILTER (regexp_matches(message, '{PHONE}')) AS phone_count,
       count(*) FILTER (regexp_matches(message, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}')) AS email_count,
       url_count / nullif(n, 0) AS url_ratio, phone_count / nullif(n, 0) AS phone_ratio,
       email_count / nullif(n, 0) AS email_ratio
FROM sized {group_by_rollup("is_spam")}"""

LENGTH_QUANTILES_SQL = f"""
SELECT count(*) AS n, avg(len) AS len_mean, stddev_samp(len) AS len_std, min(len) AS len_min, max(len) AS len_max,
       quantile_cont(len, 0.25) AS q25, quantile_cont(len, 0.5) AS q50, quantile_cont(len, 0.75) AS q75,
       quantile_cont(len, 0.9) AS q90, quantile_cont(len, 0.95) AS q95, quantile_cont(len, 0.99) AS q99
FROM (SELECT length(coalesce(message, ''))::INT AS len FROM {TRAFFIC})"""

SIZE_HISTOGRAMS_SQL = f"""
WITH sizes AS (
    SELECT unnest(['length', 'words']) AS measure, unnest([length(message), {word_count("message")}]) AS x
    FROM labelled_messages WHERE message IS NOT NULL),
bins AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5e0, 0) AS lo, max(x) + if(min(x) = max(x), 0.5e0, 0) AS hi,
           unnest(range(50))::INT AS bin_no
    FROM sizes GROUP BY measure)
SELECT bins.measure, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, count(x) AS n
FROM bins LEFT JOIN sizes ON sizes.measure = bins.measure AND least(floor(50 * (x - lo) / (hi - lo)), 49) = bin_no
GROUP BY ALL"""
