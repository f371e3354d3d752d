"""DuckDB SQL fragments shared by the `*_sql` modules.

These are written from the specification and share no code with the Spark jobs, so they provide an independent check.
"""

SPACES = r"\p{Z}\x09-\x0D\x1C-\x1F\x{85}"
URL = rf"https?://[^{SPACES}]+|www\.[^{SPACES}]+"
URL_HINT = r"(?i)http|www|\.com|\.kr|\.net"
EMAIL_LIKE = f"[^{SPACES}]+@[^{SPACES}]+"
PHONE = rf"\p{{Nd}}{{2,4}}[-{SPACES}]?\p{{Nd}}{{3,4}}[-{SPACES}]?\p{{Nd}}{{4}}"

TRAFFIC = "(SELECT DISTINCT * FROM relay_messages)"
EXAMPLES = "(SELECT * FROM labelled_messages WHERE is_spam IN (0, 1))"
LATEST_LABELS = """(
    SELECT log_id, user_label AS truth, message FROM user_feedback WHERE user_label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY submitted_at DESC, feedback_id DESC) = 1)"""


def to_utc(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def group_by_rollup(column: str) -> str:
    return f"GROUP BY ROLLUP ({column}) HAVING {column} IS NOT NULL OR grouping({column}) = 1"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts(actual: str, predicted: str) -> str:
    return f"""
        count(*) FILTER (({actual}) AND ({predicted})) AS tp,
        count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
        count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn,
        count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn"""


QUALITY_METRICS = f"""
    {ratio_or_zero("tp + tn", "tp + fp + fn + tn")} AS accuracy,
    {ratio_or_zero("tp", "tp + fp")} AS "precision",
    {ratio_or_zero("tp", "tp + fn")} AS recall,
    {ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1"""


def match_count(text: str, pattern: str) -> str:
    return f"len(regexp_extract_all({text}, '{pattern}'))::INT"


def word_count(text: str) -> str:
    return match_count(text, f"[^{SPACES}]+")


def normalized(text: str) -> str:
    substitutions = (
        (URL, "[URL]"),
        (EMAIL_LIKE, "[EMAIL]"),
        (PHONE, "[PHONE]"),
        (rf"[^\p{{L}}\p{{N}}_{SPACES}]", " "),
        (f"[{SPACES}]+", " "),
    )
    result = f"lower(coalesce({text}, ''))"
    for pattern, replacement in substitutions:
        result = f"regexp_replace({result}, '{pattern}', '{replacement}', 'g')"
    return f"trim({result})"


def tokens(text: str) -> str:
    return f"list_filter(string_split({normalized(text)}, ' '), lambda word: length(word) > 1)"


def mask_numbers(text: str) -> str:
    cleaned_text = rf"regexp_replace(lower(coalesce({text}, '')), '[^\p{{L}}\p{{N}}_{SPACES}]', '', 'g')"
    return rf"regexp_replace({cleaned_text}, '\p{{Nd}}+', 'NUM', 'g')"


def number_tokens(text: str) -> str:
    stop_words = "'이', '그', '및', '를', '로', '수', 'at', 'in', 'is', 'the'"
    words = f"regexp_extract_all({mask_numbers(text)}, '[^{SPACES}]+')"
    return f"list_filter({words}, lambda word: word NOT IN ({stop_words}))"


def parse_timestamp(text: str, fmt: str) -> str:
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} THEN {parsed} AT TIME ZONE 'UTC' END"
