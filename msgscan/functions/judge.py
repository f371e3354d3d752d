"""Prompt construction and response parsing for the LLM judge."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    instr,
    lit,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from msgscan.functions import text

# Verdict labels, the markers used to parse an answer, and fallback reasons.
SPAM = "스팸"
NOT_SPAM = "비스팸"
UNCERTAIN = "판정 불확실"
UNAVAILABLE = "판정 불가"
VERDICT_MARKER = "판정: "
REASON_MARKER = "판정 근거: "
CALL_FAILED = "API 오류"
NO_REASON = "판정 근거를 찾을 수 없음"

VERDICTS = {
    "spam": SPAM,
    "not_spam": NOT_SPAM,
    "uncertain": UNCERTAIN,
    "unavailable": UNAVAILABLE,
}
HTTP_OK = 200
MAX_TOKENS = 1000
TEMPERATURE = 0.1

# Prompt templates. Recorded responses are looked up by their full prompt, so this wording must match the recordings.
_QUESTION = "스팸인지 가려 주세요.\n메시지: "
_CRITERIA = """
살필 점:
1. 광고인가
2. 링크나 전화번호가 있는가
3. 재촉하거나 부풀리는가
4. 개인정보를 달라고 하는가
5. 말이 틀리거나 수상한가"""
_ANSWER_FORMAT = (
    f"\n답 형식:\n{VERDICT_MARKER}[{SPAM} 또는 {NOT_SPAM}]\n{REASON_MARKER}[이유]"
)

# The suffix appended to the message for each prompt style.
PROMPT_STYLES = {"brief": _ANSWER_FORMAT, "detailed": _CRITERIA + _ANSWER_FORMAT}


def prompt(content: Column | str, style: str) -> Column:
    """Build the prompt for one message, inserting the full message verbatim."""
    if style not in PROMPT_STYLES:
        raise ValueError(
            f"Unknown prompt style {style!r}; choose from {', '.join(PROMPT_STYLES)}"
        )
    return concat(lit(_QUESTION), text.or_empty(content), lit(PROMPT_STYLES[style]))


def request_body(prompt_text: Column, model: str | None = None) -> Column:
    """Build the JSON request with the prompt as its only user turn. Pass `model` if the service requires one."""
    turn = struct(lit("user").alias("role"), prompt_text.alias("content"))
    return to_json(
        struct(
            *([lit(model).alias("model")] if model else []),
            lit(MAX_TOKENS).alias("max_tokens"),
            lit(TEMPERATURE).alias("temperature"),
            array(turn).alias("messages"),
        )
    )


def request_key(body: Column | str) -> Column:
    """Hash the canonical form of a request, ignoring JSON key order, whitespace and escaping."""
    schema = """
        model string, max_tokens bigint, temperature double, messages array<struct<role: string, content: string>>"""
    return sha2(to_json(from_json(body, schema)), 256)


def parse_body(body: Column | str) -> Column:
    """Parse a response body as a variant; return null unless the entire body is one valid JSON value.

    Spark's parser stops after the first value. Wrapping the body in an array with a sentinel rejects trailing text.
    """
    wrapped = try_parse_json(concat(lit("["), body, lit(",0]")))
    items = try_variant_get(wrapped, "$", "array<variant>")
    return get(flatten(F.filter(array(items), lambda values: size(values) == 2)), 0)


def _get_typed_field(
    response_col: str, path: str, json_types: str, result_type: str
) -> Column:
    field = try_variant_get(response_col, path, "variant")
    return when(
        schema_of_variant(field).rlike(f"^(?:{json_types})"),
        field.try_cast(result_type),
    )


def answer(response_col: str, status_col: str = "http_status") -> Column:
    """Extract the text of a parsed response's first content item; null if the call failed or the text is missing."""
    return when(
        col(status_col) == HTTP_OK,
        _get_typed_field(response_col, "$.content[0].text", "STRING", "string"),
    )


def get_token_usage(response_col: str, name: str) -> Column:
    """Extract a token count from a parsed response's usage block; null if it is missing or not an integer."""
    token_count = _get_typed_field(
        response_col, f"$.usage.{name}", "BIGINT|DECIMAL|DOUBLE", "decimal(38,18)"
    )
    return when(token_count == floor(token_count), token_count.try_cast("long"))


def verdict(answer_col: str) -> Column:
    """Parse the verdict from an answer. Spam takes precedence if both verdicts appear."""
    answer_text = col(answer_col)
    return (
        when(answer_text.isNull(), UNAVAILABLE)
        .when(answer_text.contains(VERDICT_MARKER + SPAM), SPAM)
        .when(answer_text.contains(VERDICT_MARKER + NOT_SPAM), NOT_SPAM)
        .otherwise(UNCERTAIN)
    )


def reason(answer_col: str) -> Column:
    """Extract the paragraph after the first reason marker."""
    answer_text = col(answer_col)
    after_marker = substr(
        answer_text, instr(answer_text, REASON_MARKER) + len(REASON_MARKER)
    )
    return (
        when(answer_text.isNull(), CALL_FAILED)
        .when(
            answer_text.contains(REASON_MARKER),
            text.strip(substring_index(after_marker, "\n\n", 1)),
        )
        .otherwise(NO_REASON)
    )


def is_spam_class(class_col: str) -> Column:
    """Return true for every class except "not spam", including unclassified (null) reports."""
    return ~col(class_col).eqNullSafe(NOT_SPAM)
