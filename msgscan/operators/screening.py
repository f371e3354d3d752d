"""Message screening: per-filter scores, the combined spam score, and spam routing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    current_timestamp,
    least,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from msgscan.functions import stats, text
from msgscan.operators import rules as rule_ops
from msgscan.operators.blacklist import with_block_status
from msgscan.operators.matching import Step, matcher, with_hits

SPAM_THRESHOLD = 0.7
SCORE_DECIMALS = 6
PASSED = "passed"
BLOCKED = "blocked"
TAGGED = "tagged"
LOGGED = "logged"
DEFAULT_POLICY = {"SMS": BLOCKED, "MMS": TAGGED}
SPAM_TAG = "[스팸] "

MESSAGE_COLUMNS = ("sent_at", "sender", "recipient", "message_type", "message")
LOG_SCHEMA = """
    message_id bigint, detected_at timestamp, sent_at timestamp, sender string, recipient string,
    message_type string, is_spam boolean, spam_score double, action_taken string,
    details struct<keyword_filter: double, pattern_filter: double, blacklist: double, ml_model: double>,
    rule_ids array<bigint>, detected_patterns array<string>, unchecked_rule_ids array<bigint>"""


def compute_rule_scores(hits: Column) -> dict[str, Column]:
    """Compute `keyword_score` and `pattern_score` as the sum of hit weights for each rule kind, capped at 1."""

    def compute_score(kind: str) -> Column:
        total_weight = aggregate(
            hits,
            lit(0.0),
            lambda acc, hit: acc
            + when(hit["kind"] == kind, hit["weight"]).otherwise(0.0),
        )
        return F.round(least(total_weight, lit(1.0)), SCORE_DECIMALS)

    return {
        "keyword_score": compute_score(rule_ops.KEYWORD),
        "pattern_score": compute_score(rule_ops.PATTERN),
    }


def combine_scores(*weighted_scores: tuple[Column, float]) -> Column:
    """Return the weighted mean of the non-zero scores, so a filter with no matches doesn't dilute the others."""
    weighted_sum = sum(score * weight for score, weight in weighted_scores)
    total_weight = sum(
        when(score > 0, weight).otherwise(0.0) for score, weight in weighted_scores
    )
    return F.round(stats.ratio_or_zero(weighted_sum, total_weight), SCORE_DECIMALS)


def _check_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(f"The spam threshold must lie in 0..1, not at {threshold}")


def screen(
    messages: DataFrame,
    rules: DataFrame,
    blacklist: DataFrame,
    threshold: float = SPAM_THRESHOLD,
    model_weight: float | None = None,
) -> DataFrame:
    """Classify deduplicated messages with the usable `rules` and the blacklist, returning `LOG_SCHEMA` rows.

    If `model_weight` is set, `spam_probability` is included as a third score with that weight. The keyword and
    pattern scores each have weight 1. A blacklisted sender always scores 1.
    """
    return make_screener(rules, blacklist, threshold, model_weight)(messages)


def make_screener(
    rules: DataFrame,
    blacklist: DataFrame,
    threshold: float = SPAM_THRESHOLD,
    model_weight: float | None = None,
) -> Step:
    """Build a reusable `screen` transform. Rules are read once, up front; the blacklist is read for each batch."""
    _check_threshold(threshold)
    weighted_scores = [(col("keyword_score"), 1.0), (col("pattern_score"), 1.0)]
    model_score = lit(None).cast("double")
    if model_weight is not None:
        if model_weight < 0:
            raise ValueError("The model's weight must not be negative")
        model_score = col("spam_probability")
        weighted_scores.append((model_score, float(model_weight)))

    is_spam = col("spam_score") >= threshold
    log_columns = (
        "message_id",
        current_timestamp().alias("detected_at"),
        "sent_at",
        "sender",
        "recipient",
        "message_type",
        is_spam.alias("is_spam"),
        "spam_score",
        when(is_spam, BLOCKED).otherwise(PASSED).alias("action_taken"),
        struct(
            col("keyword_score").alias("keyword_filter"),
            col("pattern_score").alias("pattern_filter"),
            col("blocked").cast("double").alias("blacklist"),
            model_score.alias("ml_model"),
        ).alias("details"),
        col("hits.rule_id").alias("rule_ids"),
        sort_array(array_distinct("hits.rule_text")).alias("detected_patterns"),
        "unchecked_rule_ids",
        "message",
    )
    with_rule_hits = matcher(rules)
    rule_scores = compute_rule_scores(col("hits"))
    spam_score = when(col("blocked"), 1.0).otherwise(combine_scores(*weighted_scores))

    def screen_batch(messages: DataFrame) -> DataFrame:
        matched_df = with_rule_hits(with_block_status(messages, blacklist))
        return (
            matched_df.withColumns(rule_scores)
            .withColumn("spam_score", spam_score)
            .select(*log_columns)
        )

    return screen_batch


def with_contributions(log: DataFrame) -> DataFrame:
    """Add each filter's contribution to the log as a top-level column."""
    return log.withColumns(
        {
            "keyword_score": col("details.keyword_filter"),
            "pattern_score": col("details.pattern_filter"),
            "blacklisted": col("details.blacklist") > 0,
            "model_score": col("details.ml_model"),
        }
    )


def rule_decisions(log: DataFrame) -> DataFrame:
    """Flatten the log into a table of rule and blacklist decisions."""
    return with_contributions(log).select(
        "message_id",
        "keyword_score",
        "pattern_score",
        "blacklisted",
        "spam_score",
        "is_spam",
        "action_taken",
        "rule_ids",
    )


def screen_as_of(
    messages: DataFrame,
    rule_versions: DataFrame,
    instant: str,
    threshold: float = SPAM_THRESHOLD,
) -> DataFrame:
    """Score each message against the usable `rule_versions` effective at its timestamp in the `instant` column."""
    _check_threshold(threshold)
    return (
        with_hits(messages, rule_versions)
        .withColumn(
            "hits",
            F.filter("hits", lambda hit: rule_ops.is_effective_at(hit, col(instant))),
        )
        .withColumns(compute_rule_scores(col("hits")))
        .withColumn(
            "spam_score",
            combine_scores((col("keyword_score"), 1.0), (col("pattern_score"), 1.0)),
        )
        .select(
            "message_id",
            "keyword_score",
            "pattern_score",
            "spam_score",
            (col("spam_score") >= threshold).alias("is_spam"),
            col("hits.rule_id").alias("rule_ids"),
            "unchecked_rule_ids",
        )
    )


def route(
    decisions: DataFrame,
    policy: Mapping[str, str] = DEFAULT_POLICY,
    tag: str = SPAM_TAG,
    default_action: str = LOGGED,
) -> DataFrame:
    """Set the action for spam by message type (case-insensitive), and add `delivered` and `outgoing_message`."""
    invalid_actions = {*policy.values(), default_action} - {BLOCKED, TAGGED, LOGGED}
    if invalid_actions:
        raise ValueError(
            f"Spam can be {BLOCKED}, {TAGGED} or {LOGGED}, not {', '.join(sorted(invalid_actions))}"
        )
    action_exprs = (
        when(lower("message_type") == name.lower(), action)
        for name, action in policy.items()
    )
    action = when(
        col("is_spam"), coalesce(*action_exprs, lit(default_action))
    ).otherwise(PASSED)
    is_delivered = col("action_taken") != BLOCKED
    tagged_message = concat(lit(tag), text.or_empty("message"))
    outgoing_message = when(col("action_taken") == TAGGED, tagged_message).when(
        is_delivered, col("message")
    )
    return decisions.withColumn("action_taken", action).withColumns(
        {"delivered": is_delivered, "outgoing_message": outgoing_message}
    )
