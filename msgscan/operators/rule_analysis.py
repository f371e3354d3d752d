"""Rule and blacklist tuning: per-rule effectiveness, impact analysis of edits, and suggested additions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from msgscan.functions import stats, text
from msgscan.operators import screening
from msgscan.operators.blacklist import with_block_status
from msgscan.operators.feedback import join_ground_truth
from msgscan.operators.matching import with_hits
from msgscan.operators.rules import KEYWORD
from msgscan.session import materialize


def match_examples(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the usable rules that match each labelled message, and the patterns that could not be evaluated on it."""
    rule_ids = col("hits.rule_id").alias("rule_ids")
    return materialize(
        with_hits(examples, rules).select(
            "row_id", "is_spam", rule_ids, "unchecked_rule_ids"
        )
    )


def effectiveness(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate each usable rule on `match_examples` output: spam hits, ham hits and spam no other rule matches."""
    is_spam = col("is_spam") == 1
    hit_counts = (
        examples.select(
            "is_spam",
            (size("rule_ids") == 1).alias("alone"),
            explode("rule_ids").alias("rule_id"),
        )
        .groupBy("rule_id")
        .agg(
            count_if(is_spam).alias("spam_hits"),
            count_if(~is_spam).alias("ham_hits"),
            count_if(is_spam & col("alone")).alias("sole_spam_hits"),
        )
    )
    return (
        rules.select("rule_id", "kind")
        .join(hit_counts, "rule_id", "left")
        .fillna(0)
        .withColumns(
            {
                "precision": stats.ratio_or_zero(
                    "spam_hits", col("spam_hits") + col("ham_hits")
                ),
                "recall": stats.ratio_or_zero(
                    "spam_hits", examples.agg(count_if(is_spam)).scalar()
                ),
                "false_positive_rate": stats.ratio_or_zero(
                    "ham_hits", examples.agg(count_if(~is_spam)).scalar()
                ),
            }
        )
    )


def find_reclassified_messages(
    messages: DataFrame, old_rules: DataFrame, new_rules: DataFrame, threshold: float
) -> DataFrame:
    """Return messages classified as spam by exactly one of two usable rule sets, with the `direction` of the change.

    Also includes messages on which a pattern could not be evaluated. A rule in both sets is matched only once.
    """
    combined_rules = (
        old_rules.withColumn("is_new", lit(False))
        .unionByName(new_rules.withColumn("is_new", lit(True)))
        .groupBy(*old_rules.columns)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )

    def compute_score(membership_field: str) -> Column:
        scores = screening.compute_rule_scores(
            F.filter("hits", lambda hit: hit[membership_field])
        )
        return screening.combine_scores(*((score, 1.0) for score in scores.values()))

    was_spam = col("old_score") >= threshold
    is_spam = col("new_score") >= threshold
    direction = when(is_spam & ~was_spam, "newly_blocked").when(
        was_spam & ~is_spam, "newly_passed"
    )
    scores = compute_score("in_old").alias("old_score"), compute_score("in_new").alias(
        "new_score"
    )
    unchecked_rule_ids = array_distinct("unchecked_rule_ids").alias(
        "unchecked_rule_ids"
    )
    return materialize(
        with_hits(messages, combined_rules)
        .select("message_id", "sender", "sent_at", *scores, unchecked_rule_ids)
        .filter((was_spam != is_spam) | (size("unchecked_rule_ids") > 0))
    ).withColumn("direction", direction)


def find_changed_decisions(messages: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Filter `find_reclassified_messages` output to changed decisions. Decisions for blocked senders never change."""
    return (
        with_block_status(messages.dropna(subset=["direction"]), blacklist)
        .filter(~col("blocked"))
        .select("message_id", "sender", "old_score", "new_score", "direction")
    )


def suggest_keywords(
    examples: DataFrame, rules: DataFrame, min_spam_rows: int, min_spam_to_ham: int
) -> DataFrame:
    """Suggest tokens that occur mostly in spam and contain no existing keyword, counting the spam all keywords miss."""
    keywords = rules.filter(col("kind") == KEYWORD)
    is_spam = col("is_spam") == 1
    has_no_hits = size("hits") == 0
    spam_rows = col("spam_rows")
    ham_rows = col("ham_rows")
    candidates = (
        with_hits(examples, keywords)
        .select(
            "is_spam",
            has_no_hits.alias("missed"),
            explode(array_distinct(text.tokens("message"))).alias("token"),
        )
        .filter(~col("token").isin(*text.MASKS))
        .groupBy("token")
        .agg(
            count_if(is_spam).alias("spam_rows"),
            count_if(~is_spam).alias("ham_rows"),
            count_if(is_spam & col("missed")).alias("missed_spam_rows"),
        )
        .filter(
            (spam_rows >= min_spam_rows) & (spam_rows >= min_spam_to_ham * ham_rows)
        )
        .withColumn("precision", stats.ratio(spam_rows, spam_rows + ham_rows))
    )
    return (
        with_hits(candidates, keywords, text="token")
        .filter(has_no_hits)
        .select(*candidates.columns)
    )


def suggest_blacklist_senders(
    log: DataFrame,
    feedback: DataFrame,
    blacklist: DataFrame,
    min_spam_count: int,
    min_spam_share: float,
) -> DataFrame:
    """Suggest senders that send mostly spam and were not blacklisted at the time of their latest spam message.

    User feedback labels, where present, override the logged decision.
    """
    is_spam = coalesce(col("truth") == 1, col("is_spam"))
    return (
        join_ground_truth(log.dropna(subset=["sender"]), feedback, how="left")
        .groupBy("sender")
        .agg(
            count("*").alias("checked"),
            count_if(is_spam).alias("spam"),
            count_if(col("truth") == 1).alias("confirmed"),
            F.max(when(is_spam, col("detected_at"))).alias("last_spam_at"),
        )
        .withColumn("spam_share", stats.ratio("spam", "checked"))
        .filter((col("spam") >= min_spam_count) & (col("spam_share") >= min_spam_share))
        .transform(
            with_block_status, blacklist, instant="last_spam_at", row_id="sender"
        )
        .filter(~col("blocked"))
        .drop("blocked", "expires_at")
    )
