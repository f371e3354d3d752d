"""Batch jobs that screen message traffic using rules, the blacklist and the model."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from msgscan.functions import stats
from msgscan.models.registry import ModelRegistry
from msgscan.operators import blacklist, matching, rules, screening
from msgscan.plans.common import (
    report_unchecked,
    reviewed,
    get_or_create_registry,
    validate_rules,
)
from msgscan.session import repartition_evenly, materialize
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.stored import StoredTable
from msgscan.sources.tables import SCHEMAS, read_table, read_traffic, create_small_df


def _log_new_messages(
    output: OutputFolder, data_dir: str, screen_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Screen messages not yet in the output folder's detection log, append the results and return the full log."""
    log_table = StoredTable(
        output.spark, output.path("detection_log"), screening.LOG_SCHEMA
    )
    messages_df = read_traffic(output.spark, data_dir, *screening.MESSAGE_COLUMNS)
    new_df = (
        messages_df.join(log_table.read(), "message_id", "left_anti")
        if log_table.exists()
        else messages_df
    )
    delivery_count = read_table(output.spark, data_dir, "relay_messages").count()
    log_table.append(
        screen_fn(repartition_evenly(new_df, "message_id", delivery_count))
    )
    return reviewed(log_table.read(), output)


def screen_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = screening.SPAM_THRESHOLD,
) -> DataFrame:
    """Screen every message against keyword rules, pattern rules and the blacklist, and log each decision once."""
    output = OutputFolder(spark, "screen_messages", output_dir)
    valid_rules = validate_rules(read_table(spark, data_dir, "filter_rules"), output)
    blacklist_df = read_table(spark, data_dir, "sender_blacklist")
    log_df = _log_new_messages(
        output,
        data_dir,
        lambda df: screening.screen(df, valid_rules, blacklist_df, threshold),
    )
    return screening.rule_decisions(log_df)


def screen_messages_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    threshold: float = screening.SPAM_THRESHOLD,
    model_weight: float = 1.0,
) -> DataFrame:
    """Screen messages by combining rules, the blacklist and the trained model, and log each one's contribution."""
    output = OutputFolder(spark, "screen_messages_hybrid", output_dir)
    valid_rules = validate_rules(read_table(spark, data_dir, "filter_rules"), output)
    blacklist_df = read_table(spark, data_dir, "sender_blacklist")
    model = get_or_create_registry(output, data_dir, model_path).load()
    log_df = _log_new_messages(
        output,
        data_dir,
        lambda df: screening.screen(
            model.score(df), valid_rules, blacklist_df, threshold, model_weight
        ),
    )
    return screening.with_contributions(log_df).select(
        "message_id",
        "keyword_score",
        "pattern_score",
        "blacklisted",
        "model_score",
        "spam_score",
        "is_spam",
        "action_taken",
        "detected_patterns",
    )


def try_message(
    spark: SparkSession,
    data_dir: str,
    message: str,
    sender: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Dry-run screening on a single message as if it were sent now, without logging the decision."""
    row = (0, datetime.now(UTC), None, sender, None, None, message)
    message_df = create_small_df(spark, [row], SCHEMAS["relay_messages"])
    if model_path:
        message_df = ModelRegistry(spark, model_path).load().score(message_df)
    valid_rules = rules.usable(read_table(spark, data_dir, "filter_rules"))
    blacklist_df = read_table(spark, data_dir, "sender_blacklist")
    decision_df = screening.screen(
        message_df, valid_rules, blacklist_df, model_weight=1.0 if model_path else None
    )
    return decision_df.select("is_spam", "spam_score", "details", "detected_patterns")


def route_by_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Mapping[str, str] = screening.DEFAULT_POLICY,
    tag: str = screening.SPAM_TAG,
    threshold: float = screening.SPAM_THRESHOLD,
) -> DataFrame:
    """Block, tag or log spam by message type, and write outgoing and blocked messages to separate partitions."""
    output = OutputFolder(spark, "route_by_policy", output_dir)
    valid_rules = validate_rules(read_table(spark, data_dir, "filter_rules"), output)
    messages_df = read_traffic(spark, data_dir, *screening.MESSAGE_COLUMNS)
    decisions_df = screening.screen(
        messages_df,
        valid_rules,
        read_table(spark, data_dir, "sender_blacklist"),
        threshold,
    )
    routed_df = screening.route(decisions_df, policy, tag).withColumns(
        {
            "route": when(col("delivered"), "outgoing").otherwise("blocked"),
            "blocked_message": when(~col("delivered"), col("message")),
        }
    )
    # Partition by route to write both outputs (route=outgoing and route=blocked) in a single pass.
    routed_df = output.table(
        "messages", routed_df.drop("message"), partition_by=["route"]
    )
    output.export(
        "spam_decisions.parquet",
        routed_df.filter("is_spam").drop(
            "outgoing_message", "blocked_message", "route"
        ),
    )
    routed_df = reviewed(routed_df, output)
    return routed_df.select(
        "message_id",
        "recipient",
        "is_spam",
        "action_taken",
        "delivered",
        "outgoing_message",
    )


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain keyword scores by listing each message's matching rules, with first position and occurrence count."""
    valid_rules = rules.usable(read_table(spark, data_dir, "filter_rules"))
    return matching.keyword_matches(
        read_traffic(spark, data_dir, "message"), valid_rules
    )


def pattern_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain pattern scores by listing each message's matching rules, with the matched text."""
    patterns_df = read_table(spark, data_dir, "filter_rules").filter(
        col("kind") == rules.PATTERN
    )
    output = OutputFolder(spark, "pattern_hits", output_dir)
    matches_df = materialize(
        matching.pattern_matches(
            read_traffic(spark, data_dir, "message"),
            validate_rules(patterns_df, output),
        )
    )
    report_unchecked(
        matches_df.filter(col("occurrences").isNull()).select("message_id", "rule_id"),
        output,
    )
    return matches_df.filter(col("occurrences").isNotNull())


def blacklist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's blacklist status when each message was sent: permanent, temporary, expired or unlisted."""
    messages_df = read_traffic(spark, data_dir, "sender", "sent_at")
    return blacklist.with_block_status(
        messages_df, read_table(spark, data_dir, "sender_blacklist")
    ).drop("sent_at")


def blacklist_prefilter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prefilter senders with an approximate blacklist membership test, so only candidates need an exact lookup."""
    blacklist_df = read_table(spark, data_dir, "sender_blacklist")
    prefilter = blacklist.SenderSummary.of(blacklist_df)
    senders_df = (
        read_traffic(spark, data_dir, "sender")
        .dropna()
        .groupBy("sender")
        .agg(count("*").alias("messages"))
    )
    checked_df = blacklist.confirm_blacklisted(
        materialize(prefilter.with_answer(senders_df)), blacklist_df
    )

    is_unlisted = ~col("listed")
    fp_rate = checked_df.agg(
        stats.ratio(count_if(is_unlisted & col("maybe_listed")), count_if(is_unlisted))
    ).first()[0]
    metrics = {"summary_bytes": prefilter.size_bytes, "false_positive_rate": fp_rate}
    OutputFolder(spark, "blacklist_prefilter", output_dir).figures(
        "prefilter_summary", metrics
    )
    return checked_df
