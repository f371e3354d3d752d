"""Maintenance jobs for the filter rules and the sender blacklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from msgscan.operators import blacklist, rule_analysis, rules
from msgscan.operators.screening import SPAM_THRESHOLD
from msgscan.plans.common import reviewed, validate_rules
from msgscan.session import repartition_small_scan
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.stored import StoredTable
from msgscan.sources.tables import read_examples, read_table, read_traffic


def rule_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge administrators' inserts, updates and deletes into the stored rules, and validate the result."""
    output = OutputFolder(spark, "rule_upsert", output_dir)
    store = rules.RuleStore(spark, output.path("rules"))
    store.start_with(read_table(spark, data_dir, "filter_rules"))
    store.merge(read_table(spark, data_dir, "rule_edits"))
    merged_df = store.read()
    validate_rules(merged_df, output)
    return merged_df


def blacklist_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new senders from external spam feeds to the stored blacklist, and quarantine invalid rows."""
    output = OutputFolder(spark, "blacklist_feed_merge", output_dir)
    table = StoredTable(spark, output.path("blacklist"), blacklist.STORED_SCHEMA)
    table.append(
        read_table(spark, data_dir, "sender_blacklist").withColumn(
            "origin", lit("local")
        ),
        load="local",
    )

    feed_df = read_table(spark, data_dir, "blacklist_feed")
    cleaned_df = blacklist.clean_feed(feed_df)
    is_valid = col("problem").isNull()
    output.export(
        "invalid_feed_rows.parquet",
        cleaned_df.filter(~is_valid).select(*feed_df.columns, "problem"),
    )
    table.append(blacklist.build_new_entries(cleaned_df.filter(is_valid), table.read()))
    return blacklist.aggregate_by_sender(table.read())


def rule_effectiveness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each valid rule on the labelled messages: match counts, precision, recall and false positive rate."""
    valid_rules = rules.usable(read_table(spark, data_dir, "filter_rules"))
    matched_df = rule_analysis.match_examples(
        repartition_small_scan(read_examples(spark, data_dir)), valid_rules
    )
    output = OutputFolder(spark, "rule_effectiveness", output_dir)
    return rule_analysis.effectiveness(
        reviewed(matched_df, output, "row_id"), valid_rules
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = SPAM_THRESHOLD,
) -> DataFrame:
    """Score the traffic with the original and edited rules, and return the messages whose decision changes."""
    old_rules_df = read_table(spark, data_dir, "filter_rules")
    new_rules_df = rules.apply_edits(
        old_rules_df, read_table(spark, data_dir, "rule_edits")
    )
    messages_df = read_traffic(spark, data_dir, "sender", "sent_at", "message")
    rescored_df = rule_analysis.find_reclassified_messages(
        messages_df, rules.usable(old_rules_df), rules.usable(new_rules_df), threshold
    )
    output = OutputFolder(spark, "rule_change_impact", output_dir)
    return rule_analysis.find_changed_decisions(
        reviewed(rescored_df, output), read_table(spark, data_dir, "sender_blacklist")
    )


def keyword_candidates(
    spark: SparkSession, data_dir: str, min_spam_rows: int = 5, spam_per_ham: int = 9
) -> DataFrame:
    """Suggest new keywords: tokens that indicate spam in the labelled messages and match no existing keyword rule."""
    valid_rules = rules.usable(read_table(spark, data_dir, "filter_rules"))
    return rule_analysis.suggest_keywords(
        repartition_small_scan(read_examples(spark, data_dir)),
        valid_rules,
        min_spam_rows,
        spam_per_ham,
    )


def blacklist_candidates(
    spark: SparkSession, data_dir: str, min_spam: int = 5, min_spam_share: float = 0.5
) -> DataFrame:
    """Suggest senders to block: those with a high spam rate whose blacklist entry is missing or expired."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("detection_log", "user_feedback", "sender_blacklist")
    )
    return rule_analysis.suggest_blacklist_senders(*input_dfs, min_spam, min_spam_share)
