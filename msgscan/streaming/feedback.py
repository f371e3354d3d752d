"""Streaming jobs that derive training labels and misclassification alerts from user feedback."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from msgscan.functions import times
from msgscan.operators.feedback import FEEDBACK_ORDER, is_valid_feedback
from msgscan.operators.joins import lookup_join
from msgscan.operators.metrics import error_type
from msgscan.sources.stored import (
    KeyedTable,
    PeriodTable,
    StoredTable,
    collect_distinct_periods,
)
from msgscan.streaming.runner import StreamRun

FEEDBACK_WINDOW_HOURS = 24
ALERT_SCHEMA = """
    feedback_id bigint, log_id bigint, error_type string, sender string, spam_score double, delay_seconds bigint"""
LABEL_SCHEMA = """
    log_id bigint, feedback_id bigint, submitted_at timestamp, user_label int, message string, votes bigint,
    disputed boolean"""
# Shared schema for the decisions and labels that the alert join buffers until the other side arrives.
_EVENT_SCHEMA = """
    is_label boolean, event_id bigint, log_id bigint, happened_at timestamp, hour bigint, says_spam int, sender string,
    spam_score double, load string"""


def get_label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the label table. It includes the feedback columns, so retraining can read it in place of raw feedback."""
    latest_cols = ("feedback_id", "submitted_at", "user_label", "message")
    latest = max_by(struct(*latest_cols), struct(*FEEDBACK_ORDER))
    is_disputed = F.max("disputed") | (F.min("user_label") < F.max("user_label"))
    aggs = [
        *(latest[name].alias(name) for name in latest_cols),
        F.sum("votes").alias("votes"),
    ]
    return KeyedTable(
        spark, path, LABEL_SCHEMA, ["log_id"], [*aggs, is_disputed.alias("disputed")]
    )


def start_labelling(
    feedback_df: DataFrame,
    label_table: KeyedTable,
    quarantine_path: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Upsert the latest label for each logged decision and quarantine invalid feedback."""
    votes_df = feedback_df.filter(is_valid_feedback()).withColumns(
        {"votes": lit(1), "disputed": lit(False)}
    )
    return [
        run.branch("labels").for_first_deliveries(
            votes_df, ["feedback_id"], "submitted_at", label_table.upsert
        ),
        run.branch("set_aside").append_to(
            feedback_df.filter(~is_valid_feedback()), quarantine_path
        ),
    ]


def start_error_alerts(
    log_df: DataFrame, feedback_df: DataFrame, alert_table: StoredTable, run: StreamRun
) -> StreamingQuery:
    """Join the two streams and append an alert for each label that contradicts a decision from the preceding 24 hours.

    Either side may arrive arbitrarily late. Both are buffered in a table by hour, and each micro-batch is joined only
    with the hours that can contain a match. A pair is emitted by the micro-batch in which its second side arrives.
    """
    decisions_df = log_df.dropna(subset=["is_spam"]).selectExpr(
        "false AS is_label",
        "log_id AS event_id",
        "log_id",
        "detected_at AS happened_at",
        "int(is_spam) AS says_spam",
        "sender",
        "spam_score",
    )
    labels_df = feedback_df.filter(is_valid_feedback()).selectExpr(
        "true AS is_label",
        "feedback_id AS event_id",
        "log_id",
        "submitted_at AS happened_at",
        "user_label AS says_spam",
    )
    event_table = PeriodTable(
        log_df.sparkSession, run.path("events"), _EVENT_SCHEMA, "hour"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        event_table.append(batch_df.withColumn("load", lit(load_id)), load_id)
        offsets = range(-FEEDBACK_WINDOW_HOURS, FEEDBACK_WINDOW_HOURS + 1)
        events_df = event_table.read(
            hour + offset
            for hour in collect_distinct_periods(batch_df, "hour")
            for offset in offsets
        )
        alert_table.append(_build_misclassification_alerts(events_df, load_id), load_id)

    combined_df = decisions_df.unionByName(labels_df, allowMissingColumns=True)
    return run.for_first_deliveries(
        combined_df, ["is_label", "event_id"], "happened_at", write_batch
    )


def _build_misclassification_alerts(events_df: DataFrame, load_id: str) -> DataFrame:
    """Return alerts for conflicting label-decision pairs where at least one side arrived in `load_id`."""
    decisions_df = events_df.filter(~col("is_label")).selectExpr(
        "log_id",
        "happened_at AS detected_at",
        "says_spam AS decided",
        "sender",
        "spam_score",
        "load AS decided_in",
    )
    joined_df = lookup_join(
        events_df.filter("is_label").drop("sender", "spam_score"),
        decisions_df,
        "log_id",
        "event_id",
    )
    delay_micros = times.micros_between("detected_at", "happened_at")
    in_window = (delay_micros >= 0) & times.is_within_delay(
        "detected_at", "happened_at", timedelta(hours=FEEDBACK_WINDOW_HOURS)
    )
    is_new = (col("load") == load_id) | (col("decided_in") == load_id)
    return joined_df.filter(
        is_new & in_window & (col("says_spam") != col("decided"))
    ).select(
        col("event_id").alias("feedback_id"),
        "log_id",
        error_type("says_spam").alias("error_type"),
        "sender",
        "spam_score",
        floor(delay_micros / times.MICROS_PER_SECOND).alias("delay_seconds"),
    )
