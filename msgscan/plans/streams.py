"""Backfills for the streaming jobs: each replays a stored table as a stream and returns the persisted output.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes the newly added rows.
For live input, start the same jobs from `msgscan.streaming` with `read_parquet_stream` as the source.
"""

from pyspark.sql import DataFrame, SparkSession

from msgscan.operators import screening
from msgscan.plans.common import reviewed, get_or_create_registry, validate_rules
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.stored import StoredTable
from msgscan.sources.tables import read_table
from msgscan.streaming import feedback, messages
from msgscan.streaming.bursts import BurstMonitor, BurstSettings
from msgscan.streaming.dashboard import Dashboard
from msgscan.streaming.runner import StreamRun, await_queries
from msgscan.streaming.sources import replay


def _replay_table(output: OutputFolder, data_dir: str, table_name: str) -> DataFrame:
    return replay(output.spark, data_dir, table_name, output.path("replay"))


def _make_drain_run(output: OutputFolder) -> StreamRun:
    return StreamRun(output.path("checkpoint"), drain=True)


def stream_screen_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = screening.SPAM_THRESHOLD,
) -> DataFrame:
    """Screen a message stream against the rules and unexpired blacklist entries, logging each decision once."""
    output = OutputFolder(spark, "stream_screen_messages", output_dir)
    valid_rules = validate_rules(read_table(spark, data_dir, "filter_rules"), output)
    blacklist_df = read_table(spark, data_dir, "sender_blacklist")
    log_table = StoredTable(spark, output.path("detection_log"), screening.LOG_SCHEMA)
    stream = _replay_table(output, data_dir, "relay_messages")
    await_queries(
        messages.start_screening(
            stream,
            valid_rules,
            blacklist_df,
            log_table,
            _make_drain_run(output),
            threshold,
        )
    )
    return screening.rule_decisions(reviewed(log_table.read(), output))


def stream_rule_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = screening.SPAM_THRESHOLD,
) -> DataFrame:
    """Hot-reload rule edits in a running stream, scoring each message with the rules in effect when it was queued."""
    output = OutputFolder(spark, "stream_rule_reload", output_dir)
    scores_table = StoredTable(spark, output.path("scores"), messages.SCORES_SCHEMA)
    query = messages.start_screening_with_edits(
        _replay_table(output, data_dir, "relay_messages"),
        read_table(spark, data_dir, "filter_rules"),
        lambda: read_table(spark, data_dir, "rule_edits"),
        scores_table,
        _make_drain_run(output),
        threshold,
    )
    await_queries(query)
    return reviewed(scores_table.read(), output)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score a message stream with the saved model, recording the model version for each prediction."""
    output = OutputFolder(spark, "stream_model_scoring", output_dir)
    registry = get_or_create_registry(output, data_dir, model_path)
    sink_path = output.path("predictions")
    run = _make_drain_run(output)
    await_queries(
        messages.start_scoring(
            _replay_table(output, data_dir, "relay_messages"), registry, sink_path, run
        )
    )
    output.figures(
        "throughput",
        {
            "batches": output.embed(
                "throughput", run.batch_figures(spark).orderBy("batch")
            )
        },
    )
    return messages.get_prediction_table(spark, sink_path).read()


def stream_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate per-minute throughput and detections for the live dashboard, excluding late-arriving rows."""
    output = OutputFolder(spark, "stream_dashboard", output_dir)
    dashboard = Dashboard(spark, output.path("dashboard"))
    await_queries(
        dashboard.start(
            _replay_table(output, data_dir, "detection_log"), _make_drain_run(output)
        )
    )
    output.figures("late_rows", {"late_rows": dashboard.late_rows()})
    return dashboard.read()


def stream_sender_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BurstSettings = BurstSettings(),
) -> DataFrame:
    """Raise alerts for senders whose message count reaches the burst threshold in a ten-minute sliding window."""
    output = OutputFolder(spark, "stream_sender_bursts", output_dir)
    monitor = BurstMonitor(spark, output.path("bursts"), settings)
    await_queries(
        monitor.start(
            _replay_table(output, data_dir, "relay_messages"), _make_drain_run(output)
        )
    )
    return monitor.alerts()


def stream_feedback_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a feedback stream, keeping the latest training label for each logged decision."""
    output = OutputFolder(spark, "stream_feedback_labels", output_dir)
    labels_table = feedback.get_label_table(spark, output.path("labels"))
    stream = _replay_table(output, data_dir, "user_feedback")
    await_queries(
        *feedback.start_labelling(
            stream,
            labels_table,
            output.path("unusable_feedback"),
            _make_drain_run(output),
        )
    )
    return labels_table.read()


def stream_feedback_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the feedback and detection log streams, and alert on each misclassification reported within 24 hours."""
    output = OutputFolder(spark, "stream_feedback_errors", output_dir)
    log_stream, feedback_stream = (
        _replay_table(output, data_dir, name)
        for name in ("detection_log", "user_feedback")
    )
    alerts_table = StoredTable(spark, output.path("alerts"), feedback.ALERT_SCHEMA)
    await_queries(
        feedback.start_error_alerts(
            log_stream, feedback_stream, alerts_table, _make_drain_run(output)
        )
    )
    return alerts_table.read()
