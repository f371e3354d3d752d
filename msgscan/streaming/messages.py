"""Streaming message classification. Each message is processed exactly once, even with late or duplicate delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from msgscan.models.registry import ModelRegistry
from msgscan.operators import rules as rule_ops
from msgscan.operators import screening
from msgscan.session import materialize
from msgscan.sources.stored import StoredTable
from msgscan.streaming.runner import Store, StreamRun

SCORES_SCHEMA = """
    message_id bigint, keyword_score double, pattern_score double, spam_score double, is_spam boolean,
    rule_ids array<bigint>, unchecked_rule_ids array<bigint>"""
PREDICTIONS_SCHEMA = (
    "message_id bigint, spam_probability double, prediction int, model_version int"
)


def _start_deduplicated_stream(
    messages_df: DataFrame, columns: tuple[str, ...], run: StreamRun, write_batch: Store
) -> StreamingQuery:
    projected_df = messages_df.select("message_id", "queued_at", *columns)
    return run.for_first_deliveries(
        projected_df, ["message_id"], "queued_at", write_batch
    )


def start_screening(
    messages_df: DataFrame,
    rules_df: DataFrame,
    blacklist_df: DataFrame,
    log_table: StoredTable,
    run: StreamRun,
    threshold: float = screening.SPAM_THRESHOLD,
) -> StreamingQuery:
    """Screen each message against static, pre-validated rules and the blacklist, and append the decision to the log."""
    screener = screening.make_screener(materialize(rules_df), blacklist_df, threshold)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        log_table.append(screener(batch_df), load_id)

    return _start_deduplicated_stream(
        messages_df, screening.MESSAGE_COLUMNS, run, write_batch
    )


def start_screening_with_edits(
    messages_df: DataFrame,
    rules_df: DataFrame,
    read_edits: Callable[[], DataFrame],
    score_table: StoredTable,
    run: StreamRun,
    threshold: float = screening.SPAM_THRESHOLD,
) -> StreamingQuery:
    """Screen each message against the rules as of its `queued_at`. Edits are reloaded and validated per micro-batch."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        time_range = batch_df.agg(
            unix_micros(F.min("queued_at")), unix_micros(F.max("queued_at"))
        ).first()
        start_time, end_time = (timestamp_micros(lit(micros)) for micros in time_range)
        versions_df = materialize(
            rule_ops.usable(
                rule_ops.versions(rules_df, read_edits(), start_time, end_time)
            )
        )
        score_table.append(
            screening.screen_as_of(batch_df, versions_df, "queued_at", threshold),
            load_id,
        )

    return _start_deduplicated_stream(messages_df, ("message",), run, write_batch)


def get_prediction_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, PREDICTIONS_SCHEMA)


def start_scoring(
    messages_df: DataFrame,
    registry: ModelRegistry,
    predictions_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Score each message with the model version active at startup, and record that version with the prediction."""
    version = registry.active_version()
    model = registry.load(version)
    prediction_table = get_prediction_table(messages_df.sparkSession, predictions_path)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        prediction_table.append(
            model.score(batch_df).withColumn("model_version", lit(version)), load_id
        )

    return _start_deduplicated_stream(messages_df, ("message",), run, write_batch)
