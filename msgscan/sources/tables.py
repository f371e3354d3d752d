"""Schemas and Parquet readers for the message relay's tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from msgscan.functions.stats import is_label
from msgscan.sources import filesystem

SCHEMAS = {
    "relay_messages": """
        message_id bigint, sent_at timestamp, queued_at timestamp, sender string, recipient string,
        message_type string, message string""",
    "detection_log": """
        log_id bigint, detected_at timestamp, stored_at timestamp, sender string, recipient string,
        message_type string, is_spam boolean, spam_score double, spam_type string, action_taken string,
        details struct<keyword_filter: double, pattern_filter: double, blacklist: double, ml_model: double>,
        detected_patterns array<string>, processing_time double, model_version string""",
    "user_feedback": """
        feedback_id bigint, log_id bigint, submitted_at timestamp, channel string, user_label int,
        message string""",
    "labelled_messages": "row_id bigint, sent_time string, message string, is_spam int",
    "upload_files": "file_name string, modified_at timestamp, file_bytes binary",
    "spam_reports": """
        seq_no bigint, received_at timestamp, delivered_at timestamp, service_id string, company string,
        service string, message_type string, content string, agency_class string, ai_class string,
        ai_error string, human_class string, ai_model string, uploaded_at_note string""",
    "judge_replies": """
        call_id bigint, seq_no bigint, judge string, prompt_style string, called_at timestamp,
        elapsed_seconds double, http_status int, body string""",
    "judge_exchanges": "exchange_id bigint, model_id string, request_body string, http_status int, body string",
    "sender_registry": "sender string, company string, registered_at timestamp",
    "sender_blacklist": "entry_id bigint, sender string, expires_at timestamp, description string",
    "blacklist_feed": """
        feed_name string, fetched_at timestamp, sender_text string, expires_text string, description string""",
    "filter_rules": "rule_id bigint, kind string, rule_text string, weight double, description string",
    "rule_edits": """
        edit_id bigint, rule_id bigint, edited_at timestamp, edit_type string, kind string, rule_text string,
        weight double, description string""",
}
REQUIRED_REPORT_COLUMNS = ("content", "human_class", "ai_class")


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail fast with a `ValueError` listing any missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"Missing columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema. Missing `required_columns` raise; other missing columns are null."""
    path = table_path(data_dir, name)
    if required_columns:
        require_columns(spark.read.parquet(path), *required_columns)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_traffic(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `message_id` and the given columns of relayed messages, deduplicating queue redeliveries."""
    return (
        read_table(spark, data_dir, "relay_messages")
        .select("message_id", *columns)
        .distinct()
    )


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training examples: messages labelled 0 or 1."""
    labelled_df = read_table(spark, data_dir, "labelled_messages")
    return labelled_df.where(is_label("is_spam")).select("row_id", "message", "is_spam")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results, using Arrow to avoid running a Python job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
