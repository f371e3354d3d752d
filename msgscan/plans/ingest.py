"""Jobs that ingest labelled messages and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_if,
    lit,
)

from msgscan.functions.text import parse_integer
from msgscan.operators import labelled
from msgscan.session import repartition_small_scan
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import read_table
from msgscan.sources.workbooks import WORKBOOK_PATTERN, Workbooks, cell


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = WORKBOOK_PATTERN,
    file_format: str = "csv",
    sheet: str | None = None,
) -> DataFrame:
    """Load the uploaded Excel workbooks into one message table, matching columns by name.

    Writes the combined table and the list of skipped files, and returns each row's timestamp, text and label.
    """
    output = OutputFolder(spark, "workbook_ingest", output_dir)
    workbooks = Workbooks.from_files(
        read_table(spark, data_dir, "upload_files"), pattern, sheet
    )
    output.export("skipped_files.csv", workbooks.skipped())
    output.export(f"messages.{file_format}", workbooks.united())
    return workbooks.rows().select(
        "file_name",
        "row_no",
        cell("timestamp").alias("sent_time"),
        cell("message").alias("message"),
        parse_integer(cell("is_spam")).alias("is_spam"),
        array_except("headers", lit(["timestamp", "message", "is_spam"])).alias(
            "other_headers"
        ),
    )


def validate_labelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate labelled rows before training and quarantine those with invalid text, labels or timestamps."""
    output = OutputFolder(spark, "validate_labelled", output_dir)
    messages = read_table(
        spark, data_dir, "labelled_messages", labelled.REQUIRED_COLUMNS
    )
    validated = labelled.with_validation_errors(messages)
    output.export(
        "valid_rows.parquet",
        validated.filter("is_valid").select(*messages.columns, "sent_at"),
    )
    quarantine = output.table(
        "quarantine",
        validated.filter(~col("is_valid")).select(*messages.columns, "problems"),
    )
    error_counts = (
        count_if(array_contains("problems", name)).alias(name)
        for name in labelled.PROBLEMS
    )
    output.figures(
        "problem_counts",
        quarantine.agg(count("*").alias("quarantined"), *error_counts).first().asDict(),
    )
    return validated.select("row_id", "sent_at", "problems", "is_valid")


def mask_personal_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table with URLs, email addresses and phone numbers masked, omitting the original text."""
    messages = repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages")
    ).select("row_id", "is_spam", "message")
    masked = labelled.without_personal_data(messages, "message")
    return OutputFolder(spark, "mask_personal_data", output_dir).table(
        "masked_messages", masked
    )
