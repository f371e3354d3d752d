"""Profiling jobs for labelled messages and relay traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from msgscan import modes
from msgscan.functions import text
from msgscan.operators import profile
from msgscan.session import repartition_small_scan
from msgscan.sources.files import read_files
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import SCHEMAS, read_table, table_path


def dataset_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_column: str = "message",
    label_column: str = "is_spam",
) -> DataFrame:
    """Profile the labelled messages, overall and per label, and save the profile with its chart data."""
    output = OutputFolder(spark, "dataset_profile", output_dir)
    labelled_df = read_files(
        spark, table_path(data_dir, "labelled_messages"), SCHEMAS["labelled_messages"]
    )
    settings = modes.ModeSettings(
        output.folder, output.path("model"), text_column, label_column
    )
    return modes.analyze(repartition_small_scan(labelled_df), settings).table


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quantiles of relay message lengths. Null text counts as length 0."""
    deliveries_df = read_table(spark, data_dir, "relay_messages")
    # Compute lengths before deduplicating to avoid shuffling the message text.
    lengths_df = deliveries_df.select(
        "message_id", length(text.or_empty("message")).alias("length")
    ).distinct()
    return profile.length_summary(lengths_df)


def size_histograms(
    spark: SparkSession, data_dir: str, bins: int = profile.HISTOGRAM_BINS
) -> DataFrame:
    """Compute length and word count histograms for the labelled messages."""
    labelled_df = repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages")
    )
    return profile.histograms(profile.size_frequencies(labelled_df, "message"), bins)
