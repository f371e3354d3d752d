"""Jobs for message normalisation, tokenisation and token frequency counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from msgscan.functions import korean, text
from msgscan.operators import language, tokens
from msgscan.session import repartition_small_scan
from msgscan.sources.tables import read_table, read_traffic


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each relayed message, mask URLs, addresses and phone numbers, and remove symbols."""
    return read_traffic(spark, data_dir, "message").select(
        "message_id", text.normalize("message").alias("processed")
    )


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each labelled message into normalised words longer than one character."""
    messages_df = repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages")
    )
    return messages_df.select(
        "row_id", text.tokens("message").alias("tokens")
    ).withColumn("token_count", size("tokens"))


def morpheme_tokens(
    spark: SparkSession,
    data_dir: str,
    make_analyzer: Callable[[], language.Analyzer] | None = None,
) -> DataFrame:
    """Extract stemmed Korean morphemes from each labelled message with the built-in stemmer or a custom analyser."""
    messages_df = repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages").select("row_id", "message")
    )
    if make_analyzer:
        morphemes = language.analyzed_morphemes("message", make_analyzer)
    else:
        messages_df = language.with_morphemes(messages_df, "row_id", "message")
        morphemes = korean.morphemes("tagged")
    return messages_df.select("row_id", morphemes.alias("tokens")).withColumn(
        "token_count", size("tokens")
    )


def number_tokens(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = text.STOP_WORDS
) -> DataFrame:
    """Tokenise labelled messages for the boosted model: mask digits as NUM and remove punctuation and stop words."""
    messages_df = repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages")
    )
    masked_df = messages_df.select(
        "row_id", text.mask_numbers("message").alias("normalized")
    )
    return masked_df.withColumn("tokens", text.content_words("normalized", stop_words))


def top_tokens(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent tokens in relayed messages."""
    return tokens.most_frequent(read_traffic(spark, data_dir, "message"), count)


def frequent_tokens_approx(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each week's most frequent tokens to monitor vocabulary drift in relayed messages."""
    return tokens.weekly_frequent_tokens(
        read_traffic(spark, data_dir, "sent_at", "message"), share, tolerance
    )
