"""Jobs that compute model features as standalone tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from msgscan.models.forest import ForestSettings
from msgscan.operators import features, language, tfidf, tokens
from msgscan.session import repartition_small_scan
from msgscan.sources.tables import read_table, read_traffic


def _read_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "labelled_messages").select("row_id", "message")
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, size: int = tfidf.VOCABULARY_SIZE
) -> DataFrame:
    """Build the classifier's unigram and bigram vocabulary with inverse document frequencies."""
    settings = ForestSettings(max_features=size)
    return settings.fit_vocabulary(
        settings.with_terms(_read_labelled_messages(spark, data_dir))
    ).as_table(spark)


def tfidf_sublinear(
    spark: SparkSession, data_dir: str, size: int = tfidf.VOCABULARY_SIZE
) -> DataFrame:
    """Compute the classifier's L2-normalised sublinear TF-IDF weights per labelled message and term."""
    settings = ForestSettings(max_features=size)
    documents = settings.with_terms(_read_labelled_messages(spark, data_dir))
    return settings.fit_vocabulary(documents).term_weights(
        documents, "row_id", sublinear=True
    )


def tfidf_fit_transform(
    spark: SparkSession, data_dir: str, size: int = tfidf.VOCABULARY_SIZE
) -> DataFrame:
    """Fit standard unigram TF-IDF on the spam reports and transform the messages that have user feedback."""
    vocabulary = tfidf.Vocabulary.fit(
        tfidf.with_plain_words(
            repartition_small_scan(read_table(spark, data_dir, "spam_reports")),
            "content",
        ),
        size,
    )
    feedback = (
        read_table(spark, data_dir, "user_feedback")
        .select("feedback_id", "message")
        .distinct()
    )
    return vocabulary.term_weights(
        tfidf.with_plain_words(feedback, "message"), "feedback_id"
    )


def ngram_vocabulary(
    spark: SparkSession, data_dir: str, size: int = 3_000, longest_run: int = 3
) -> DataFrame:
    """Build the boosted model's vocabulary of the most frequent n-grams, up to `longest_run` tokens long."""
    terms = tokens.top_terms(
        tfidf.with_number_tokens(
            _read_labelled_messages(spark, data_dir), "message", longest_run
        ),
        size,
    )
    return terms.select(
        "term",
        "term_rank",
        F.size(split("term", " ")).alias("gram_size"),
        "term_count",
        "doc_freq",
    )


def text_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's length, uppercase and special character ratios, and URL and emoji counts."""
    deliveries = repartition_small_scan(
        read_table(spark, data_dir, "relay_messages").select("message_id", "message")
    )
    # Compute the features before deduplicating to avoid shuffling the message text.
    return (
        deliveries.withColumns(features.text_statistics("message"))
        .drop("message")
        .distinct()
    )


def time_features(
    spark: SparkSession, data_dir: str, holidays: Sequence[date] = features.HOLIDAYS
) -> DataFrame:
    """Derive each message's date, hour, weekday and holiday flag in Korea Standard Time."""
    messages = read_traffic(spark, data_dir, "sent_at")
    return messages.withColumns(features.local_time("sent_at", holidays)).drop(
        "sent_at"
    )


def sender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time sender features as of each message's send time: spam history, registration and trust."""
    messages = read_traffic(spark, data_dir, "sender", "sent_at")
    log = read_table(spark, data_dir, "detection_log")
    registry = read_table(spark, data_dir, "sender_registry")
    return features.sender_history(messages, log, registry, "message_id", "sent_at")


def linguistic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled message's part-of-speech ratios, sentence complexity and likely spelling errors."""
    return language.linguistic_profile(
        _read_labelled_messages(spark, data_dir), "row_id", "message"
    )
