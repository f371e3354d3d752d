"""Token and term frequency aggregations over messages."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from msgscan.functions import text, times
from msgscan.operators.grouping import top_n

_MAX_TOKENS_PER_MESSAGE = 2**31
_TRACKED_PER_UNIT_ERROR = 10


def most_frequent(messages: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent tokens, breaking ties by first occurrence."""
    # Encode message ID and token position as one number so Spark can compute the minimum in a hash aggregate.
    message_offset = col("message_id").cast("decimal(19,0)") * _MAX_TOKENS_PER_MESSAGE
    counts = (
        messages.select(message_offset.alias("start"), "message")
        .select("start", posexplode(text.tokens("message")).alias("place", "token"))
        .groupBy("token")
        .agg(
            count("*").alias("occurrences"),
            F.min(col("start") + col("place")).alias("first_seen"),
        )
    )
    return top_n(counts, [desc("occurrences"), "first_seen"], limit, "token_rank").drop(
        "first_seen"
    )


def weekly_frequent_tokens(
    messages: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Find tokens that account for at least `share` of each week's tokens, using a fixed-size sketch.

    Only one sketch per task and week is shuffled. Its error is below `tolerance / 2` times the week's token count,
    so a threshold of `share - tolerance / 2` returns every token at or above `share` and none below
    `share - tolerance`.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must be positive and below the share")
    k = math.ceil(1 / (share - tolerance))
    max_tracked = math.ceil(_TRACKED_PER_UNIT_ERROR / tolerance)
    top_k = call_function(
        "approx_top_k", col("token"), lit(k), lit(max(max_tracked, k))
    )
    return (
        messages.select(times.week_of("sent_at").alias("week_start"), "message")
        .select("week_start", explode(text.tokens("message")).alias("token"))
        .groupBy("week_start")
        .agg(top_k.alias("frequent"), count("*").alias("total_tokens"))
        .select(
            "week_start", inline("frequent").alias("token", "estimate"), "total_tokens"
        )
        .filter(col("estimate") >= (share - tolerance / 2) * col("total_tokens"))
    )


def term_counts(documents: DataFrame, terms_col: str = "terms") -> DataFrame:
    """Compute the total count and document frequency of each term.

    Each document emits its distinct terms, followed by its full term list only if it contains duplicates. This
    yields both counts in a single aggregation without shuffling (document, term) pairs.
    """
    in_distinct_prefix = col("place") < col("distinct_count")
    has_duplicates = size("distinct_terms") < size(terms_col)
    emitted_terms = when(has_duplicates, concat("distinct_terms", terms_col)).otherwise(
        col(terms_col)
    )
    # A non-outer explode would make Spark evaluate the arrays a second time to filter out the empty ones.
    return (
        documents.select(terms_col, array_distinct(terms_col).alias("distinct_terms"))
        .select(
            size("distinct_terms").alias("distinct_count"),
            has_duplicates.alias("repeats"),
            emitted_terms.alias("listed"),
        )
        .select(
            "distinct_count",
            "repeats",
            posexplode_outer("listed").alias("place", "term"),
        )
        .filter(col("place").isNotNull())
        .groupBy("term")
        .agg(
            count_if(~(in_distinct_prefix & col("repeats"))).alias("term_count"),
            count_if(in_distinct_prefix).alias("doc_freq"),
        )
    )


def top_terms(
    documents: DataFrame, limit: int, min_doc_freq: int = 1, terms_col: str = "terms"
) -> DataFrame:
    """Return the top `limit` terms ranked by total count, breaking ties by code point order."""
    candidates = term_counts(documents, terms_col).filter(
        col("doc_freq") >= min_doc_freq
    )
    return top_n(candidates, [desc("term_count"), "term"], limit, "term_rank")
