"""Filtering and deduplication of large text tables using keys computed on a narrow table."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    equal_null,
    length,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from msgscan.functions.stats import is_true
from msgscan.session import materialize

# Sizing of the broadcast Bloom filter: keys per 64-bit word, and the maximum number of words.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 22
_SATURATION_KEYS_PER_WORD = 32
_BITS_PER_KEY = 4


def bloom_anti_join(
    df: DataFrame, keys: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Left anti join `df` with the materialized table `keys`, using all of its columns as the join key.

    A Bloom filter lets nearly all unmatched rows skip the shuffle, so only possible matches go through the exact
    join. Falls back to a plain anti join if the keys would saturate even the largest filter.
    """

    def exact_anti_join(candidates: DataFrame) -> DataFrame:
        return candidates.join(
            keys.hint("shuffle_hash"), keys.columns, "left_anti"
        ).select(*df.columns)

    num_keys = keys.count()
    if not num_keys:
        return df
    if num_keys > max_filter_words * _SATURATION_KEYS_PER_WORD:
        return exact_anti_join(df)

    word_index, mask = _bloom_word_and_mask(
        xxhash64(*keys.columns),
        min(math.ceil(num_keys / KEYS_PER_WORD), max_filter_words),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = is_true(col("_bits").bitwiseAND(mask) == mask)
    return (
        probed.filter(~might_match)
        .select(*df.columns)
        .union(exact_anti_join(probed.filter(might_match)))
    )


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hash. Each bit position uses six bits of the hash."""
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def deduplicate_by_group(
    documents: DataFrame,
    members: DataFrame,
    id_column: str,
    text_column: str,
    signature_fn: Callable[[Column], Column],
) -> DataFrame:
    """Keep exactly one row per group of documents, preserving all columns.

    `members` has one row per document: `doc_id`, the `signature` of its text, its `group`, and `leads`, which flags
    the group's canonical id. Rows are selected by id. The signature is recomputed only when a canonical id is null or
    duplicated, in which case the longest text among that id's rows in the group is kept.
    """
    members = materialize(members)
    id_stats = members.groupBy("doc_id").agg(
        count("doc_id").alias("rows"), F.max("leads").alias("leads")
    )
    excluded_ids = materialize(id_stats.filter((col("rows") != 1) | ~col("leads")))
    rows = documents.select(col(id_column).alias("doc_id"), struct("*").alias("row"))
    deduplicated = bloom_anti_join(
        rows.filter(col("doc_id").isNotNull()), excluded_ids.select("doc_id")
    ).select("row")

    ambiguous_ids = excluded_ids.filter("leads").select(
        col("doc_id").alias("ambiguous_id")
    )
    if not ambiguous_ids.isEmpty():
        text = col("row")[text_column]
        join_key = struct("doc_id", "signature").alias("key")
        resolved = (
            rows.join(ambiguous_ids, equal_null("doc_id", "ambiguous_id"), "left_semi")
            .withColumn("signature", signature_fn(text))
            .select(join_key, "row")
            .join(members.filter("leads").select(join_key, "group").distinct(), "key")
            .groupBy("group")
            .agg(max_by("row", struct(length(text), xxhash64(text))).alias("row"))
        )
        deduplicated = deduplicated.union(resolved.select("row"))
    return deduplicated.select("row.*")
