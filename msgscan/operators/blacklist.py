"""Sender blacklist lookups, Bloom filtering, and ingestion of external feeds."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    translate,
    when,
    xxhash64,
)

from msgscan.functions import stats, text, times
from msgscan.operators.grouping import with_row_numbers
from msgscan.operators.joins import lookup_join
from msgscan.session import materialize

STORED_SCHEMA = "entry_id bigint, sender string, expires_at timestamp, description string, origin string"


def _latest_expiry() -> Column:
    """Aggregate entries to their latest expiry, or null (never expires) if any entry is permanent."""
    return when(count("expires_at") == count("*"), F.max("expires_at")).alias(
        "expires_at"
    )


def with_block_status(
    messages: DataFrame,
    blacklist: DataFrame,
    instant: str = "sent_at",
    row_id: str = "message_id",
) -> DataFrame:
    """Add the sender's `status` as of the `instant` timestamp column, a `blocked` flag, and the block's `expires_at`."""
    listed_senders = blacklist.groupBy("sender").agg(
        lit(True).alias("listed"), _latest_expiry()
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("expires_at").isNull(), "permanent")
        .when(col("expires_at") > col(instant), "temporary")
        .otherwise("expired")
    )
    return lookup_join(messages, listed_senders, "sender", row_id).select(
        *messages.columns,
        status.alias("status"),
        status.isin("permanent", "temporary").alias("blocked"),
        "expires_at"
    )


def aggregate_by_sender(entries: DataFrame) -> DataFrame:
    """Aggregate a stored blacklist to one row per sender. The origin is "local" if any of its entries is local."""
    origin = when(bool_or(col("origin") == "local"), "local").otherwise("feed")
    return entries.groupBy("sender").agg(
        origin.alias("origin"), count("*").alias("entries"), _latest_expiry()
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Add the normalized `sender`, the parsed `expires_at`, and any validation error as `problem`."""
    validation_error = when(
        ~stats.is_true(col("sender").rlike(r"\A[0-9]+\z")), "bad_sender"
    ).when(
        (text.or_empty("expires_text") != "") & col("expires_at").isNull(), "bad_expiry"
    )
    parsed_columns = {
        "sender": translate("sender_text", "- ", ""),
        "expires_at": times.parse_instant("expires_text", "T", "Z"),
    }
    return feed.withColumns(parsed_columns).withColumn("problem", validation_error)


def build_new_entries(valid_feed: DataFrame, entries: DataFrame) -> DataFrame:
    """Build one entry per feed sender that is not yet on the blacklist, with ids above the current maximum."""
    description = F.min(concat_ws(": ", "feed_name", "description")).alias(
        "description"
    )
    feed_senders = valid_feed.groupBy("sender").agg(_latest_expiry(), description)
    new_senders = feed_senders.join(
        entries.select("sender").distinct(), "sender", "left_anti"
    )
    max_id = stats.or_zero(entries.agg(F.max("entry_id")).scalar())
    return with_row_numbers(new_senders, ["sender"], "entry_id").withColumns(
        {"entry_id": col("entry_id") + max_id, "origin": lit("feed")}
    )


@dataclass(frozen=True)
class SenderSummary:
    """A blocked Bloom filter of the blacklisted senders, stored as a DataFrame of 64-bit words.

    Each sender sets a few bits in a single word, so a filter of any size can be built with an aggregation and
    probed with a join. It uses three bytes per entry and has a false positive rate of about 1 in 250.
    """

    words: DataFrame
    word_count: int

    ENTRIES_PER_WORD = 4
    BITS_PER_SENDER = 6
    BYTES_PER_WORD = 12

    @classmethod
    def of(cls, blacklist: DataFrame) -> "SenderSummary":
        word_count = min(
            max(math.ceil(blacklist.count() / cls.ENTRIES_PER_WORD), 64), 2**31 - 1
        )
        words = blacklist.groupBy(cls._word_no(word_count).alias("word_no")).agg(
            bit_or(cls._bits()).alias("word")
        )
        return cls(materialize(words), word_count)

    @property
    def size_bytes(self) -> int:
        return self.word_count * self.BYTES_PER_WORD

    def with_answer(self, senders: DataFrame) -> DataFrame:
        """Probe the filter for distinct senders and add `maybe_listed`. There are no false negatives."""
        joined = lookup_join(
            senders.withColumn("word_no", self._word_no(self.word_count)),
            self.words,
            "word_no",
            "sender",
        )
        all_bits_set = col("word").bitwiseAND(self._bits()) == self._bits()
        return joined.select(
            *senders.columns, stats.is_true(all_bits_set).alias("maybe_listed")
        )

    @staticmethod
    def _word_no(word_count: int) -> Column:
        return pmod(xxhash64("sender"), lit(word_count)).cast("int")

    @classmethod
    def _bits(cls) -> Column:
        positions = (
            pmod(xxhash64("sender", lit(i)), lit(64)).cast("int")
            for i in range(cls.BITS_PER_SENDER)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), masks)


def confirm_blacklisted(probed_senders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add an exact `listed` flag, looking up only the senders that matched the Bloom filter."""
    listed_senders = blacklist.select("sender", lit(True).alias("listed")).distinct()
    candidates = (
        probed_senders.filter("maybe_listed")
        .join(listed_senders, "sender", "left")
        .fillna(False, ["listed"])
    )
    return candidates.unionByName(
        probed_senders.filter(~col("maybe_listed")).withColumn("listed", lit(False))
    )
