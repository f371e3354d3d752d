"""Broadcast and salted lookup joins for large fact tables with skewed join keys."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from msgscan.functions.stats import or_zero, total

SALT = "_salt"
_SALT_BUCKETS_PER_TASK = 4
_BYTES_PER_FIELD = 16
_MOST_ROWS_PER_TASK = 1_000_000


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of a flat-schema DataFrame is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(rows.sparkSession)
    byte_lengths = [
        or_zero(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, lit(_BYTES_PER_FIELD * len(rows.columns)))
    return threshold > 0 and rows.agg(total(row_bytes)).first()[0] <= threshold


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str, most_rows: int = 0
) -> DataFrame:
    """Left-join `lookup`, which must have one row per key. Use a broadcast join if it fits, otherwise a salted join."""
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, "left")
    return salted_join(facts, lookup, key, row_id, most_rows)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str, most_rows: int = 0
) -> DataFrame:
    """Run a sort-merge left join, salting hot keys (including null) by `row_id` to spread them across partitions.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort many narrow rows.
    Pass `most_rows`, an upper bound on the fact row count, to scale the number of partitions instead of their size.
    """
    num_partitions = math.ceil(most_rows / _MOST_ROWS_PER_TASK)
    salting = Salting.measure(facts, key, num_partitions)
    salted_facts, salted_lookup = salting.scatter(facts, key, row_id), salting.repeat(
        lookup, key
    )
    if num_partitions > 1:
        num_partitions = max(
            num_partitions, facts.sparkSession.sparkContext.defaultParallelism
        )
        salted_facts, salted_lookup = (
            df.repartition(num_partitions, key, SALT)
            for df in (salted_facts, salted_lookup)
        )
    return salted_facts.join(salted_lookup.hint("merge"), [key, SALT], "left").drop(
        SALT
    )


@dataclass(frozen=True)
class Salting:
    """The hot keys of a table, each with a number of salt buckets proportional to its frequency."""

    hot_keys: DataFrame

    @classmethod
    def measure(cls, facts: DataFrame, key: str, num_partitions: int = 0) -> "Salting":
        """Detect hot keys and compute the number of salts for each.

        Fewer than `num_buckets` keys can each exceed `1 / num_buckets` of the rows, so the result is safe to broadcast.
        """
        num_buckets = (
            max(
                num_partitions,
                int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            * _SALT_BUCKETS_PER_TASK
        )
        key_counts = facts.groupBy(col(key).alias("_hot_key")).count()
        num_salts = ceil(
            col("count") / key_counts.agg(F.sum("count")).scalar() * num_buckets
        )
        return cls(
            key_counts.select("_hot_key", num_salts.alias("_salts")).filter(
                col("_salts") > 1
            )
        )

    def scatter(self, facts: DataFrame, key: str, row_id: str) -> DataFrame:
        """Assign each fact row one of its key's salts by hashing `row_id`."""
        return self._salted(
            facts, key, lambda num_salts: pmod(xxhash64(row_id), num_salts)
        )

    def repeat(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row once for each of its key's salts."""
        return self._salted(
            lookup,
            key,
            lambda num_salts: explode(sequence(lit(0).cast("long"), num_salts - 1)),
        )

    def _salted(
        self, rows: DataFrame, key: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = rows.join(
            broadcast(self.hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.select(
            *rows.columns, salt_fn(coalesce("_salts", lit(1))).alias(SALT)
        )
