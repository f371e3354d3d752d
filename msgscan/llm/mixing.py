"""Mix data sources to target weights using capped water-filling.

A word budget is allocated to sources by weight, with each source capped at `max_epochs` epochs. Any excess over a
cap is redistributed to the other sources by weight. Each document is included once per full epoch of its source,
and a seeded sample of documents covers the remaining fractional epoch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from msgscan.operators.grouping import with_running_aggregates, with_row_numbers
from msgscan.operators.joins import lookup_join
from msgscan.session import materialize


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return `source` and `weight`, cycling through `pattern` over the sources in code point order (nulls last)."""
    sources = documents.select(col(source_column).alias("source")).distinct()
    numbered = with_row_numbers(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"], "place"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source",
        weights[((col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column based on `source_size` and `weight`. If all sources are capped, excess budget is unused."""
    cap = col("source_size") * float(max_epochs)
    weighted_sources = sources.filter(col("weight") > 0)
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_size, uncapped_weight, next_cap_level = weighted_sources.agg(
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            F.min(when(~is_capped, cap / col("weight"))),
        ).first()
        if uncapped_weight is None:
            break
        prev_level = level
        level = (budget - capped_size * max_epochs) / uncapped_weight
        if level <= max(next_cap_level, prev_level):
            break
    return sources.withColumn("target", least(cap, col("weight") * level))


@dataclass(frozen=True)
class SourceMixer:
    """Resamples documents by source to a budget of `budget_share` times their total word count.

    `weights` has the columns `source` and `weight`. Sources without a positive weight get no budget, and a source with
    several weights uses the largest. Each source's sampled word count is within half a document of its target. The
    result depends only on the rows and the seed, not on row order or partitioning.

    A null text has no words, and a null source is treated as a separate source. Sources with no words are excluded.
    Ids may be null or duplicated; rows with the same id and text are sampled together as one document. Texts are
    never truncated, and empty input returns no rows.
    """

    budget_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def allocate(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's allocation.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken` (words across all copies), `copies` and `source`.
        """
        doc_stats = self._measure(documents)
        joined = lookup_join(
            doc_stats, self._plan(doc_stats, weights), "source_key", "draw"
        )
        sampled_words = (col("size") * _copy_count()).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            _copy_count().alias("copies"),
            "source",
        )

    def mix(self, documents: DataFrame, weights: DataFrame) -> DataFrame:
        """Repeat each row by its allocated number of copies. Only the per-source plan is joined to `documents`."""
        plan = self._plan(self._measure(documents), weights)
        joined = lookup_join(
            documents.select(struct("*").alias("row"), *self._keys()),
            plan,
            "source_key",
            "draw",
        )
        return joined.select(
            "row", explode(array_repeat(lit(0), _copy_count()))
        ).select("row.*")

    def _keys(self) -> list[Column]:
        sample_hash = xxhash64(lit(self.seed), self.id_column, self.text_column)
        return [_source_key(self.source_column), sample_hash.alias("draw")]

    def _measure(self, documents: DataFrame) -> DataFrame:
        return materialize(
            documents.select(
                col(self.id_column).alias("doc_id"),
                col(self.source_column).alias("source"),
                word_count(self.text_column).alias("size"),
                *self._keys(),
            )
        )

    def _plan(self, doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each source's size, target, full `epochs` and `last_draw` (the largest hash given an extra copy)."""
        weights = weights.groupBy(_source_key("source")).agg(
            F.max("weight").alias("weight")
        )
        source_sizes = doc_stats.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(
            source_sizes.join(weights, "source_key", "left").withColumn(
                "weight", greatest("weight", lit(0.0))
            )
        )
        budget = self.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = water_fill(sources, budget, self.max_epochs).withColumn(
            "epochs", epochs
        )

        sizes_by_hash = doc_stats.groupBy("source_key", "draw").agg(
            F.sum("size").alias("size")
        )
        candidates = lookup_join(
            with_running_aggregates(sizes_by_hash, ["source_key"], ["draw"], ["size"]),
            targets,
            "source_key",
            "draw",
        )
        remaining_words = col("target") - col("epochs") * col("source_size")
        sampled = candidates.filter(
            col("size_before") + col("size") / 2 < remaining_words
        )
        thresholds = sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw"))
        return materialize(targets.join(thresholds, "source_key", "left"))


def _source_key(source_column: str) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return coalesce(concat(lit("="), col(source_column).cast("string")), lit("")).alias(
        "source_key"
    )


def _copy_count() -> Column:
    return (col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)).cast(
        "int"
    )
