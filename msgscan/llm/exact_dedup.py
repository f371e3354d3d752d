"""Sort-based exact deduplication, using only DataFrame operations.

The corpus is range-partitioned on boundaries sampled from the normalised bytes. Spark's external sort makes
duplicates adjacent, and each row is compared in full with the previous one. Equality never relies on a hash alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    length,
    lit,
    pmod,
    replace,
    sha2,
    substring,
    when,
    xxhash64,
)

from msgscan.llm.selection import deduplicate_by_group
from msgscan.operators.joins import Salting
from msgscan.session import materialize

# Range boundaries use only this many leading bytes, so their sample stays small regardless of text length. A checksum
# breaks ties between texts with the same prefix, so a common prefix doesn't skew one partition.
SPLITTER_BYTES = 32
# Fraction of rows sampled to detect hot keys (texts too frequent for one task). Affects only the plan, not the result.
HOT_KEY_SAMPLE_FRACTION = 0.02

_RANGE_KEY = ["head", "checksum"]
_SUBGROUP_KEY = [*_RANGE_KEY, "salt", "piece"]


def without_white_space(text: Column) -> Column:
    for character in " \t\n\x0b\x0c\r":
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = True,
) -> DataFrame:
    """Group rows by normalised text and select one row to keep per group.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalised
    text). The smallest id is kept; with `prefer_longest`, the smallest id among the longest original texts.

    Null texts are treated as empty, and null ids sort last. Identical rows are counted separately, and exactly one
    row per group is `kept`. Texts are never truncated. Empty input returns no rows.
    """
    text = coalesce(text_column, lit(""))

    def select_sort_columns(df: DataFrame) -> DataFrame:
        return df.select(
            col(id_column).alias("doc_id"),
            (length(text) if prefer_longest else lit(0)).alias("merit"),
            normalise(text).cast("binary").alias("content"),
        ).withColumns(
            {
                "head": substring("content", 1, SPLITTER_BYTES),
                "checksum": xxhash64("content"),
            }
        )

    hot_keys = Salting.measure(
        select_sort_columns(documents.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)),
        "checksum",
    ).hot_keys
    hot_keys = materialize(hot_keys.toDF("checksum", "salts"))
    partitioned = (
        select_sort_columns(documents)
        .join(broadcast(hot_keys), "checksum", "left")
        .withColumn("salt", pmod(xxhash64("doc_id"), coalesce("salts", lit(1))))
        .repartitionByRange(*_RANGE_KEY, "salt")
    )
    # After the comparison, retain content only for the first row of each salted subgroup.
    marked = _mark_group_boundaries(
        partitioned, [*_RANGE_KEY, "salt"], "piece"
    ).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("first") & col("salts").isNotNull(), col("content")),
        }
    )
    subgroup_window = Window.partitionBy(*_SUBGROUP_KEY)
    subgroups = materialize(
        marked.withColumns(
            {
                "piece_id": _first_id().over(subgroup_window),
                "piece_size": count("*").over(subgroup_window),
            }
        )
    )
    return subgroups.join(
        broadcast(_merge_subgroups(subgroups)), _SUBGROUP_KEY, "left"
    ).select(
        "doc_id",
        when(col("whole_size").isNull(), col("piece_id"))
        .otherwise(col("whole_id"))
        .alias("keep_id"),
        coalesce("whole_size", "piece_size").alias("group_size"),
        (col("first") & coalesce("first_piece", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = True,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    members = find_exact_duplicates(
        documents, id_column, text_column, normalise, prefer_longest
    ).selectExpr(
        "doc_id", "text_sha256 AS signature", "text_sha256 AS `group`", "kept AS leads"
    )
    return deduplicate_by_group(
        documents,
        members,
        id_column,
        text_column,
        lambda text: sha2(normalise(coalesce(text, lit(""))), 256),
    )


def _mark_group_boundaries(
    df: DataFrame, partition_columns: list[str], group_column: str
) -> DataFrame:
    """Sort by content with the preferred row first, flag the first row of each group, and number the groups."""
    window = Window.partitionBy(*partition_columns).orderBy(
        "content", desc("merit"), asc_nulls_last("doc_id")
    )
    marked = df.withColumn(
        "first", ~lag("content").over(window).eqNullSafe(col("content"))
    )
    return marked.withColumn(
        group_column,
        count_if("first").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _first_id() -> Column:
    return F.max(when(col("first"), col("doc_id")))


def _merge_subgroups(subgroups: DataFrame) -> DataFrame:
    """Merge salted subgroups by comparing their first rows. There are at most a few per shuffle partition."""
    first_rows = _mark_group_boundaries(
        subgroups.filter(col("content").isNotNull()), _RANGE_KEY, "group"
    )
    group_window = Window.partitionBy(*_RANGE_KEY, "group")
    return first_rows.select(
        *_SUBGROUP_KEY,
        col("first").alias("first_piece"),
        _first_id().over(group_window).alias("whole_id"),
        F.sum("piece_size").over(group_window).alias("whole_size"),
    )
