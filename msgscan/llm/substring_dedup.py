"""Exact substring deduplication using matching statistics against suffix automata.

A reference shard is an automaton built from the passages that one document shares with later documents. Matching
every document against every shard would be quadratic, so `passage_routing` assigns each passage to a single shard.
The hottest shards are broadcast, up to a size limit; the rest are co-located with their passages by a shuffle.

Maximal matching spans of at least `window` words are removed. Windows not found in their shard may still duplicate
each other, so they are processed again, with the earliest ones as the new references, until none remain.
Hashes are used only for routing: duplicates are always confirmed word by word in an automaton.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from msgscan.llm import batches, passage_routing
from msgscan.llm.scratch import ScratchStore
from msgscan.llm.suffix_automaton import SuffixAutomaton
from msgscan.operators.joins import SALT, Salting

# Maximum size of the reference text for broadcast automata. The automata use about 70x as much worker memory.
BROADCAST_BYTES = 3 << 19
_ROWS_PER_BATCH = 512


class _Passage(NamedTuple):
    owner: int
    salt: int
    doc_id: int
    variant: int
    start: int
    text: bytes


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that has an earlier occurrence, ordered by integer id, then position.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the `removed` spans (`start` and `stop` as
    zero-based word offsets) and the remaining words as space-joined `text`. Words are split on ASCII whitespace.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are neither deduplicated
    nor used as references. Different texts with the same id are ordered by hash, and rows with the same id and text
    are treated as one document and get the same result. Empty input produces an empty result.
    """
    spark = documents.sparkSession
    batches.use_small_batches(spark)
    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        batches.to_utf8(text_column).alias("text"),
    )
    texts = texts.withColumn("variant", F.hash("text"))

    span_store = ScratchStore(spark, "repeated-spans")
    scratch = ScratchStore(spark, "passage-routing")
    unresolved = texts.where(col("doc_id").isNotNull()).withColumn("start", lit(0))
    anchor_words = (window + 1) // 2
    duplicate_spans = []
    while not duplicate_spans or not unresolved.isEmpty():
        runs = scratch.store(
            passage_routing.find_anchor_runs(unresolved, window, anchor_words)
        )
        routes = scratch.store(
            passage_routing.routes(
                runs, scratch.store(passage_routing.find_shared_anchors(runs))
            )
        )
        passages = scratch.store(
            passage_routing.split_passages_by_owner(unresolved, routes, window)
        )
        classified = span_store.store(
            _match_passages(passages, window, broadcast_bytes)
        )
        scratch.clear()
        duplicate_spans.append(classified.where(col("text").isNull()))
        unresolved = classified.where(col("text").isNotNull()).drop("stop")
        anchor_words = window

    sorted_spans = sort_array(collect_set(array("start", "stop"))).alias("spans")
    spans_by_doc = (
        reduce(DataFrame.union, duplicate_spans)
        .groupBy("doc_id", "variant")
        .agg(sorted_spans)
    )
    texts_with_spans = texts.join(
        spans_by_doc.hint("shuffle_hash"), ["doc_id", "variant"], "left"
    )
    return _map_rows(
        texts_with_spans.select("doc_id", "text", "spans"),
        lambda rows: (_remove_spans(*row) for row in rows),
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, text binary",
    ).withColumn("text", col("text").cast("string"))


def _match_passages(
    passages: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Match routed passages against their shards. Duplicate spans have null `text`; unresolved spans keep theirs."""
    is_reference = col("doc_id") == col("owner")
    broadcast_owners = broadcast(
        _select_broadcast_owners(passages, window, broadcast_bytes)
    )
    map_side = passages.join(broadcast_owners, "owner", "left_semi").withColumn(
        "salt", lit(0)
    )
    automata = {}
    for owner, text in map_side.where(is_reference).select("owner", "text").collect():
        automata.setdefault(owner, SuffixAutomaton()).add(bytes(text).split())
    shards = batches.broadcast(passages.sparkSession, automata)

    def match_broadcast(rows: Iterator[tuple]) -> Iterator[tuple]:
        for passage in map(_Passage._make, rows):
            yield from _classify_spans(passage, shards.value[passage.owner], window)

    def match_shuffled(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Build and match each shard in one pass. The owner has its group's smallest id, so references sort first."""
        distinct = (_Passage._make(row) for row, _ in groupby(rows))
        for _, group in groupby(distinct, attrgetter("owner", "salt")):
            shard = SuffixAutomaton()
            for passage in group:
                yield from _classify_spans(passage, shard, window)

    reduce_side = passages.where(~is_reference).join(
        broadcast_owners, "owner", "left_anti"
    )
    salting = Salting.measure(reduce_side, "owner")
    shuffled = (
        salting.repeat(passages.where(is_reference), "owner")
        .unionByName(salting.scatter(reduce_side, "owner", "doc_id"))
        .withColumnRenamed(SALT, "salt")
        .repartition(
            int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "owner",
            "salt",
        )
        .sortWithinPartitions("owner", "salt", *passage_routing.PASSAGE_KEY)
    )
    schema = "doc_id bigint, variant int, start int, stop int, text binary"
    map_side_spans = _map_rows(
        map_side.where(~is_reference).select(*_Passage._fields), match_broadcast, schema
    )
    return map_side_spans.union(
        _map_rows(shuffled.select(*_Passage._fields), match_shuffled, schema)
    )


def _select_broadcast_owners(
    passages: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Select the owners with the most text to match per reference byte, up to `broadcast_bytes` of references."""
    size = F.length("text")
    owner_stats = passages.groupBy("owner").agg(
        F.sum(when(col("doc_id") == col("owner"), size)).alias("bytes"),
        F.sum(size).alias("demand"),
    )
    order = [(col("demand") / col("bytes")).desc(), "owner"]
    candidates = owner_stats.where(
        (col("bytes") <= broadcast_bytes) & (col("demand") > col("bytes"))
    )
    top_candidates = candidates.orderBy(*order).limit(broadcast_bytes // window)
    within_budget = top_candidates.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy(*order))
    ).where(col("so_far") <= broadcast_bytes)
    return passages.sparkSession.createDataFrame(
        within_budget.select("owner").toArrow()
    )


def _classify_spans(
    passage: _Passage, shard: SuffixAutomaton, window: int
) -> Iterator[tuple]:
    """Yield a passage's duplicate and unresolved spans.

    A reference is matched against earlier references as it is added to the shard. Its unmatched spans are first
    occurrences and are not yielded.
    """
    words = passage.text.split()
    is_reference = passage.doc_id == passage.owner
    match_lengths = (
        shard.add(words) if is_reference else shard.matching_statistics(words)
    )
    start = 0
    for is_duplicate, run in groupby(
        length >= window for length in match_lengths[window - 1 :]
    ):
        n_windows = len(list(run))
        stop = start + n_windows + window - 1
        if is_duplicate or not is_reference:
            text = None if is_duplicate else b" ".join(words[start:stop])
            yield passage.doc_id, passage.variant, passage.start + start, passage.start + stop, text
        start += n_windows


def _remove_spans(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> tuple:
    words = text.split()
    retained_words = []
    removed_spans = []
    cursor = 0
    for start, stop in spans or ():
        retained_words += words[cursor:start]
        merged_start = (
            removed_spans.pop()[0] if removed_spans and start <= cursor else start
        )
        cursor = max(cursor, stop)
        removed_spans.append((merged_start, cursor))
    retained_words += words[cursor:]
    return (
        doc_id,
        len(words),
        len(words) - len(retained_words),
        removed_spans,
        b" ".join(retained_words),
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's rows as tuples, transferring data in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(input_batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in input_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                yield from zip(
                    *(column.to_pylist() for column in batch[row_slice].columns)
                )

    def map_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(transform(iter_rows(input_batches)), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)
