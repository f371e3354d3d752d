"""Detect benchmark contamination in documents with a word-level Wu-Manber search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every sequence of `window`
consecutive words in a benchmark item is a pattern, and a shorter item forms a single pattern. The patterns are
broadcast, so the documents are searched without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from msgscan.llm import batches
from msgscan.llm.wu_manber import WuManber
from msgscan.operators.grouping import with_running_aggregates
from msgscan.session import materialize

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Larger benchmarks are split into chunks of this size (plus one item). Each chunk takes one pass over the documents.
PART_BYTES = 8 << 20
_BYTES_PER_ITEM = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` (zero-based positions of matched words) and `items` for each row.

    `benchmark` has the columns `item_id` and `text`; `items` lists the matched item ids, sorted as strings.

    Null and empty texts have no words in either input. An item with a null id contributes to `hit_words` but not to
    `items`, and duplicate item ids are listed once. Document ids may be null or duplicated: every row gets its own
    result. Texts are never truncated. An empty benchmark matches nothing, and empty `documents` returns no rows.
    """
    searchers = list(_build_searchers(benchmark, window, part_bytes))
    texts_df = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    if len(searchers) == 1:
        return texts_df.select("doc_id", searchers[0]("text").alias("found")).select(
            "doc_id", "found.*"
        )

    digest = sha2("text", 256).alias("digest")
    chunk_results = [
        texts_df.select("doc_id", digest, searcher("text").alias("found"))
        for searcher in searchers
    ]
    merged = (
        reduce(DataFrame.unionByName, chunk_results)
        .groupBy("doc_id", "digest", col("found.n_words").alias("n_words"))
        .agg(
            (count("*") / len(chunk_results)).cast("int").alias("rows"),
            _union_matches("hit_words"),
            _union_matches("items"),
        )
    )
    exploded = merged.select("*", explode(array_repeat(lit(0), col("rows"))))
    return exploded.select("doc_id", "n_words", "hit_words", "items")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, preserving all columns."""
    for chunk_index, searcher in enumerate(
        _build_searchers(benchmark, window, part_bytes)
    ):
        remaining = materialize(documents) if chunk_index else documents
        documents = remaining.filter(size(searcher(text_column)["hit_words"]) == 0)
    return documents


def _union_matches(field: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(f"found.{field}")))).alias(
        field
    )


def _build_searchers(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Iterator[Callable[[str], Column]]:
    """Yield one search UDF per benchmark chunk. Chunks are sized before they are collected to the driver."""
    items = benchmark.select(
        col("item_id").cast("string"), batches.to_utf8("text").alias("text")
    )
    items = items.withColumn("bytes", F.length("text") + _BYTES_PER_ITEM)
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    chunks = [items]
    if total_bytes > part_bytes:
        chunked = with_running_aggregates(
            items.withColumn("place", xxhash64("item_id", "text")),
            [],
            ["place"],
            ["bytes"],
        )
        chunked = materialize(
            chunked.withColumn("part", floor(col("bytes_before") / part_bytes))
        )
        chunks = [
            chunked.filter(col("part") == chunk_id)
            for (chunk_id,) in chunked.select("part").distinct().collect()
        ]
    for chunk in chunks:
        patterns = batches.broadcast(
            chunk.sparkSession,
            _PatternIndex(chunk.select("item_id", "text").toArrow(), window),
        )
        yield batches.make_text_udf(
            lambda texts, patterns=patterns: patterns.value.search(texts),
            "struct<n_words: bigint, hit_words: array<int>, items: array<string>>",
        )


class _WindowIndex:
    """An index from distinct benchmark windows of one length to the items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        pattern_indices, self.items = _distinct_pairs(
            pattern_indices[item_indices >= 0], item_indices[item_indices >= 0]
        )
        self.item_offsets = np.searchsorted(
            pattern_indices, np.arange(len(patterns) + 1)
        )

    def items_found(
        self, doc_indices: np.ndarray, pattern_indices: np.ndarray
    ) -> np.ndarray:
        """Map (document, pattern) pairs to (document, item) pairs, returned as a 2 x n array."""
        doc_indices, pattern_indices = _distinct_pairs(doc_indices, pattern_indices)
        starts = self.item_offsets[pattern_indices]
        counts = self.item_offsets[pattern_indices + 1] - starts
        return np.stack(
            [
                np.repeat(doc_indices, counts),
                self.items[batches.expand_ranges(starts, counts)],
            ]
        )


class _PatternIndex:
    """A search index for one benchmark chunk.

    Each pattern length has its own tables, so short items don't reduce the shift distance for longer patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        raw_ids = items["item_id"].combine_chunks()
        self.item_ids = raw_ids.drop_null().unique().sort()
        item_indices = pc.index_in(raw_ids, self.item_ids).fill_null(-1).to_numpy()

        words, offsets = batches.split_words(
            items["text"].combine_chunks(), SEPARATORS, lower=True
        )
        self.vocabulary = words.unique()
        symbols = self._symbols(words)
        word_counts = np.diff(offsets)
        self.by_length = {}
        for length in np.unique(
            np.minimum(word_counts[word_counts > 0], window)
        ).tolist():
            row_indices = np.flatnonzero(np.minimum(word_counts, window) == length)
            counts = word_counts[row_indices] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
            self.by_length[length] = _WindowIndex(
                windows[batches.expand_ranges(offsets[row_indices], counts)],
                np.repeat(item_indices[row_indices], counts),
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = batches.split_words(texts, SEPARATORS, lower=True)
        symbols = self._symbols(words)
        word_to_doc = batches.offsets_to_parent_indices(offsets)
        hit_mask = np.zeros(len(symbols), bool)
        matches = [np.empty((2, 0), np.int64)]
        for length, window_index in self.by_length.items():
            starts, pattern_indices = window_index.matcher.find(symbols)
            is_same_doc = word_to_doc[starts] == word_to_doc[starts + length - 1]
            starts = starts[is_same_doc]
            pattern_indices = pattern_indices[is_same_doc]
            for position in range(length):
                hit_mask[starts + position] = True
            matches.append(
                window_index.items_found(word_to_doc[starts], pattern_indices)
            )

        hits = np.flatnonzero(hit_mask)
        doc_indices, item_indices = _distinct_pairs(*np.concatenate(matches, axis=1))
        columns = [
            pa.array(np.diff(offsets)),
            batches.to_list_array(
                np.searchsorted(hits, offsets),
                (hits - offsets[word_to_doc[hits]]).astype(np.int32),
            ),
            batches.to_list_array(
                np.searchsorted(doc_indices, np.arange(len(offsets))),
                self.item_ids.take(item_indices),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "items"])

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode words as one-based vocabulary ids, with 0 for out-of-vocabulary words."""
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
