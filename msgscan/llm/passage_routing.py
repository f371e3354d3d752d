"""Find candidate duplicate passages and route them to the document they must be compared with.

A window's anchor is the minimum hash of its n-grams of `anchor_words` words (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually share one, so a row per anchor
shuffles far less data than a row per window. A window whose anchor occurs only once can't be a duplicate. The others
are routed to their anchor's `owner`: the document with the smallest id that has the anchor.

A passage is a row of `doc_id`, `variant` (which distinguishes texts with the same id), `start` (its word offset
within the document) and `text`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, sort_array, struct

from msgscan.llm import batches
from msgscan.operators.joins import SALT, Salting

PASSAGE_KEY = ["doc_id", "variant", "start"]
_KEY_SCHEMA = "doc_id bigint, variant int, start int"


def find_anchor_runs(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per run of windows sharing an anchor, with its start index (`first`) and length (`windows`)."""

    def find_runs(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                row_indices, *columns = _anchor_runs(
                    batch["text"][row_slice], window, anchor_words
                )
                keys = batch[row_slice].select(PASSAGE_KEY).take(row_indices)
                yield pa.record_batch(
                    [*keys.columns, *columns],
                    [*PASSAGE_KEY, "anchor", "first", "windows"],
                )

    return passages.mapInArrow(
        find_runs, f"{_KEY_SCHEMA}, anchor bigint, first int, windows int"
    )


def find_shared_anchors(runs: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once, with their `owner` and occurrence count (`uses`)."""
    anchor_counts = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"), count("*").alias("uses")
    )
    return anchor_counts.filter(col("uses") > 1)


def routes(runs: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Return `routes` for each passage with shared anchors: its sorted shared-anchor runs, each with its owner."""
    # A hot anchor exceeds the average partition size, so the shuffle partition count bounds the number of hot anchors.
    partition_size = max(
        1,
        runs.count() // int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_keys = shared_anchors.filter(col("uses") > partition_size)
    salting = Salting(
        hot_keys.select(
            col("anchor").alias("_hot_key"),
            ceil(4 * col("uses") / partition_size).alias("_salts"),
        )
    )
    owners = salting.repeat(shared_anchors.drop("uses"), "anchor").hint("shuffle_hash")
    runs_with_owner = salting.scatter(runs, "anchor", "doc_id").join(
        owners, ["anchor", SALT]
    )
    sorted_routes = sort_array(collect_set(struct("first", "windows", "owner")))
    return runs_with_owner.groupBy(*PASSAGE_KEY).agg(sorted_routes.alias("routes"))


def split_passages_by_owner(
    passages: DataFrame, routes_df: DataFrame, window: int
) -> DataFrame:
    """Extract each contiguous span of windows with the same `owner` as a separate passage."""

    def split_passages(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                yield _slice_passages(batch[row_slice], window)

    joined = passages.join(routes_df.hint("shuffle_hash"), PASSAGE_KEY)
    return joined.mapInArrow(
        split_passages, f"{_KEY_SCHEMA}, text binary, owner bigint"
    )


def _anchor_runs(
    texts: pa.Array, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, first window and window count for each run of windows sharing an anchor."""
    words, offsets = batches.split_words(texts)
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = np.concatenate(
        [vocab_hashes[encoded.indices.to_numpy()], np.zeros(window, np.uint64)]
    )

    ngram_hashes = np.zeros(len(word_hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        ngram_hashes ^= word_hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= batches.HASH_MULTIPLIER
    anchors = ngram_hashes[: len(words)].copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(anchors, ngram_hashes[shift : shift + len(anchors)], out=anchors)

    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    anchors = anchors[batches.expand_ranges(offsets[:-1], window_counts)]
    window_offsets = batches.sizes_to_offsets(window_counts)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[window_offsets] = True
    # Also end a run after a window that starts with its anchor. Two identical windows then never share a run, even
    # in periodic text, so their anchor is counted at least twice.
    is_boundary[1:] |= (
        anchors == ngram_hashes[batches.expand_ranges(offsets[:-1], window_counts)]
    )
    boundaries = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(window_offsets, boundaries[:-1], "right") - 1
    run_starts = boundaries[:-1] - window_offsets[row_indices]
    return (
        row_indices,
        anchors[boundaries[:-1]].view(np.int64),
        run_starts.astype(np.int32),
        np.diff(boundaries).astype(np.int32),
    )


def _slice_passages(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    row_indices = np.repeat(
        np.arange(len(passages)), passages["routes"].value_lengths()
    )
    starts, counts, owners = (
        field.to_numpy() for field in passages["routes"].flatten().flatten()
    )
    stops = starts + counts
    is_start = np.ones(len(row_indices), bool)
    is_start[1:] = (
        (row_indices[1:] != row_indices[:-1])
        | (owners[1:] != owners[:-1])
        | (starts[1:] != stops[:-1])
    )
    row_indices = row_indices[is_start]
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    owners = owners[is_start]

    span_texts, words, current_index = [], [], None
    for row_index, start, stop in zip(
        row_indices.tolist(), starts.tolist(), stops.tolist()
    ):
        if row_index != current_index:
            words = passages["text"][row_index].as_py().split()
            current_index = row_index
        span_texts.append(b" ".join(words[start : stop + window - 1]))
    doc_ids, variants, passage_starts = (
        passages.select(PASSAGE_KEY).take(row_indices).columns
    )
    columns = [
        doc_ids,
        variants,
        passage_starts.to_numpy() + starts,
        pa.array(span_texts, pa.binary()),
        owners,
    ]
    return pa.record_batch(columns, [*PASSAGE_KEY, "text", "owner"])
