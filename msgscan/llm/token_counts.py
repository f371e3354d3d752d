"""Exact token counts using a two-tier map-side lookup.

A compact hash table of token counts for frequent pre-tokens is broadcast. Lookup misses are encoded through a
per-worker cache. Pre-tokens are never shuffled.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from msgscan.llm import batches
from msgscan.llm.pretokens import PretokenEncoder

# Longer pre-tokens rarely repeat. Excluding them bounds the table's size in bytes.
_MAX_ENTRY_BYTES = 64
_CANDIDATES_PER_ENTRY = 4


class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens to token counts, backed by three flat arrays."""

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray):
        self._pretokens = pretokens
        self._lengths = lengths.astype(np.uint16)
        self._slots = np.full(1 << (2 * len(pretokens)).bit_length(), -1, np.int32)
        entries = np.arange(len(pretokens))
        slots = self._home_slots(pretokens)
        while len(entries):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = entries[free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 on a miss. Compares full keys, not just hashes."""
        lengths = np.full(len(pretokens), -1, np.int64)
        pending = np.arange(len(pretokens))
        slots = self._home_slots(pretokens)
        while len(pending):
            occupied = self._slots[slots] >= 0
            pending = pending[occupied]
            slots = slots[occupied]
            entries = self._slots[slots]
            found = pc.equal(
                self._pretokens.take(entries), pretokens.take(pending)
            ).to_numpy(zero_copy_only=False)
            lengths[pending[found]] = self._lengths[entries[found]]
            pending = pending[~found]
            slots = (slots[~found] + 1) % len(self._slots)
        return lengths

    def _home_slots(self, pretokens: pa.Array) -> np.ndarray:
        hashes = map(xxhash.xxh32_intdigest, pretokens.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.int64, len(pretokens)) % len(self._slots)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    table_entries: int = 250_000,
    sample_size: int = 8_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (without added special tokens) for each row.

    The lookup table holds up to `table_entries` pre-tokens that repeat in a 10% sample, capped at about
    `sample_size` rows. Both settings affect performance only: every text is counted in full, regardless of length.
    Null text is treated as empty. Ids may be null or duplicated, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    encoder = batches.broadcast(spark, PretokenEncoder(tokenizer_path))

    def build_table(
        sample_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent = _find_frequent_pretokens(
            (batch["text"] for batch in sample_batches), encoder.value, table_entries
        )
        lengths = encoder.value.encode_pretokens(frequent).value_lengths().to_numpy()
        yield pa.record_batch(
            {"table": [cloudpickle.dumps(TokenCountTable(frequent, lengths))]}
        )

    fraction = min(0.1, sample_size / max(1, documents.count()))
    sample = (
        documents.sample(fraction, seed=0)
        .select(batches.to_utf8(text_column).alias("text"))
        .repartition(1)
    )
    table_row = sample.mapInArrow(build_table, "table binary").first()
    empty_table = TokenCountTable(pa.array([], pa.binary()), np.empty(0))
    table = batches.broadcast(
        spark, pickle.loads(table_row["table"]) if table_row else empty_table
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pretokens, offsets = encoder.value.split(texts)
        lengths = table.value.lookup(pretokens.dictionary)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = encoder.value.encode_pretokens(
            pretokens.dictionary.take(misses)
        ).value_lengths()
        return pa.array(
            np.diff(
                batches.sizes_to_offsets(lengths[pretokens.indices.to_numpy()])[offsets]
            )
        )

    return documents.select(
        col(id_column).alias("doc_id"),
        length(batches.to_utf8(text_column)).cast("long").alias("n_bytes"),
        batches.make_text_udf(count_batch_tokens, "bigint")(text_column).alias(
            "n_tokens"
        ),
    )


def _find_frequent_pretokens(
    sample: Iterator[pa.Array], encoder: PretokenEncoder, limit: int
) -> pa.Array:
    """Return the most frequent pre-tokens seen more than once, tracking a bounded candidate set between batches."""
    counts = pa.table(
        {"pretoken": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}
    )
    for texts in sample:
        partials = [counts]
        for row_slice in batches.iter_text_slices(texts):
            pretokens, _ = encoder.split(texts[row_slice])
            partial = pa.table(
                {"pretoken": pretokens.dictionary, "n": np.bincount(pretokens.indices)}
            )
            partials.append(
                partial.filter(
                    pc.less_equal(
                        pc.binary_length(partial["pretoken"]), _MAX_ENTRY_BYTES
                    )
                )
            )
        totals = (
            pa.concat_tables(partials)
            .group_by("pretoken", use_threads=False)
            .aggregate([("n", "sum")])
        )
        counts = totals.rename_columns({"n_sum": "n"}).sort_by([("n", "descending")])[
            : limit * _CANDIDATES_PER_ENTRY
        ]
    counts = counts[:limit]
    return counts["pretoken"].filter(pc.greater(counts["n"], 1)).combine_chunks()
