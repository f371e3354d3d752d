"""Store a tokenized corpus in Re-Pair compressed shards with random access.

Documents are sorted by id, and each task writes one file of consecutive shards. Each shard contains whole documents
and has its own grammar. The manifest records each shard's byte offset in its file and token offset in the corpus.

Shard layout (little-endian):

    magic "RPT1", the number of terminals (u32), the CRC-32 of all token ids as u32 (u32)
    seven arrays: document ids, their null mask, document lengths,
                  the rules' left symbols, right symbols and expansion lengths, and the compressed sequence

Each array is stored as its length (u32) and bit width (u8), followed by one byte plane per full byte of the values,
least significant first, and then one packed bit plane per remaining bit.
"""

import io
import math
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from msgscan.llm import batches, repair, task_files
from msgscan.llm.pretokens import PretokenEncoder
from msgscan.operators.grouping import with_running_aggregates
from msgscan.session import materialize
from msgscan.sources import filesystem

MAGIC = b"RPT1"
EXTENSION = ".repair"
SHARDS_PER_READER = 128
_HEADER_FORMAT = "<4sII"
_ARRAY_HEADER_FORMAT = "<IB"
_ENTRY_SCHEMA = "file string, offset bigint, bytes bigint, n_documents bigint, n_rules bigint, n_tokens bigint"


@dataclass
class Shard:
    doc_ids: pa.Array
    sizes: np.ndarray
    grammar: repair.Grammar
    checksum: int

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        doc_arrays = (self.doc_ids.fill_null(0), self.doc_ids.is_null(), self.sizes)
        arrays = (
            *doc_arrays,
            grammar.left,
            grammar.right,
            grammar.lengths,
            grammar.sequence,
        )
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, MAGIC, grammar.terminals, self.checksum),
                *map(_pack_array, arrays),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        stream = io.BytesIO(data)
        magic, terminals, checksum = _read_fields(stream, _HEADER_FORMAT)
        if magic != MAGIC:
            raise ValueError("Not a shard of token ids")
        doc_ids, is_null, sizes, *grammar_arrays = (
            _unpack_array(stream) for _ in range(7)
        )
        return cls(
            pa.array(doc_ids, mask=is_null > 0),
            sizes,
            repair.Grammar(terminals, *grammar_arrays),
            checksum,
        )

    def verified_ids(self) -> np.ndarray:
        ids = self.grammar.decode()
        if _crc32(ids) != self.checksum:
            raise ValueError("A shard's ids don't match its checksum")
        return ids


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 20,
    min_pair_count: int = 4,
) -> DataFrame:
    """Write each document's token ids followed by `eos_id`, sorted by integer document id, and return the manifest.

    Null text is treated as empty and produces only `eos_id`. A document longer than `shard_tokens` tokens gets its
    own shard. Every row is written: duplicate ids are ordered by text hash, and null ids sort last. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    batches.use_small_batches(spark)
    folder_uri = task_files.prepare_folder(spark, folder)
    encoder = batches.broadcast(spark, PretokenEncoder(tokenizer_path))

    def tokenize(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for row_slice in batches.iter_text_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                with_eos = batches.to_list_array(
                    offsets + np.arange(len(offsets)),
                    np.insert(ids, offsets[1:], eos_id),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": with_eos}
                )

    def write_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filename, stream = task_files.create_file(folder_uri, EXTENSION)
        with stream:
            for batch in _rebatch_by_tokens(tokenize(input_batches), shard_tokens):
                ids, sizes = (
                    batch["ids"].flatten().to_numpy(),
                    batch["ids"].value_lengths().to_numpy(),
                )
                shard = Shard(
                    batch["doc_id"],
                    sizes,
                    repair.compress(ids, min_pair_count),
                    _crc32(ids),
                )
                entry = {
                    "file": filename,
                    "offset": stream.tell(),
                    "bytes": stream.write(shard.to_bytes()),
                }
                entry |= {
                    "n_documents": len(sizes),
                    "n_rules": len(shard.grammar.left),
                    "n_tokens": len(ids),
                }
                yield pa.RecordBatch.from_pylist([entry])

    texts = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        batches.to_utf8(text_column).alias("text"),
    )
    order = [asc_nulls_last("doc_id"), "tie"]
    sorted_texts = (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    entries = materialize(
        sorted_texts.drop("tie").mapInArrow(write_partition, _ENTRY_SCHEMA)
    )
    manifest = with_running_aggregates(entries, [], ["file", "offset"], ["n_tokens"])
    return task_files.write_manifest(
        manifest.select(*entries.columns, col("n_tokens_before").alias("start")), folder
    )


def read_token_shards(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's `doc_id`, `start` (token offset), `n_tokens`, `ids_crc32` and, if `with_ids`, `ids`."""
    folder_uri = filesystem.as_uri(spark, folder)

    def read_partition(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _load_shards(folder_uri, entries):
            ids, offsets = shard.verified_ids(), batches.sizes_to_offsets(shard.sizes)
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": shard.sizes,
            }
            columns["ids_crc32"] = [
                _crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())
            ]
            if with_ids:
                columns["ids"] = batches.to_list_array(offsets, ids.view(np.int32))
            yield pa.record_batch(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (
        ", ids array<int>" if with_ids else ""
    )
    return _repartition_for_read(task_files.read_manifest(spark, folder)).mapInArrow(
        read_partition, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids in the corpus range [`start`, `stop`), as one (`start`, `ids`) row per overlapping shard."""
    folder_uri = filesystem.as_uri(spark, folder)

    def read_partition(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _load_shards(folder_uri, entries):
            ids = shard.grammar.decode(max(0, start - shard_start), stop - shard_start)
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.view(np.int32)]}
            )

    manifest = task_files.read_manifest(spark, folder)
    overlapping = manifest.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    return _repartition_for_read(overlapping).mapInArrow(
        read_partition, "start bigint, ids array<int>"
    )


def _rebatch_by_tokens(
    documents: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of documents into batches of up to `shard_tokens` tokens, never splitting a document."""
    remainder = []
    for batch in documents:
        pending = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = batches.split_by_size(
            pending["ids"].value_lengths().to_numpy(), shard_tokens
        )
        yield from (pending[row_slice] for row_slice in full_slices)
        remainder = [pending[last_slice]]
    yield from remainder


def _repartition_for_read(entries: DataFrame) -> DataFrame:
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(parallelism, math.ceil(entries.count() / SHARDS_PER_READER))
    )


def _load_shards(
    folder_uri: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    for batch in entries:
        for entry in batch.to_pylist():
            with task_files.open_file(
                filesystem.join(folder_uri, entry["file"])
            ) as file:
                data = file.read_at(entry["bytes"], entry["offset"])
            yield entry["start"], Shard.from_bytes(data)


def _crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))


def _read_fields(stream: io.BytesIO, struct_format: str) -> tuple:
    return struct.unpack(struct_format, stream.read(struct.calcsize(struct_format)))


def _pack_array(values: np.ndarray | pa.Array) -> bytes:
    array = np.asarray(values).astype("<u8")
    bits = int(array.max(initial=0)).bit_length()
    planes = np.ascontiguousarray(
        array.view(np.uint8).reshape(-1, 8).T[: math.ceil(bits / 8)]
    )
    full_bytes, remaining_bits = divmod(bits, 8)
    bit_planes = (
        np.packbits(planes[full_bytes] & (1 << bit)).tobytes()
        for bit in range(remaining_bits)
    )
    return b"".join(
        [
            struct.pack(_ARRAY_HEADER_FORMAT, len(array), bits),
            planes[:full_bytes].tobytes(),
            *bit_planes,
        ]
    )


def _unpack_array(stream: io.BytesIO) -> np.ndarray:
    count, bits = _read_fields(stream, _ARRAY_HEADER_FORMAT)
    value_bytes = np.zeros((count, 8), np.uint8)
    full_bytes, remaining_bits = divmod(bits, 8)
    for plane in range(full_bytes):
        value_bytes[:, plane] = np.frombuffer(stream.read(count), np.uint8)
    for bit in range(remaining_bits):
        packed = np.frombuffer(stream.read(math.ceil(count / 8)), np.uint8)
        value_bytes[:, full_bytes] |= np.unpackbits(packed, count=count) << bit
    return value_bytes.view("<i8").ravel()
