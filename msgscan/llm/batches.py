"""Arrow and NumPy helpers for vectorised text processing with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fibonacci hashing: 2**64 divided by the golden ratio, an odd multiplier that mixes bits into a word's upper half.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already configures a byte limit.

    Several copies of a batch are held off-heap and in the Python worker, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `max_bytes`, releasing unused Arrow memory after each."""
    for chunk in split_by_size(np.diff(unpack(texts)[1]), max_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func`, which maps an array of UTF-8 texts to one value each, as an Arrow UDF over a text column."""

    def by_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    use_small_batches(SparkSession.active())
    return lambda text: arrow_udf(by_slices, result_type)(to_utf8(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand (start, size) ranges into one concatenated array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an array's bytes, plus its value offsets. The array must not contain nulls."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `unpack`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and per-text offsets into it. `lower` lowercases A-Z first."""
    data, offsets = unpack(texts)
    translation_table = bytes(range(256)).lower() if lower else bytes(range(256))
    translation_table = translation_table.translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)

    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return pack(data[in_word], sizes_to_offsets(ends - starts)), np.searchsorted(
        starts, offsets
    )


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast[Value](spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object with its class definition. Each Python worker deserialises it once for all its tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
