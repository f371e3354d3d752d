"""A fixed-size cache from pre-tokens to token ids, with vectorised batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from msgscan.llm import batches

# A key holds the pre-token's zero-padded bytes, with its length in the last byte.
_KEY_BYTES = 32
_IDS_PER_SLOT = 16


class PretokenCache:
    """A direct-mapped cache: each pre-token hashes to one slot, and a new entry evicts the existing one.

    Keys are compared in full. Pre-tokens whose bytes or ids don't fit in a slot rarely repeat and are never cached.
    """

    def __init__(self, num_slots: int, largest_id: int):
        self._keys = np.zeros((num_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((num_slots, _IDS_PER_SLOT), np.min_scalar_type(largest_id))
        self._counts = np.zeros(num_slots, np.uint8)

    def ids_of(
        self, pretokens: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each pre-token's token ids, calling `encode` on cache misses and caching the results."""
        keys = _build_cache_keys(pretokens)
        slots = self._slots_of(keys)
        is_miss = (self._keys.take(slots, axis=0) != keys).any(axis=1)
        cached_ids = self._read(slots[~is_miss])
        encoded_ids = encode(pretokens.filter(is_miss))
        self._write(slots[is_miss], keys[is_miss], encoded_ids)
        indices = (
            np.where(is_miss, len(cached_ids) + np.cumsum(is_miss), np.cumsum(~is_miss))
            - 1
        )
        return pa.concat_arrays([cached_ids, encoded_ids]).take(indices)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for key_words in keys.T:
            hashes = (hashes ^ key_words) * batches.HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return (hashes % np.uint64(len(self._keys))).astype(np.int64)

    def _read(self, slots: np.ndarray) -> pa.ListArray:
        counts = self._counts[slots]
        ids = self._ids.ravel()[batches.expand_ranges(slots * _IDS_PER_SLOT, counts)]
        return batches.to_list_array(
            batches.sizes_to_offsets(counts), ids.astype(np.uint32)
        )

    def _write(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        counts = ids.value_lengths().to_numpy()
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids.ravel()[
            batches.expand_ranges(slots * _IDS_PER_SLOT, counts[selected])
        ] = ids.take(selected).flatten()


def _build_cache_keys(pretokens: pa.Array) -> np.ndarray:
    data, offsets = batches.unpack(pretokens)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
    )[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return np.ascontiguousarray(keys).view(np.uint64)
