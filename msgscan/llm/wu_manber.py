"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of integer symbols.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from collections.abc import Iterable

import numpy as np

from msgscan.llm.batches import HASH_MULTIPLIER, expand_ranges

# The text is split into lanes of this length so that all lane cursors advance in one vectorized operation.
LANE = 256
SLOTS_PER_PATTERN = 16


def _hash(columns: Iterable[np.ndarray], bits: int) -> np.ndarray:
    hashes = np.uint64(0)
    for symbols in columns:
        hashes = (hashes ^ symbols.astype(np.uint64)) * HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class WuManber:
    """Wu-Manber shift and hash tables, built from a matrix with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = (len(patterns) * SLOTS_PER_PATTERN).bit_length()

        # Shift table: a block's safe shift is the distance from its rightmost occurrence in any pattern to the end.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(self.block, self.length + 1):
            self.shifts[_hash(patterns.T[end - self.block : end], self.bits)] = (
                self.length - end
            )

        keys = self._bucket_keys(list(patterns.T))
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        starts = self.unskipped_ends(text) - self.length + 1
        keys = self._bucket_keys(
            [text[starts + offset] for offset in range(self.length)]
        )
        bucket_starts = np.searchsorted(self.bucket_keys, keys, "left")
        counts = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts, pattern_ids = (
            np.repeat(starts, counts),
            self.by_bucket[expand_ranges(bucket_starts, counts)],
        )
        for offset in range(self.length):
            is_match = text[starts + offset] == self.patterns[pattern_ids, offset]
            starts, pattern_ids = starts[is_match], pattern_ids[is_match]
        return starts, pattern_ids

    def unskipped_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table can't rule out."""
        cursors = np.arange(self.length - 1, len(text), LANE)
        limits = np.minimum(cursors + LANE, len(text))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash(
                    (text[cursors - offset] for offset in reversed(range(self.block))),
                    self.bits,
                )
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(ends)

    def _bucket_keys(self, columns: list[np.ndarray]) -> np.ndarray:
        """Build keys that bucket by last-block hash and sort by prefix hash, allowing binary search within a bucket."""
        prefix = columns[: max(1, self.length - self.block)]
        return _hash(columns[-self.block :], self.bits) << 30 | _hash(prefix, 30)
