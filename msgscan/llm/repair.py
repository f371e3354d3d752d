"""Re-Pair grammar compression of token ids.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). The original algorithm replaces one pair at a
time, most frequent first. In this vectorized variant, each pass replaces every frequent pair wherever it does not
overlap a more frequent one, and passes repeat until no frequent pairs remain.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from msgscan.llm.batches import sizes_to_offsets

NONE = -1
# Fibonacci hashing multiplier (odd, near 2**32 / golden ratio). Breaks frequency ties in pseudo-random order.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass
class Grammar:
    """Symbols below `terminals` are token ids, and symbol `terminals + r` expands to `left[r]` and `right[r]`.

    `lengths[r]` is the number of ids that rule `r` expands to, and `sequence` expands to the full input.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._symbol_lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in `[start, stop)`, using the rule lengths to expand only symbols that overlap the range."""
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(0, stop - start), np.uint32)
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        while len(symbols):
            if len(ids) < len(self):
                in_range = (positions < len(ids)) & (
                    positions + self._symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminal_idx = np.flatnonzero(symbols < self.terminals)
            rule_idx = np.flatnonzero(symbols >= self.terminals)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            rule_ids = symbols[rule_idx] - self.terminals
            positions = positions[rule_idx]
            left = self.left[rule_ids]
            symbols = np.concatenate([left, self.right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return ids


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Build a grammar by replacing pairs until none has `min_count` non-overlapping occurrences.

    Storing a rule costs two symbols and a length, so the default only creates rules that save more than that.
    """
    if min_count < 2:
        raise ValueError("A pair must occur at least twice to become a rule")
    symbols = ids.astype(np.int32)
    num_terminals = int(symbols.max(initial=0)) + 1
    lengths = np.ones(num_terminals, np.int64)
    lefts, rights = [symbols[:0]], [symbols[:0]]

    # The sequence is a doubly linked list. Infrequent pairs stay infrequent, so only `active` positions are recounted.
    next_pos = np.arange(1, len(ids) + 1, dtype=np.int32)
    next_pos[-1:] = NONE
    prev_pos = np.arange(-1, len(ids) - 1, dtype=np.int32)
    is_live = np.ones(len(ids), bool)
    active = np.arange(len(ids) - 1)

    while len(active):
        right_pos = next_pos[active]
        selected, rule_ids, is_frequent = _select_pairs(
            active, right_pos, symbols, len(lengths), min_count
        )
        if not len(selected):
            break
        left_pos = active[selected]
        right_pos = right_pos[selected]
        left, right = np.empty((2, rule_ids.max() + 1), np.int32)
        left[rule_ids], right[rule_ids] = symbols[left_pos], symbols[right_pos]
        symbols[left_pos] = len(lengths) + rule_ids
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])
        lefts.append(left)
        rights.append(right)

        is_live[right_pos] = False
        successors = next_pos[left_pos] = next_pos[right_pos]
        prev_pos[successors[successors != NONE]] = left_pos[successors != NONE]

        needs_recount = np.zeros(len(ids) + 1, bool)
        needs_recount[active] = is_frequent
        needs_recount[prev_pos[left_pos]] = True
        needs_recount[right_pos] = needs_recount[left_pos[successors == NONE]] = False
        active = np.flatnonzero(needs_recount[:NONE])
    return Grammar(
        num_terminals,
        np.concatenate(lefts),
        np.concatenate(rights),
        lengths[num_terminals:],
        symbols[is_live],
    )


def _select_pairs(
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    symbols: np.ndarray,
    alphabet_size: int,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the position pairs to replace, their new rule ids, and a mask of all frequent pairs."""
    pair_ids, counts = _rank_and_count(
        symbols[left_pos].astype(np.int64) * alphabet_size + symbols[right_pos]
    )
    overlaps_next = right_pos[:-1] == left_pos[1:]

    # In a run of identical symbols, only every other pair can be replaced.
    in_run = np.flatnonzero(overlaps_next & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=NONE) > 1, in_run, 0)
    )
    overlapping = in_run[(in_run - run_starts) % 2 == 0]
    np.subtract.at(counts, pair_ids[overlapping], 1)

    priority = np.where(
        counts >= min_count,
        counts << 32 | np.arange(len(counts), dtype=np.uint32) * _HASH_MULTIPLIER,
        0,
    )[pair_ids]
    is_frequent = priority > 0
    priority[overlapping] = 0
    is_local_max = priority > 0
    is_local_max[1:] &= ~overlaps_next | (priority[1:] > priority[:-1])
    is_local_max[:-1] &= ~overlaps_next | (priority[:-1] > priority[1:])

    candidates = np.flatnonzero(is_local_max)
    meets_min_count = (
        np.bincount(pair_ids[candidates], minlength=len(counts)) >= min_count
    )
    selected = candidates[meets_min_count[pair_ids[candidates]]]
    return (
        selected,
        (np.cumsum(meets_min_count, dtype=np.int32) - 1)[pair_ids[selected]],
        is_frequent,
    )


def _rank_and_count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each key and the count of each distinct key."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)[1:]
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    counts = np.diff(
        np.flatnonzero(
            np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
        )
    )
    ranks = np.empty(len(keys), np.int32)
    ranks[packed & (1 << index_bits) - 1] = np.repeat(
        np.arange(len(counts), dtype=np.int32), counts
    )
    return ranks, counts
