"""Histogram-based split finding for decision trees on sparse features.

A cell is one bin of one feature's non-zero values, indexed as `feature * num_bins + bin`. Zeros are never counted:
their statistics are the remainder of the node totals. Sums are stored as two arrays, row counts and target sums.
The nodes of a level are numbered from 1, and node 0 holds the inactive rows.
"""

from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np


def count(totals: np.ndarray, keys: np.ndarray, sums: Iterable[np.ndarray]) -> tuple:
    """Build a histogram: the node totals, the sorted keys `node * num_cells + cell`, and the sums per key."""
    if len(keys) and keys.max() < 8 * len(keys):
        sums = [np.bincount(keys, values) for values in sums]
        keys = np.flatnonzero(sums[0] > 0)
        return totals, keys, np.array([values[keys] for values in sums])
    # Concatenated histograms consist of a few sorted runs, which a stable sort handles in linear time.
    order = np.argsort(keys, kind="stable")
    keys, group_ids = keys.take(order), np.empty_like(order)
    is_group_start = np.diff(keys, prepend=-1) > 0
    group_ids[order] = is_group_start.cumsum() - 1
    return (
        totals,
        keys.compress(is_group_start),
        np.array([np.bincount(group_ids, values) for values in sums]),
    )


def merge(*histograms: tuple) -> tuple:
    totals, keys, sums = zip(*histograms)
    return count(
        sum(totals), np.concatenate(keys).astype(np.int64, copy=False), np.hstack(sums)
    )


def weigh(
    sums: np.ndarray, class_weights: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class-weighted row counts and target sums."""
    ham_weight, spam_weight = class_weights
    return (
        ham_weight * sums[0] + (spam_weight - ham_weight) * sums[1],
        spam_weight * sums[1],
    )


def find_best_splits(
    histogram: tuple,
    shape: tuple[int, int],
    min_leaf_rows: int,
    class_weights: tuple[float, float] = (1, 1),
    feature_mask: np.ndarray | None = None,
) -> SimpleNamespace:
    """Find the best split for each node of a level.

    Returns each node's `sums`, the first `cell` that goes right (-1 for a leaf), its `gain`, and the `children` sums.
    The gain is the variance reduction, which for binary labels is half the Gini gain. Ties go to the lowest cell.
    `shape` is (num_features, num_bins), and `feature_mask` marks the features each node may split on.
    """
    (totals, keys, sums), (num_features, num_bins) = histogram, shape
    feature_keys = keys // num_bins
    nodes = feature_keys // num_features
    is_first_bin = np.diff(feature_keys, prepend=-1) > 0
    last_bin_indices = (
        np.append(np.flatnonzero(is_first_bin), len(keys))[is_first_bin.cumsum()] - 1
    )
    cumulative_sums = sums.cumsum(axis=1)
    right = cumulative_sums.take(last_bin_indices, axis=1) - cumulative_sums + sums
    left = totals.take(nodes, axis=1) - right
    is_valid = np.minimum(left[0], right[0]) >= min_leaf_rows
    candidates = np.flatnonzero(
        is_valid
        if feature_mask is None
        else is_valid & feature_mask.ravel()[feature_keys]
    )

    (left_weight, left_sum), (right_weight, right_sum) = (
        weigh(s.take(candidates, axis=1), class_weights) for s in (left, right)
    )
    gains = (
        left_weight
        * right_weight
        * (
            (left_sum / left_weight - right_sum / right_weight)
            / (left_weight + right_weight)
        )
        ** 2
    )
    best_gain = np.zeros(totals.shape[1])
    np.maximum.at(best_gain, nodes[candidates], gains)
    tied = candidates[(gains > 0) & (gains == best_gain[nodes[candidates]])]
    best = tied[np.diff(nodes[tied], prepend=-1) > 0]

    cell = np.full(len(best_gain), -1, np.int32)
    cell[nodes[best]] = np.where(
        is_first_bin[best], feature_keys[best] * num_bins, keys[best - 1] + 1
    ) % (num_features * num_bins)
    children = np.stack([left[:, best], right[:, best]], axis=2).reshape(2, -1)
    return SimpleNamespace(sums=totals, cell=cell, gain=best_gain, children=children)


def build_leaf_level(level: SimpleNamespace) -> SimpleNamespace:
    """Build the final level of a tree, in which every child of `level` is a leaf."""
    sums = np.hstack([np.zeros((2, 1)), level.children])
    return SimpleNamespace(
        sums=sums, cell=np.full(sums.shape[1], -1), gain=np.zeros(sums.shape[1])
    )


def smaller_children(level: SimpleNamespace) -> np.ndarray:
    """Return the id of the child node with fewer rows for each split in the level."""
    left_counts, right_counts = level.children[0].reshape(-1, 2).T
    return 2 * np.arange(len(left_counts)) + 1 + (right_counts < left_counts)


def derive_sibling_histograms(
    small_histogram: tuple,
    level: SimpleNamespace,
    parent_histogram: tuple,
    num_cells: int,
) -> tuple:
    """Build the next level's histogram, deriving each larger child by subtracting its sibling from the parent.

    `small_histogram` covers the smaller children of `level` and is keyed by split index rather than node id.
    """
    (_, keys, sums), (_, parent_keys, parent_sums) = small_histogram, parent_histogram
    is_split = level.cell >= 0
    small_ids = smaller_children(level)
    nodes = parent_keys // num_cells
    active = np.flatnonzero(is_split.take(nodes))
    split_ids = (is_split.cumsum() - 1).take(nodes.take(active))
    cells = (parent_keys - nodes * num_cells).take(active)
    large_sums = parent_sums.take(active, axis=1)
    matched = (split_ids * num_cells + cells).searchsorted(keys)
    for large_values, small_values in zip(large_sums, sums):
        large_values[matched] -= small_values
    large_ids = np.where(small_ids % 2, small_ids + 1, small_ids - 1)
    nonempty = np.flatnonzero(large_sums[0] > 0)
    return merge(
        (
            build_leaf_level(level).sums,
            (large_ids.take(split_ids) * num_cells + cells).take(nonempty),
            large_sums.take(nonempty, axis=1),
        ),
        (
            0,
            small_ids.take(split_ids.take(matched)) * num_cells + cells.take(matched),
            sums,
        ),
    )


def count_next_level_nodes(split_cells: np.ndarray) -> int:
    return 1 + 2 * int(np.count_nonzero(split_cells >= 0))


def route_to_children(
    nodes: np.ndarray,
    split_cells: np.ndarray,
    rows: np.ndarray,
    cells: np.ndarray,
    num_bins: int,
) -> np.ndarray:
    """Return each row's node id on the next level. `rows` and `cells` must include the entries that decide a split."""
    is_split = split_cells >= 0
    child_ids = (
        np.where(is_split, 2 * is_split.cumsum() - 1, 0)
        .astype(np.min_scalar_type(count_next_level_nodes(split_cells)))
        .take(nodes)
    )
    threshold_cells = split_cells.take(nodes.take(rows))
    child_ids[
        rows[
            (cells >= threshold_cells)
            & (cells // num_bins == threshold_cells // num_bins)
        ]
    ] += 1
    return child_ids
