"""A random forest whose training cost scales with the number of nonzero features rather than the vocabulary size.

Each level is one Spark job: tasks build histograms by node and cell (feature bin), and a shuffle by tree merges them
and selects the splits. Every tree samples from the full dataset. Only the splits are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from msgscan.models import sparse_rows
from msgscan.models.sparse_rows import make_rng, uniform_by_id
from msgscan.models.tree_files import as_model, build_node_table
from msgscan.models.tree_splits import (
    find_best_splits,
    route_to_children,
    build_leaf_level,
    merge,
    count_next_level_nodes,
    weigh,
)

_DRAW_BITS = 4
_MAX_DRAWS = 2**_DRAW_BITS - 1
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(draws) for draws in range(_MAX_DRAWS)]
)


class SparseForestClassifier(RandomForestClassifier):
    """Fits the output of `prepare_training_data` with per-class weights and sqrt(features) candidates per node."""

    def _fit(self, df: DataFrame) -> RandomForestClassificationModel:
        if sparse_rows.fits_mllib_trees(df):
            return super()._fit(df)
        return self._fit_sparse(df, [0, self.getNumTrees()])[0]

    def fit_in_parts(
        self, df: DataFrame, boundaries: Sequence[int]
    ) -> list[RandomForestClassificationModel]:
        """Fit a forest as one model per range of trees between consecutive `boundaries`, which must start at 0."""
        if not sparse_rows.fits_mllib_trees(df):
            return self._fit_sparse(df, boundaries)
        return [
            self.fit(
                df, {self.numTrees: end - start, self.seed: self.getSeed() + start}
            )
            for start, end in pairwise(boundaries)
        ]

    def _fit_sparse(
        self, df: DataFrame, boundaries: Sequence[int]
    ) -> list[RandomForestClassificationModel]:
        weight_by_label = dict(df.groupBy("label").max(self.getWeightCol()).collect())
        ham_weight, spam_weight = weights = weight_by_label.get(
            0, 1.0
        ), weight_by_label.get(1, 1.0)
        thresholds = sparse_rows.thresholds(df, self.getMaxBins())
        unpruned_trees = self._grow(
            sparse_rows.build_blocks(df, thresholds),
            thresholds.shape,
            weights,
            boundaries[-1],
        )
        trees = [
            build_node_table(_prune_tree(levels, weights), thresholds)
            for levels in unpruned_trees
        ]

        ham_sql = f"({ham_weight!r}D * (n - total))"
        spam_sql = f"({spam_weight!r}D * total)"
        stats_sql = f"""
            double({spam_sql} > {ham_sql}) AS prediction,
            coalesce(try_divide(2 * {ham_sql} * {spam_sql}, pow({ham_sql} + {spam_sql}, 2)), 0) AS impurity,
            array({ham_sql}, {spam_sql}) AS impurityStats"""
        build_model = partial(
            as_model, df.sparkSession, RandomForestClassificationModel
        )
        return [
            build_model(
                self.copy({self.numTrees: len(chunk)}),
                chunk,
                [1.0] * len(chunk),
                len(thresholds),
                stats_sql,
            )
            for chunk in (trees[start:end] for start, end in pairwise(boundaries))
        ]

    def _grow(
        self,
        blocks: RDD,
        shape: tuple[int, int],
        weights: tuple[float, float],
        tree_count: int,
    ) -> list[list[SimpleNamespace]]:
        seed = self.getSeed()
        min_leaf_rows = self.getMinInstancesPerNode()

        def choose_splits(
            known_totals: Sequence, group: tuple[int, Iterable[tuple]]
        ) -> tuple[int, SimpleNamespace]:
            tree_id, histograms = group
            totals, keys, sums = merge(*histograms)
            return tree_id, find_best_splits(
                (totals + known_totals[tree_id], keys, sums),
                shape,
                min_leaf_rows,
                weights,
            )

        trees = [[] for _ in range(tree_count)]
        num_reducers = min(len(trees), math.ceil(blocks.getNumPartitions() / 4))
        blocks = blocks.map(
            partial(_draw_bootstrap_samples, tree_count, self.getBootstrap(), seed)
        )
        cached_rdds = []
        try:
            for depth in range(self.getMaxDepth()):
                blocks = blocks.map(partial(_with_split_candidates, shape, seed, depth))
                # Blocks are already serialized and only cached for one level, so compression isn't worth the cost.
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                node_totals = [
                    build_leaf_level(levels[-1]).sums if levels else 0
                    for levels in trees
                ]
                histograms_by_tree = blocks.flatMap(
                    partial(_compute_histograms, shape)
                ).groupByKey(num_reducers)
                levels = histograms_by_tree.map(
                    partial(choose_splits, node_totals)
                ).collect()
                if depth:
                    cached_rdds.pop(0).unpersist()
                for tree_id, level in levels:
                    trees[tree_id].append(level)
                splits = {
                    tree_id: level.cell
                    for tree_id, level in levels
                    if level.children.size
                }
                if not splits:
                    break
                blocks = blocks.map(
                    partial(_route_block_rows, shape, blocks.context.broadcast(splits))
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return [[*levels, build_leaf_level(levels[-1])] for levels in trees]


def _draw_bootstrap_samples(
    trees: int, bootstrap: bool, seed: int, block: SimpleNamespace
) -> SimpleNamespace:
    """Assign each row a sample count per tree: Poisson(1) when bootstrapping, otherwise 1."""
    block.trees = {}
    for tree_id in range(trees):
        counts = (
            _POISSON_CDF.searchsorted(uniform_by_id(block.ids, seed, tree_id))
            if bootstrap
            else np.ones_like(block.ids)
        )
        block.trees[tree_id] = SimpleNamespace(
            draws=counts.astype(np.uint8), nodes=(counts > 0).astype(np.uint8), size=2
        )
    return block


def _with_split_candidates(
    shape: tuple[int, int], seed: int, depth: int, block: SimpleNamespace
) -> SimpleNamespace:
    """Set each tree's `rows` and `cells` to the entries that are split candidates for their row's node.

    Each level randomly partitions the features into subsets of at least sqrt(features), and each node samples one
    subset. All trees can then share one index keyed by row and subset, with a single lookup per row.
    """
    num_features, num_bins = shape
    num_subsets = num_features // math.ceil(math.sqrt(num_features))
    subset_ids = np.repeat(
        make_rng(seed, depth, 0).permutation(num_features) % num_subsets, num_bins
    )
    subset_ids = subset_ids.astype(np.min_scalar_type(num_subsets)).take(block.cells)
    order = np.argsort(subset_ids, kind="stable")
    sorted_rows = block.rows.take(order)
    sorted_cells = block.cells.take(order)
    index_keys = subset_ids.take(order).astype(np.int64) * len(block.ids) + sorted_rows
    last_indices = np.flatnonzero(np.diff(index_keys, append=-1) != 0)
    sizes = np.zeros(
        num_subsets * len(block.ids),
        np.min_scalar_type(num_features // num_subsets + 1),
    )
    ends = np.empty(len(sizes), np.int32)
    sizes[index_keys[last_indices]], ends[index_keys[last_indices]] = (
        np.diff(last_indices, prepend=-1),
        last_indices + 1,
    )
    for tree_id, tree in block.trees.items():
        subset_offsets = make_rng(seed, depth, tree_id + 1).integers(
            num_subsets, size=tree.size
        ) * len(block.ids)
        active_rows = np.flatnonzero(tree.nodes > 0)
        lookup_keys = subset_offsets.take(tree.nodes.take(active_rows)) + active_rows
        lookup_keys = lookup_keys.compress(sizes.take(lookup_keys) > 0)
        counts = sizes.take(lookup_keys).astype(np.int64)
        entries = np.repeat(
            ends.take(lookup_keys) - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        tree.rows, tree.cells = sorted_rows.take(entries), sorted_cells.take(entries)
    return block


def _compute_histograms(
    shape: tuple[int, int], block: SimpleNamespace
) -> Iterator[tuple[int, tuple]]:
    """Yield each tree's histogram. Only root totals are computed, as other nodes get theirs from the parent split."""
    for tree_id, tree in block.trees.items():
        totals = 0
        if tree.size == 2:
            totals = np.array(
                [[0, tree.draws.sum()], [0, (tree.draws * block.labels).sum()]], float
            )
        rows = tree.rows.astype(np.intp)
        # Bit-pack the key, label and sample count into one integer so a single sort orders all three.
        packed_dtype = np.promote_types(
            np.uint32,
            np.min_scalar_type((2 * tree.size * math.prod(shape)) << _DRAW_BITS),
        )
        keys = (
            tree.nodes.take(rows).astype(packed_dtype) * math.prod(shape) + tree.cells
        )
        packed = np.sort(
            (2 * keys + block.labels.take(rows)) << _DRAW_BITS | tree.draws.take(rows)
        )
        keys, labels, counts = (
            packed >> (_DRAW_BITS + 1),
            (packed >> _DRAW_BITS) & 1,
            packed & _MAX_DRAWS,
        )
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        histogram = keys.take(starts), np.array(
            [np.add.reduceat(values, starts) for values in (counts, counts * labels)]
        )
        yield tree_id, (
            totals,
            *(
                array.astype(np.min_scalar_type(int(array.max(initial=0))))
                for array in histogram
            ),
        )


def _route_block_rows(
    shape: tuple[int, int], splits: Broadcast, block: SimpleNamespace
) -> SimpleNamespace:
    block.trees = {tree_id: block.trees[tree_id] for tree_id in splits.value}
    for tree_id, tree in block.trees.items():
        tree.nodes = route_to_children(
            tree.nodes, splits.value[tree_id], tree.rows, tree.cells, shape[1]
        )
        tree.size = count_next_level_nodes(splits.value[tree_id])
    return block


def _prune_tree(
    levels: Sequence[SimpleNamespace], weights: tuple[float, float]
) -> list[SimpleNamespace]:
    """Collapse subtrees whose leaves all predict the same class, as MLlib does, and rescale gains to Gini impurity."""
    split_masks, class_bits = [], np.zeros(1, int)
    for level in reversed(levels):
        total_weight, spam_weight = weigh(level.sums, weights)
        child_bits = class_bits
        class_bits = np.where(2 * spam_weight > total_weight, 0b10, 0b01)
        class_bits[level.cell >= 0] = child_bits[1::2] | child_bits[2::2]
        split_masks.append(class_bits == 0b11)

    pruned, keep_mask = [], np.ones(2, bool)
    for level, split_mask in zip(levels, reversed(split_masks)):
        cell = np.where(split_mask, level.cell, -1)
        pruned.append(
            SimpleNamespace(
                sums=level.sums[:, keep_mask],
                cell=cell[keep_mask],
                gain=2 * level.gain[keep_mask],
            )
        )
        keep_mask = np.append(True, np.repeat(split_mask[level.cell >= 0], 2))
    return pruned
