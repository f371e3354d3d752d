"""Gradient boosting of many hyperparameter trials on the same data, batched so one Spark job grows a level per trial.

Features are binned once. Tasks compute histograms for every trial, and a shuffle by trial merges them and selects the
splits. Validation rows pass through the trees but are never sampled for training, so they need no extra scoring pass.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import copy
from functools import partial, reduce
from itertools import batched
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from msgscan.models import sparse_boosting, sparse_rows
from msgscan.models.sparse_boosting import SparseBoostedClassifier
from msgscan.models.tree_splits import build_leaf_level
from msgscan.session import materialize, run_concurrently

# Each running trial caches 17 bytes per row on the executors.
_TRIALS_PER_JOB = 25
_MAX_CONCURRENT_JOBS = 2

type Learners = Mapping[int, SparseBoostedClassifier]


def score_trials(
    learners: Sequence[SparseBoostedClassifier],
    trees: int,
    train_df: DataFrame,
    validation_df: DataFrame,
) -> DataFrame:
    """Fit `trees` trees per learner and return `trial`, `truth` and `score` for each validation row.

    `train_df` comes from `prepare_training_data`, and `validation_df` has `is_spam` and `features` columns.
    All learners must use the same `maxBins`.
    """
    thresholds = sparse_rows.thresholds(
        train_df, *{learner.getMaxBins() for learner in learners}
    )
    combined_df = train_df.selectExpr(
        "row_id", "label", "features", "false AS held_out"
    ).unionByName(
        validation_df.selectExpr(
            "double(is_spam) AS label", "features", "true AS held_out"
        ),
        allowMissingColumns=True,
    )
    blocks = sparse_rows.build_blocks(combined_df, thresholds, "held_out").map(
        sparse_boosting.indexed
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.count()
        batches = map(dict, batched(enumerate(learners), _TRIALS_PER_JOB))
        boost = partial(_run_boosting, blocks, thresholds.shape, trees)
        return reduce(
            DataFrame.union,
            run_concurrently(
                train_df.sparkSession, boost, batches, _MAX_CONCURRENT_JOBS
            ),
        )
    finally:
        blocks.unpersist()


def _run_boosting(
    blocks: RDD, shape: tuple[int, int], trees: int, learners: Learners
) -> DataFrame:
    trials, cached_rdds = list(learners), []
    # Shallow copies let all trials share a block's feature arrays.
    states = blocks.map(lambda block: {trial: copy(block) for trial in trials})
    try:
        for tree_id in range(trees):
            states = states.map(
                partial(
                    _apply_trial_steps,
                    {i: learner.draw_step(tree_id) for i, learner in learners.items()},
                )
            )
            cached_rdds.append(states.persist(StorageLevel.MEMORY_AND_DISK))
            sparse_boosting.checkpoint_if_due(states, tree_id)
            new_trees = _grow(states, shape, learners, tree_id)
            if tree_id:
                cached_rdds.pop(0).unpersist()
            steps = {
                i: learner.advance_step(shape, new_trees[i], tree_id)
                for i, learner in learners.items()
            }
            states = states.map(partial(_apply_trial_steps, steps))
        scored_df = states.flatMap(_outcomes).toDF(
            "trial int, truth array<int>, score array<double>"
        )
        return materialize(
            scored_df.select("trial", inline(arrays_zip("truth", "score")))
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow(
    states: RDD, shape: tuple[int, int], learners: Learners, tree_id: int
) -> dict[int, list[SimpleNamespace]]:
    """Grow the next tree for each trial. A level's histograms stay cached until the next level has used them."""
    trees = {trial: [] for trial in learners}
    cached_rdds = []
    num_reducers = min(len(learners), states.getNumPartitions())
    try:
        while active_trees := {
            i: levels for i, levels in trees.items() if learners[i].can_deepen(levels)
        }:
            hist_steps = {
                i: partial(sparse_boosting.histogram, shape, tuple(levels))
                for i, levels in active_trees.items()
            }
            histograms = states.map(partial(_apply_trial_steps, hist_steps)).flatMap(
                lambda by_trial: by_trial.items()
            )
            partials = histograms.mapValues(lambda histogram: (None, histogram))
            if cached_rdds:
                partials = partials.partitionBy(num_reducers).union(cached_rdds[0])
            steps = {
                i: learners[i].split_step(shape, len(levels), tree_id)
                for i, levels in active_trees.items()
            }
            splits = partials.groupByKey(num_reducers).flatMap(
                partial(_choose_trial_splits, steps), preservesPartitioning=True
            )
            cached_rdds.append(splits.persist(StorageLevel.MEMORY_AND_DISK))
            for trial, level in splits.mapValues(lambda result: result[0]).collect():
                trees[trial].append(level)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return {
        trial: [*levels, build_leaf_level(levels[-1])]
        for trial, levels in trees.items()
    }


def _apply_trial_steps(
    steps: Mapping[int, Callable], blocks: Mapping[int, SimpleNamespace]
) -> dict:
    return {trial: step(blocks[trial]) for trial, step in steps.items()}


def _choose_trial_splits(
    steps: Mapping[int, Callable], group: tuple[int, Iterable[tuple]]
) -> Iterator[tuple[int, tuple]]:
    """Select a trial's splits from the per-task histograms plus the parent level and its histogram, if any."""
    trial, partials = group
    if trial in steps:
        parent = next((entry for entry in partials if entry[0] is not None), None)
        yield trial, steps[trial](
            parent, *(histogram for level, histogram in partials if level is None)
        )


def _outcomes(blocks: Mapping[int, SimpleNamespace]) -> Iterator[tuple]:
    for trial, block in blocks.items():
        scores = 1 - 1 / (1 + np.exp(2 * block.margins[block.held_out]))
        yield trial, block.labels[block.held_out].tolist(), scores.tolist()
