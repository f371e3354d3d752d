"""Sparse blocks of binned training data, for datasets too large for MLlib's tree learners.

MLlib densifies every row to four bytes per feature: 20 KB for a message that contains 20 of 5,000 terms.
"""

import math
import pickle
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lag,
    lit,
    log2,
    row_number,
    sequence,
    size,
    sort_array,
    unwrap_udt,
    when,
    xxhash64,
)

MOST_UNPACKED_BYTES = 100_000_000
_FEWEST_ROWS_PER_BLOCK = 40_000
_MAX_ROWS_PER_BLOCK = 80_000
_SIGNIFICANT_BITS = 6


def fits_mllib_trees(rows: DataFrame) -> bool:
    """Return whether the densified data is small enough for MLlib's built-in tree learners."""
    return 4 * rows.count() * width(rows) <= MOST_UNPACKED_BYTES


def thresholds(rows: DataFrame, bins: int) -> np.ndarray:
    """Compute `bins - 1` ascending split thresholds per feature from all rows, padded with infinity.

    The first threshold separates zero from the non-zero values, and the rest divide those into equal-frequency bins.
    """
    # The bucket count is bounded by the features, so partial aggregation only helps tasks with far more entries than that.
    coalesced = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    entries = coalesced.select(
        inline(arrays_zip(*_vector_indices_and_values())).alias("feature", "value")
    ).filter("value != 0")
    step = F.pow(2, floor(log2("value")) - (_SIGNIFICANT_BITS - 1))
    buckets = entries.groupBy(
        "feature", (floor(col("value") / step) * step).alias("span")
    ).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("span")
    quantile_bin = floor(
        (F.sum("n").over(ordered_window) - col("n"))
        * (bins - 1)
        / F.sum("n").over(feature_window)
    )
    bin_index = when(
        count("*").over(feature_window) < bins, row_number().over(ordered_window)
    ).otherwise(quantile_bin)
    threshold = (lag("high", default=0.0).over(ordered_window) + col("low")) / 2
    candidates = buckets.select(
        "feature", bin_index.alias("place"), threshold.alias("cut")
    )
    bin_edges = candidates.groupBy("feature", "place").agg(F.min("cut").alias("cut"))

    split_thresholds = np.full((width(rows), bins - 1), np.inf)
    for feature_index, edges in (
        bin_edges.groupBy("feature").agg(sort_array(collect_list("cut"))).collect()
    ):
        split_thresholds[feature_index, : len(edges)] = edges
    if not (split_thresholds > 0).all():
        raise ValueError("Sparse features must be numbers that are not negative")
    return split_thresholds


def build_blocks(
    rows: DataFrame, split_thresholds: np.ndarray, held_out: str | None = None
) -> RDD:
    """Build one block per partition: `ids`, `labels` and `held_out` per row, and `rows` and `cells` per non-zero value."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        ids, labels, is_held_out, indices, values = pa.Table.from_batches(
            batches
        ).columns
        row_indices = np.repeat(
            np.arange(len(ids)), pc.list_value_length(values).to_numpy()
        )
        features, values = (
            pc.list_flatten(indices).to_numpy(),
            pc.list_flatten(values).to_numpy(),
        )
        cells = features * split_thresholds.shape[1] + sum(
            values > edges.take(features) for edges in split_thresholds.T[1:]
        )
        block = SimpleNamespace(
            ids=ids.to_numpy().view(np.uint64),
            labels=labels.to_numpy().astype(np.uint8),
            held_out=is_held_out.to_numpy(),
            rows=row_indices[values > 0].astype(np.min_scalar_type(len(ids))),
            cells=cells[values > 0].astype(np.min_scalar_type(split_thresholds.size)),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})

    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / (cores * _MAX_ROWS_PER_BLOCK))
    num_partitions = min(
        tasks_per_core * cores, math.ceil(row_count / _FEWEST_ROWS_PER_BLOCK)
    )
    columns = (
        xxhash64("row_id"),
        "label",
        held_out or lit(False),
        *_vector_indices_and_values(),
    )
    repartitioned = (
        rows.select(*columns)
        .toDF("id", "label", "held_out", "indices", "values")
        .repartition(num_partitions)
    )
    return repartitioned.mapInArrow(serialize_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def uniform_by_id(ids: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each row id to a uniform value in [0, 1) that depends only on the id and seeds, not on partitioning."""
    hashes = ids ^ make_rng(*seeds).integers(2**64, dtype=np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return (hashes >> np.uint64(11)) / 2**53


def make_rng(*seeds: int) -> np.random.Generator:
    return np.random.default_rng([len(seeds), *(seed % 2**64 for seed in seeds)])


def width(rows: DataFrame) -> int:
    first_row = rows.select("features").first()
    return len(first_row.features) if first_row else 0


def _vector_indices_and_values() -> tuple[Column, Column]:
    """Return the indices and values stored in a sparse or dense `features` vector."""
    vector = unwrap_udt("features")
    return (
        coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1)),
        vector["values"],
    )
