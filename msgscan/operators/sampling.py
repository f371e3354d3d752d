"""Seeded random splits, folds and samples of exact sizes.

Each row is ranked by a hash of the seed and its unique ID, so results are independent of row order and
partitioning. Within a stratum, splits are consecutive hash ranges whose boundaries are found in a few histogram
passes. Assigning splits is then a per-row comparison, so the rows themselves are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    shiftright,
    struct,
    when,
    xxhash64,
)

from msgscan.sources.tables import require_columns

SEED = 42
SPLITS = ("train", "validation", "test")
MAX_STRATA = 1_000
_HASH_BITS = 64
_BITS_PER_PASS = 10

type Stratum = str | None
type Sizes = Mapping[Stratum, int]
type Quotas = Mapping[Stratum, Mapping[str | int, int]]


def draw(row_id: str, seed: int) -> Column:
    """Return a seeded pseudorandom hash of the row ID. Distinct integer IDs never collide."""
    return xxhash64(lit(seed), row_id)


def uniform_sample(
    rows: DataFrame, row_id: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows without replacement, or return all rows if there are fewer."""
    return rows.orderBy(draw(row_id, seed), row_id).limit(size)


def split(
    rows: DataFrame,
    row_id: str,
    stratify_by: str | None = None,
    test_size: float | Fraction = 0.2,
    validation_size: float | Fraction = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: "train", "validation" or "test". Sizes are fractions of all rows; stratum proportions are preserved.

    Holdout set sizes are rounded up. A validation size of 0 gives a two-way split.
    """
    test_frac = Fraction(str(test_size))
    val_frac = Fraction(str(validation_size))
    if test_frac < 0 or val_frac < 0 or test_frac + val_frac >= 1:
        raise ValueError(
            "Test and validation sizes must not be negative, and must leave rows to train on"
        )

    def compute_quotas(sizes: Sizes) -> Quotas:
        n_test = _apportion(math.ceil(test_frac * sum(sizes.values())), sizes)
        remaining = {stratum: size - n_test[stratum] for stratum, size in sizes.items()}
        n_val = _apportion(
            math.ceil(val_frac / (1 - test_frac) * sum(remaining.values())), remaining
        )
        return {
            s: {
                "test": n_test[s],
                "validation": n_val[s],
                "train": remaining[s] - n_val[s],
            }
            for s in sizes
        }

    return rows.withColumn(
        "split",
        assign_stratified_splits(rows, row_id, stratify_by, compute_quotas, seed).cast(
            "string"
        ),
    )


def split_train_validation_test(
    rows: DataFrame, row_id: str, seed: int = SEED
) -> DataFrame:
    """Add `split` with a 5:1:1 train/validation/test ratio."""

    def compute_quotas(sizes: Sizes) -> Quotas:
        return {
            s: {"test": n // 7, "validation": n // 7, "train": n - 2 * (n // 7)}
            for s, n in sizes.items()
        }

    return rows.withColumn(
        "split",
        assign_stratified_splits(rows, row_id, None, compute_quotas, seed).cast(
            "string"
        ),
    )


def assign_folds(
    rows: DataFrame, row_id: str, stratify_by: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add `fold`. Fold sizes differ by at most one row, both within each stratum and overall."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def compute_quotas(sizes: Sizes) -> Quotas:
        offsets = accumulate(sizes.values(), initial=0)
        return {
            stratum: {
                fold: size // n_folds + ((fold - offset) % n_folds < size % n_folds)
                for fold in range(n_folds)
            }
            for (stratum, size), offset in zip(sizes.items(), offsets)
        }

    return rows.withColumn(
        "fold",
        assign_stratified_splits(rows, row_id, stratify_by, compute_quotas, seed).cast(
            "int"
        ),
    )


def resample_to_ratio(
    rows: DataFrame,
    row_id: str,
    label_column: str,
    spam_to_ham: tuple[int, int] = (3, 7),
    split_sizes: tuple[int, int, int] = (100_000, 20_000, 20_000),
    seed: int = SEED,
) -> DataFrame:
    """Sample train, validation and test sets with exactly the given class ratio.

    If a class has too few rows for `split_sizes`, all three sets are scaled down proportionally.
    """
    size_gcd = math.gcd(*split_sizes)
    split_ratio = dict(zip(SPLITS, (size // size_gcd for size in split_sizes)))
    class_ratio = dict(zip(("1", "0"), spam_to_ham))

    def compute_quotas(sizes: Sizes) -> Quotas:
        max_scales = (
            sizes.get(s, 0) // (weight * sum(split_ratio.values()))
            for s, weight in class_ratio.items()
        )
        scale = min(size_gcd // sum(spam_to_ham), *max_scales)
        return {
            s: {
                name: scale * weight * class_ratio.get(s, 0)
                for name, weight in split_ratio.items()
            }
            for s in sizes
        }

    split_df = rows.withColumn(
        "split",
        assign_stratified_splits(rows, row_id, label_column, compute_quotas, seed).cast(
            "string"
        ),
    )
    return split_df.filter(col("split").isNotNull())


def assign_stratified_splits(
    rows: DataFrame,
    row_id: str,
    stratify_by: str | None,
    compute_quotas: Callable[[Sizes], Quotas],
    seed: int,
) -> Column:
    """Return each row's split, or null if unassigned. `compute_quotas` maps stratum sizes to their split sizes."""
    require_columns(rows, row_id, *([stratify_by] if stratify_by else []))
    stratum = (col(stratify_by) if stratify_by else lit(None)).cast("string")
    row_hash = draw(row_id, seed)
    hashed_df = rows.select(stratum.alias("stratum"), row_hash.alias("draw"))

    histograms = _histograms(hashed_df, _HASH_BITS - _BITS_PER_PASS)
    sizes = {
        name: sum(histograms[name].values()) for name in sorted(histograms, key=repr)
    }
    boundaries = [
        _SplitBoundary(name, split_id, cumulative_count)
        for name, split_sizes in compute_quotas(sizes).items()
        for split_id, cumulative_count in zip(
            split_sizes, accumulate(split_sizes.values())
        )
        if split_sizes[split_id]
    ]
    _resolve_boundaries(boundaries, hashed_df, histograms)
    split_exprs = [
        when(stratum.eqNullSafe(b.stratum) & (row_hash <= b.high), lit(b.part))
        for b in boundaries
    ]
    return coalesce(*split_exprs, lit(None))


@dataclass
class _SplitBoundary:
    """A split's upper bound, located after the stratum's first `rows_left` rows in the hash range `low..high`."""

    stratum: Stratum
    part: str | int
    rows_left: int
    low: int = -(2 ** (_HASH_BITS - 1))
    high: int = 2 ** (_HASH_BITS - 1) - 1

    def narrow(self, histogram: Mapping[int, int], shift: int) -> bool:
        """Narrow the range to the bin containing the boundary, and return whether the split includes the whole bin."""
        for bin_index in sorted(
            idx for idx in histogram if self.low <= idx << shift <= self.high
        ):
            if self.rows_left <= histogram[bin_index]:
                self.low, self.high = bin_index << shift, ((bin_index + 1) << shift) - 1
                return self.rows_left == histogram[bin_index]
            self.rows_left -= histogram[bin_index]
        raise RuntimeError("The rows changed while they were being split")


def _resolve_boundaries(
    boundaries: list[_SplitBoundary],
    hashed_df: DataFrame,
    histograms: Mapping[Stratum, Mapping[int, int]],
) -> None:
    shift = _HASH_BITS - _BITS_PER_PASS
    while boundaries := [
        b for b in boundaries if not b.narrow(histograms[b.stratum], shift)
    ]:
        if shift == 0:
            raise ValueError("Row ids must be unique to split the rows exactly")
        shift = max(shift - _BITS_PER_PASS, 0)
        predicates = (
            col("stratum").eqNullSafe(b.stratum) & col("draw").between(b.low, b.high)
            for b in boundaries
        )
        histograms = _histograms(hashed_df.filter(reduce(or_, predicates)), shift)


def _histograms(hashed_df: DataFrame, shift: int) -> dict[Stratum, dict[int, int]]:
    bin_counts = hashed_df.groupBy(
        "stratum", shiftright("draw", shift).alias("bin_no")
    ).count()
    per_stratum = bin_counts.groupBy("stratum").agg(
        map_from_entries(collect_list(struct("bin_no", "count")))
    )
    histogram_rows = per_stratum.limit(MAX_STRATA + 1).collect()
    if len(histogram_rows) > MAX_STRATA:
        raise ValueError(
            f"A column to stratify by must hold classes, at most {MAX_STRATA} of them"
        )
    return defaultdict(dict, histogram_rows)


def _apportion(sample_size: int, sizes: Sizes) -> dict[Stratum, int]:
    """Allocate `sample_size` rows across strata in proportion to their sizes, using the largest remainder method."""
    total_rows = sum(sizes.values()) or 1
    allocations = {
        stratum: sample_size * size // total_rows for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda stratum: -(sample_size * sizes[stratum] % total_rows)
    )
    for stratum in by_remainder[: sample_size - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations
