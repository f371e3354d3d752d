"""Per-group operations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from msgscan.functions.stats import or_zero
from msgscan.session import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, sorted ascending by `order_by`.

    Adds `<name>_before` for `sum_columns` (0 for the first row) and `max_columns` (null for the first row), and
    `<name>_total`, the sum over the whole group, for `sum_columns`.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, regardless of
    group boundaries. Each partition computes a local window and combines it with the preceding partitions' aggregates.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_piece", struct("_range", *group_by))

    group_window = Window.partitionBy(*(col("_piece")[name] for name in group_by))
    preceding_partitions = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        partitioned.groupBy("_piece")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(F.max(name).alias(name) for name in max_columns),
        )
        .select(
            "_piece",
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
                for name in sum_columns
            ),
            *(
                F.max(name).over(preceding_partitions).alias(f"_carried_{name}")
                for name in max_columns
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = {
        name: or_zero(f"_carried_{name}") + or_zero(F.sum(name).over(preceding_rows))
        for name in sum_columns
    }
    running |= {
        name: greatest(f"_carried_{name}", F.max(name).over(preceding_rows))
        for name in max_columns
    }
    return partitioned.join(partition_offsets, "_piece").select(
        *df.columns,
        *(expr.alias(f"{name}_before") for name, expr in running.items()),
        *(f"{name}_total" for name in sum_columns),
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str, descending: bool = False
) -> DataFrame:
    """Add global 1-based row numbers by `order_by`, without moving all rows to a single partition."""
    running_counts = with_running_aggregates(
        df.withColumn("_rows", lit(1)), [], order_by, ["_rows"]
    )
    row_number = (
        col("_rows_total") - col("_rows_before")
        if descending
        else col("_rows_before") + 1
    )
    return running_counts.select(row_number.alias(output_column), *df.columns)


def top_n(df: DataFrame, order_by: Sequence, n: int, rank_column: str) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered from 1. Each partition emits only its local top `n`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, for any number of distinct non-null values.

    `quantiles` maps output column names to probabilities.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias("n"))
    )
    running_counts = with_running_aggregates(counts, group_by, [column], ["n"])

    def interpolate_quantile(q: float):
        position = (col("n_total") - 1) * q
        lower = F.max(when(col("n_before") <= floor(position), col(column)))
        upper = F.max(when(col("n_before") <= ceil(position), col(column)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return running_counts.groupBy(*group_by).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
