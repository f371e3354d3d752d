"""Ratios, classification metrics and frequency-table statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

ALL = "(all)"
UNKNOWN = "(unknown)"
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
QUALITY_METRICS = ("accuracy", "precision", "recall", "f1")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(ratio(numerator, denominator), lit(0.0))


def or_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0))


def or_unknown(name: Column | str) -> Column:
    return coalesce(name, lit(UNKNOWN))


def total(count: Column | str, condition: Column | None = None) -> Column:
    """Sum a count column, optionally only over rows matching `condition`; 0 if there are none."""
    count = col(count) if isinstance(count, str) else count
    return or_zero(F.sum(count if condition is None else when(condition, count)))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_valid_score(score_col: str) -> Column:
    """Check whether a score is in [0, 1]. Null and NaN do not pass."""
    return col(score_col).between(0.0, 1.0)


def is_label(label_col: str) -> Column:
    return col(label_col).isin(0, 1)


def is_valid_duration(duration_col: str) -> Column:
    """Check whether a duration is finite and non-negative."""
    return (col(duration_col) >= 0) & (col(duration_col) < float("inf"))


def explode_with_overall_group(group_col: Column | str) -> Column:
    """Emit each row once with its group key, if non-null, and once with a null key for the overall total."""
    return explode(array_distinct(array(group_col, lit(None))))


def label_overall_group(group_col: str) -> Column:
    """Replace the null group key from `explode_with_overall_group` with its display name."""
    return coalesce(col(group_col).cast("string"), lit(ALL))


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the confusion matrix aggregates tp, fp, fn and tn for two boolean columns."""
    conditions = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def quality_metrics() -> dict[str, Column]:
    """Compute classification metrics from the tp, fp, fn and tn columns. A zero denominator yields 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
    }


def frequency_quantile(value_col: str, quantile: float, count_col: str = "n") -> Column:
    """Compute the exact, interpolated quantile from a frequency table of integer values."""
    return percentile(value_col, quantile, col(count_col))


def frequency_summary(
    value_col: str, prefix: str, count_col: str = "n"
) -> list[Column]:
    """Compute the mean, sample standard deviation, minimum and maximum from a frequency table of integer values.

    The moments are summed as decimals to avoid catastrophic cancellation in the variance.
    """
    value = col(value_col).cast("decimal(12,0)")
    n = F.sum(when(value.isNotNull(), col(count_col))).cast("decimal(19,0)")
    sum_values = F.sum(value * col(count_col))
    sum_squares = F.sum(value * value * col(count_col))
    variance = ratio(
        (n * sum_squares - sum_values * sum_values).cast("double"),
        (n * (n - 1)).cast("double"),
    )
    return [
        ratio(sum_values.cast("double"), n.cast("double")).alias(f"{prefix}_mean"),
        sqrt(variance).alias(f"{prefix}_std"),
        F.min(value_col).alias(f"{prefix}_min"),
        F.max(value_col).alias(f"{prefix}_max"),
    ]
