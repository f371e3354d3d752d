"""Message profiling: size statistics, pattern matches, histograms and box plots.

Lengths and word counts are low-cardinality integers. Rows are first aggregated into a small frequency table,
from which every statistic is computed exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from msgscan.functions import stats, text
from msgscan.sources.tables import require_columns

PATTERNS = {"url": text.URL, "phone": text.PHONE, "email": text.EMAIL_ADDRESS}
LENGTH_QUANTILES = {
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q90": 0.9,
    "q95": 0.95,
    "q99": 0.99,
}
HISTOGRAM_BINS = 50
WHISKER_IQR_MULTIPLIER = 1.5


def size_frequencies(
    messages: DataFrame, text_column: str, label_column: str | None = None
) -> DataFrame:
    """Count messages and pattern matches per label, length and word count. Both sizes are null for null text."""
    require_columns(messages, text_column)
    message = col(text_column).cast("string")
    return messages.groupBy(
        (col(label_column) if label_column else lit(None))
        .cast("string")
        .alias("label"),
        F.length(message).alias("length"),
        text.word_count(message).alias("words"),
    ).agg(
        count("*").alias("n"),
        *(
            count_if(message.rlike(pattern)).alias(f"{name}_count")
            for name, pattern in PATTERNS.items()
        ),
    )


def profile(frequencies: DataFrame) -> DataFrame:
    """Compute size statistics and pattern match ratios from `size_frequencies`, overall and per label."""
    agg_exprs = [
        stats.total("n").alias("n"),
        stats.total("n", col("length").isNull()).alias("null_count"),
        stats.total("n", col("length") == 0).alias("empty_count"),
        *stats.frequency_summary("length", "len"),
        stats.frequency_quantile("length", 0.5).alias("len_median"),
        *stats.frequency_summary("words", "words"),
        stats.frequency_quantile("words", 0.5).alias("words_median"),
        *(stats.total(f"{name}_count").alias(f"{name}_count") for name in PATTERNS),
    ]
    profile_df = aggregate_with_overall(
        frequencies.withColumnRenamed("label", "scope"), "scope", agg_exprs
    )
    return profile_df.select(
        "scope",
        "n",
        stats.ratio("n", frequencies.agg(F.sum("n")).scalar()).alias("share"),
        *profile_df.columns[2:],
        *(
            stats.ratio(f"{name}_count", "n").alias(f"{name}_ratio")
            for name in PATTERNS
        ),
    )


def nest_profile(profile_df: DataFrame) -> DataFrame:
    """Nest related metrics from `profile` into structs for document output."""

    def build_struct(prefix: str, *names: str) -> Column:
        return struct(*(col(f"{prefix}_{name}").alias(name) for name in names))

    stat_names = ("mean", "std", "min", "max", "median")
    return profile_df.select(
        "scope",
        "n",
        "share",
        "null_count",
        "empty_count",
        build_struct("len", *stat_names).alias("text_length"),
        build_struct("words", *stat_names).alias("word_count"),
        struct(
            *(build_struct(name, "count", "ratio").alias(name) for name in PATTERNS)
        ).alias("patterns"),
    )


def aggregate_with_overall(
    counts: DataFrame, group_column: str, agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate counts per non-null group and add an overall row, which is present even for empty input."""
    per_group = (
        counts.filter(col(group_column).isNotNull())
        .groupBy(group_column)
        .agg(*agg_exprs)
    )
    return counts.agg(lit(stats.ALL).alias(group_column), *agg_exprs).unionByName(
        per_group
    )


def length_summary(lengths: DataFrame) -> DataFrame:
    """Return one row of summary statistics and quantiles for the `length` column."""
    frequencies = lengths.groupBy("length").agg(count("*").alias("n"))
    return frequencies.agg(
        stats.total("n").alias("n"),
        *stats.frequency_summary("length", "len"),
        *(
            stats.frequency_quantile("length", quantile).alias(name)
            for name, quantile in LENGTH_QUANTILES.items()
        ),
    )


def histograms(frequencies: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width histograms of length and word count, including empty bins. The last bin is right-inclusive."""
    sizes = frequencies.filter(col("length").isNotNull()).unpivot(
        "n", ["length", "words"], "measure", "size"
    )
    measure_window = Window.partitionBy("measure")
    size = col("size").cast("long")
    low = col("low")
    high = col("high")
    bin_index = when(low == high, bins // 2).otherwise(
        least(call_function("div", (size - low) * bins, high - low), lit(bins - 1))
    )
    non_empty_bins = (
        sizes.groupBy("measure", "size")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "low": F.min(size).over(measure_window),
                "high": F.max(size).over(measure_window),
            }
        )
        .groupBy("measure", "low", "high", bin_index.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("n"))
        .groupBy("measure", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "n"))).alias("counts"))
    )
    padding = when(low == high, 0.5).otherwise(0.0)
    start = low - padding
    span = high - low + 2 * padding
    return non_empty_bins.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        "measure",
        "bin_no",
        (start + col("bin_no") * span / bins).alias("bin_start"),
        (start + (col("bin_no") + 1) * span / bins).alias("bin_end"),
        stats.or_zero(try_element_at("counts", col("bin_no"))).alias("n"),
    )


def length_boxplots(frequencies: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per label from the counts `n` per `label` and `length`."""
    length = col("length")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = {
        name: stats.frequency_quantile("length", quantile).over(
            Window.partitionBy("label")
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items()
    }
    is_low_outlier = length < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = length > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        frequencies.dropna(subset=["label", "length"])
        .groupBy("label", "length")
        .agg(F.sum("n").alias("n"))
        .withColumns(quartiles)
        .groupBy("label", *quartiles)
        .agg(
            F.sum("n").alias("n"),
            least(F.min(when(~is_low_outlier, length)), q1).alias("whisker_low"),
            greatest(F.max(when(~is_high_outlier, length)), q3).alias("whisker_high"),
            stats.total("n", is_low_outlier).alias("outliers_low"),
            stats.total("n", is_high_outlier).alias("outliers_high"),
        )
        .select(
            "label",
            "n",
            "whisker_low",
            *quartiles,
            "whisker_high",
            "outliers_low",
            "outliers_high",
        )
    )
