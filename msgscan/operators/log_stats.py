"""Queries and reports over the detection log. A detection is a row where `is_spam` is true."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    struct,
    substring_index,
    timestamp_seconds,
    trunc,
    when,
    xxhash64,
    zip_with,
)

from msgscan.functions import stats, times
from msgscan.operators.grouping import exact_quantiles, top_n, with_row_numbers
from msgscan.operators.joins import lookup_join
from msgscan.operators.screening import BLOCKED
from msgscan.session import materialize

LATENCY_TARGET_SECONDS = 0.01
DRIFT_ALERT = 0.25
_SCORE_BANDS = 10
# The 99th percentile of the chi-squared distribution with nine degrees of freedom (number of score bins minus one).
_DRIFT_CHI2_CRITICAL_VALUE = 21.67
_SHALLOW_PAGE_ROWS = 100_000
_QUANTILE_ACCURACY = 20_000
_SKETCH_SIZE_LOG2 = 13


def decision_counts() -> list[Column]:
    """Return the aggregate expressions for `checked`, `detections` and `blocked`."""
    return [
        count("*").alias("checked"),
        count_if("is_spam").alias("detections"),
        count_if(col("action_taken") == BLOCKED).alias("blocked"),
    ]


def search(
    log_df: DataFrame,
    first: date | None,
    last: date | None,
    is_spam: bool | None,
    page: int,
    limit: int,
) -> DataFrame:
    """Return one page of matching rows, oldest first, with row numbers and the total match count."""
    if page < 1 or limit < 1:
        raise ValueError("Page and limit count from 1")
    output_cols = [
        "detected_at",
        "sender",
        "recipient",
        "message_type",
        "is_spam",
        "spam_score",
        "action_taken",
    ]
    filtered_df = log_df.filter(times.within_days("detected_at", first, last)).select(
        "log_id", *output_cols
    )
    if is_spam is not None:
        filtered_df = filtered_df.filter(col("is_spam") == is_spam)

    sort_cols = ["detected_at", "log_id"]
    end_row = page * limit
    if end_row <= _SHALLOW_PAGE_ROWS:
        numbered_df = top_n(filtered_df, sort_cols, end_row, "row_no")
    else:
        numbered_df = with_row_numbers(filtered_df, sort_cols, "row_no")
    return numbered_df.filter(
        col("row_no").between(end_row - limit + 1, end_row)
    ).select(
        "log_id",
        col("row_no").cast("long"),
        filtered_df.agg(count("*")).scalar().alias("total"),
        *output_cols,
    )


def period_report(log_df: DataFrame) -> DataFrame:
    """Aggregate detections by day, week and month, with one row per spam type and a total row for each period."""
    is_spam = col("is_spam")
    daily_counts = log_df.groupBy(
        times.day_of("detected_at").alias("day"),
        when(is_spam, stats.or_unknown("spam_type")).alias("spam_type"),
    ).agg(
        count("*").alias("checked"),
        count_if(is_spam).alias("detections"),
        count_if(is_spam & (col("action_taken") == BLOCKED)).alias("blocked"),
    )
    start_dates = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = (
        struct(lit(name).alias("period_type"), start.alias("period_start"))
        for name, start in start_dates.items()
    )
    period_window = Window.partitionBy("period_type", "period_start")
    return (
        daily_counts.select("*", inline(array(*periods)))
        .withColumn("spam_type", stats.explode_with_overall_group("spam_type"))
        .groupBy("period_type", "period_start", "spam_type")
        .agg(
            *(F.sum(name).alias(name) for name in ("checked", "detections", "blocked"))
        )
        .select(
            "period_type",
            "period_start",
            stats.label_overall_group("spam_type").alias("spam_type"),
            F.max("checked").over(period_window).alias("checked"),
            "detections",
            "blocked",
            stats.ratio("detections", F.max("detections").over(period_window)).alias(
                "type_share"
            ),
        )
    )


def hourly_trend(log_df: DataFrame, utc_offset_hours: int) -> DataFrame:
    """Count checks and detections for each of the 24 hours of the day in local time."""
    counts = log_df.groupBy(
        times.hour_of("detected_at", utc_offset_hours).alias("hour_of_day")
    ).agg(*decision_counts())
    hours = log_df.sparkSession.range(24, numPartitions=1).select(
        col("id").cast("int").alias("hour_of_day")
    )
    return (
        hours.join(counts.drop("blocked"), "hour_of_day", "left")
        .fillna(0)
        .withColumn("detection_rate", stats.ratio("detections", "checked"))
        .withColumn(
            "detection_share",
            stats.ratio("detections", F.sum("detections").over(Window.partitionBy())),
        )
    )


def sender_ranking(log_df: DataFrame) -> DataFrame:
    """Compute spam statistics per sender and rank senders by detection count. Ties share a rank."""
    spam_at = when(col("is_spam"), col("detected_at"))
    spam_type = col("spam_type")
    spam_day = col("spam_day")
    # Grouping sets aggregate each sender's rows both by spam day and by spam type in a single scan.
    grouped_df = (
        log_df.filter(col("sender").isNotNull())
        .withColumns(
            {
                "spam_day": times.day_of(spam_at),
                "spam_type": when(col("is_spam"), spam_type),
            }
        )
        .groupingSets(
            [["sender", "spam_day"], ["sender", "spam_type"]],
            "sender",
            "spam_day",
            "spam_type",
        )
        .agg(
            (grouping("spam_type") == 1).alias("per_day"),
            *decision_counts(),
            F.min(spam_at).alias("first_spam_at"),
            F.max(spam_at).alias("last_spam_at"),
        )
    )
    checked = stats.total("checked", col("per_day"))
    detections = stats.total("detections", col("per_day"))
    type_sort_key = when(spam_type.isNotNull(), struct(-col("detections"), spam_type))
    sender_stats = materialize(
        grouped_df.groupBy("sender").agg(
            checked.alias("checked"),
            detections.alias("detections"),
            stats.ratio(detections, checked).alias("detection_rate"),
            F.min("first_spam_at").alias("first_spam_at"),
            F.max("last_spam_at").alias("last_spam_at"),
            count(spam_day).alias("spam_days"),
            min_by(spam_type, type_sort_key).alias("top_spam_type"),
        )
    )
    # Rank only the distinct counts to keep the unpartitioned window small: n log rows yield at most sqrt(2n) + 1.
    preceding_window = Window.orderBy(desc("detections")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = stats.or_zero(F.sum("count").over(preceding_window)) + 1
    ranks = (
        sender_stats.groupBy("detections")
        .count()
        .select("detections", rank.alias("sender_rank"))
    )
    return lookup_join(sender_stats, ranks, "detections", "sender").select(
        *sender_stats.columns, "sender_rank"
    )


def company_report(log_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Aggregate message volume, detections and spam sender counts per company and UTC month.

    The log is pre-aggregated by sender, so a high-volume sender contributes only one row per month to the join.
    """
    month = trunc(times.day_of("detected_at"), "month").alias("month_start")
    return (
        log_df.groupBy("sender", month)
        .agg(*decision_counts())
        .join(registry_df, "sender", "left")
        .groupBy(stats.or_unknown("company").alias("company"), "month_start")
        .agg(
            count("sender").alias("senders"),
            count(when(col("detections") > 0, col("sender"))).alias("spam_senders"),
            *(F.sum(name).alias(name) for name in ("checked", "detections", "blocked")),
        )
        .withColumn("detection_rate", stats.ratio("detections", "checked"))
    )


def weekly_score_drift(
    log_df: DataFrame, alert_threshold: float = DRIFT_ALERT
) -> DataFrame:
    """Compute each model version's score drift relative to its previous week with scores.

    Drift is the population stability index (PSI) over ten equal-width bins, with a pseudocount of 0.5 to avoid empty
    bins. It is null in a version's first week. Drift within the sampling noise of the two weeks raises no alert.
    """
    score_bin = least(
        floor(col("details.ml_model") * _SCORE_BANDS), lit(_SCORE_BANDS - 1)
    )
    shares = (
        (count_if(score_bin == i) + 0.5) / (count("*") + 0.5 * _SCORE_BANDS)
        for i in range(_SCORE_BANDS)
    )
    psi_terms = zip_with(
        "shares", "shares_before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    version_window = Window.partitionBy("model_version").orderBy("week_start")
    noise_threshold = _DRIFT_CHI2_CRITICAL_VALUE * (
        1 / col("n") + 1 / lag("n").over(version_window)
    )
    return (
        log_df.filter(
            col("model_version").isNotNull() & stats.is_valid_score("details.ml_model")
        )
        .groupBy("model_version", times.week_of("detected_at").alias("week_start"))
        .agg(
            count("*").alias("n"),
            avg("details.ml_model").alias("mean_score"),
            array(*shares).alias("shares"),
        )
        .withColumn("shares_before", lag("shares").over(version_window))
        .withColumn(
            "drift", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
        )
        .withColumn(
            "alert",
            stats.is_true(
                col("drift") > greatest(noise_threshold, lit(alert_threshold))
            ),
        )
        .drop("shares", "shares_before")
    )


def version_performance(
    log_df: DataFrame, target_seconds: float = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Compute peak throughput per second and exact latency percentiles for each model version."""
    checks = log_df.select(
        stats.or_unknown("model_version").alias("model_version"),
        times.periods_since_epoch("detected_at", 1).alias("second"),
        when(stats.is_valid_duration("processing_time"), col("processing_time")).alias(
            "seconds"
        ),
    ).withColumn("ms", col("seconds") * 1000)
    per_second_stats = checks.groupBy("model_version", "second").agg(
        count("*").alias("checked"),
        count("ms").alias("timed"),
        count_if(col("seconds") <= target_seconds).alias("in_time"),
        F.sum("ms").alias("total_ms"),
        F.max("ms").alias("max_ms"),
    )
    summary = per_second_stats.groupBy("model_version").agg(
        F.sum("checked").alias("checked"),
        F.max("checked").alias("peak_per_second"),
        timestamp_seconds(max_by("second", struct("checked", -col("second")))).alias(
            "peak_at"
        ),
        F.sum("timed").alias("timed"),
        stats.ratio(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        F.max("max_ms").alias("max_ms"),
        stats.ratio(F.sum("in_time"), F.sum("timed")).alias("within_target"),
    )
    quantiles = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
    latency_df = exact_quantiles(checks, ["model_version"], "ms", quantiles)
    return summary.join(latency_df, "model_version", "left").select(
        *summary.columns[:-1], *quantiles, "within_target"
    )


def weekly_latency_estimates(log_df: DataFrame) -> DataFrame:
    """Estimate weekly latency percentiles using a mergeable sketch with a rank error of at most 0.05%."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999}
    estimates = percentile_approx(
        "processing_time", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        log_df.filter(stats.is_valid_duration("processing_time"))
        .groupBy(times.week_of("detected_at").alias("week_start"))
        .agg(
            count("*").alias("n"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def spam_reach_estimates(log_df: DataFrame) -> DataFrame:
    """Estimate each sender's distinct spam recipients per month, and overall by merging the monthly HLL sketches."""
    month = substring_index(times.day_of("detected_at").cast("string"), "-", 2)
    monthly_sketches = (
        log_df.filter(
            col("is_spam") & col("sender").isNotNull() & col("recipient").isNotNull()
        ).groupBy("sender", month.alias("period"))
        # Hash the recipients first because the sketch ignores empty strings.
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("recipient"), _SKETCH_SIZE_LOG2).alias("reached"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("reached"))
    return (
        monthly_sketches.withColumn(
            "period", stats.explode_with_overall_group("period")
        )
        .groupBy("sender", stats.label_overall_group("period").alias("period"))
        .agg(
            F.sum("n").alias("detections"),
            least(estimate, F.sum("n")).alias("recipients"),
        )
    )
