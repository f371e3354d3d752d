"""Search, reporting and maintenance jobs for the detection log."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from msgscan.functions import times
from msgscan.operators import log_stats, log_upkeep
from msgscan.session import materialize
from msgscan.sources.outputs import OutputFolder
from msgscan.sources.tables import read_table

LOAD_CUTOFFS = (
    datetime(2025, 1, 15, 5, tzinfo=UTC),
    datetime(2025, 2, 14, 5, tzinfo=UTC),
    datetime(2025, 3, 14, 5, tzinfo=UTC),
)


def log_page(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = date(2025, 1, 1),
    end_date: date | None = date(2025, 2, 28),
    is_spam: bool | None = True,
    page: int = 2,
    limit: int = 10,
) -> DataFrame:
    """Return a page of the log filtered by UTC date and spam flag, with the total count. None disables a filter."""
    return log_stats.search(
        read_table(spark, data_dir, "detection_log"),
        start_date,
        end_date,
        is_spam,
        page,
        limit,
    )


def periodic_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Export daily, weekly and monthly detections by spam type to CSV, optionally limited to a date range."""
    output = OutputFolder(spark, "periodic_report", output_dir)
    log = read_table(spark, data_dir, "detection_log").filter(
        times.within_days("detected_at", start_date, end_date)
    )
    report = materialize(log_stats.period_report(log))
    for period_type in ("day", "week", "month"):
        period_rows = report.filter(
            col("period_type") == period_type
        ).sortWithinPartitions("period_start", "spam_type")
        output.export(f"detections_per_{period_type}.csv", period_rows)
    return report


def daily_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert daily statistics from the log in ingestion order, including late-arriving rows."""
    daily_stats = log_upkeep.DailyStats(
        spark, OutputFolder(spark, "daily_stats_upsert", output_dir).path("daily_stats")
    )
    log = read_table(spark, data_dir, "detection_log")
    for cutoff in (*sorted(load_cuts), None):
        daily_stats.merge_until(log, cutoff)
    return daily_stats.read()


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_days: int = log_upkeep.RETENTION_DAYS,
) -> DataFrame:
    """Add new rows to the log archive, purge expired days, and return daily row counts before and after the purge."""
    archive = log_upkeep.LogArchive(
        spark, OutputFolder(spark, "log_retention", output_dir).path("retained_log")
    )
    archive.add_new(read_table(spark, data_dir, "detection_log"))
    counts_before = materialize(
        log_upkeep.count_rows_per_day(archive.read(), "rows_before")
    )
    archive.purge(retention_days)
    daily_counts = counts_before.join(
        log_upkeep.count_rows_per_day(archive.read(), "rows_after"), "log_date", "left"
    ).fillna(0)
    return daily_counts.withColumn(
        "rows_removed", col("rows_before") - col("rows_after")
    )


def hourly_trend(
    spark: SparkSession,
    data_dir: str,
    utc_offset_hours: int = times.KOREA_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Aggregate checks and detections by local hour of day."""
    return log_stats.hourly_trend(
        read_table(spark, data_dir, "detection_log"), utc_offset_hours
    )


def sender_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all senders by spam detection count."""
    return log_stats.sender_ranking(read_table(spark, data_dir, "detection_log"))


def company_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly traffic and spam across each customer's sender numbers to find accounts that need a warning."""
    log = read_table(spark, data_dir, "detection_log")
    registry = read_table(spark, data_dir, "sender_registry")
    return log_stats.company_report(log, registry)


def score_drift(
    spark: SparkSession, data_dir: str, alert_above: float = log_stats.DRIFT_ALERT
) -> DataFrame:
    """Flag weeks with model score drift, which signals the need for retraining well before user feedback does."""
    return log_stats.weekly_score_drift(
        read_table(spark, data_dir, "detection_log"), alert_above
    )


def latency_throughput(
    spark: SparkSession,
    data_dir: str,
    target_seconds: float = log_stats.LATENCY_TARGET_SECONDS,
) -> DataFrame:
    """Compute peak throughput and exact latency percentiles per model version, and check the latency target."""
    return log_stats.version_performance(
        read_table(spark, data_dir, "detection_log"), target_seconds
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly latency percentiles for low-cost monitoring."""
    return log_stats.weekly_latency_estimates(
        read_table(spark, data_dir, "detection_log")
    )


def spam_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recipients targeted by each sender's spam, per month and overall."""
    return log_stats.spam_reach_estimates(read_table(spark, data_dir, "detection_log"))
