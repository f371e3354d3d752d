"""Detect senders whose message count reaches a threshold within a sliding window.

Each micro-batch is deduplicated and appended to a narrow activity table, from which only the affected windows are
recomputed. An alert therefore appears as soon as its window reaches the threshold, and stays exact as more messages
arrive, even out of order. A stateful window aggregation would have to hold all of a high-volume sender's recipients
in a single state row.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from msgscan.functions import stats, times
from msgscan.sources import filesystem
from msgscan.sources.stored import KeyedTable, PeriodTable, collect_distinct_periods
from msgscan.streaming.runner import StreamRun


@dataclass(frozen=True)
class BurstSettings:
    """Burst detection settings. `allowed_delay` is the maximum lag from `sent_at` to `queued_at`."""

    min_messages: int = 20
    window_minutes: int = 10
    allowed_delay: timedelta = timedelta(minutes=10)


def detect_burst_windows(activity_df: DataFrame, settings: BurstSettings) -> DataFrame:
    """Count messages and distinct recipients per sender and window `start` minute, for windows reaching the threshold.

    A recipient is counted only at its first minute in a window, i.e. when its previous minute precedes the window
    start. This turns distinct counts into sums, so only per-minute aggregates are exploded across windows.
    """
    window_minutes = settings.window_minutes
    previous_minute = lag("minute").over(
        Window.partitionBy("sender", "recipient").orderBy("minute")
    )
    first_in_windows = when(col("recipient").isNull(), 0).otherwise(
        least(col("minute") - previous_minute, lit(window_minutes))
    )
    return (
        activity_df.groupBy("sender", "recipient", "minute")
        .agg(count("*").alias("messages"))
        .withColumn("first_in_windows", first_in_windows)
        .groupBy("sender", "minute", "first_in_windows")
        .agg(F.sum("messages").alias("messages"), count("*").alias("recipients"))
        .withColumn("back", explode(sequence(lit(0), lit(window_minutes - 1))))
        .groupBy("sender", (col("minute") - col("back")).alias("start"))
        .agg(
            F.sum("messages").alias("messages"),
            stats.total("recipients", col("back") < col("first_in_windows")).alias(
                "recipients"
            ),
        )
        .filter(col("messages") >= settings.min_messages)
    )


class BurstMonitor:
    """Maintains the sender activity and burst alert tables under one base path."""

    ACTIVITY_SCHEMA = "sender string, recipient string, minute bigint, period bigint"
    ALERT_SCHEMA = "sender string, start bigint, messages bigint, recipients bigint"

    def __init__(
        self, spark: SparkSession, path: str, settings: BurstSettings = BurstSettings()
    ):
        self._activity = PeriodTable(
            spark, filesystem.join(path, "activity"), self.ACTIVITY_SCHEMA, "period"
        )
        # A window's counts never decrease, so the maximum is the latest value.
        aggs = [F.max(name).alias(name) for name in ("messages", "recipients")]
        self._alerts = KeyedTable(
            spark,
            filesystem.join(path, "alerts"),
            self.ALERT_SCHEMA,
            ["sender", "start"],
            aggs,
        )
        self._settings = settings

    def start(self, messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
        is_eligible = col("sender").isNotNull() & times.is_within_delay(
            "sent_at", "queued_at", self._settings.allowed_delay
        )
        minute = times.periods_since_epoch("sent_at", times.SECONDS_PER_MINUTE).alias(
            "minute"
        )
        activity_df = messages_df.filter(is_eligible).select(
            "message_id", "queued_at", "sender", "recipient", minute
        )
        return run.for_first_deliveries(
            activity_df, ["message_id"], "queued_at", self._add
        )

    def alerts(self) -> DataFrame:
        start = col("start")
        return self._alerts.read().select(
            "sender",
            timestamp_seconds(start * times.SECONDS_PER_MINUTE).alias("window_start"),
            timestamp_seconds(
                (start + self._settings.window_minutes) * times.SECONDS_PER_MINUTE
            ).alias("window_end"),
            "messages",
            "recipients",
        )

    def _add(self, batch_df: DataFrame, load_id: str) -> None:
        # Periods and windows are the same length, so a message's windows span only its own and the adjacent periods.
        activity_df = batch_df.withColumn(
            "period", floor(col("minute") / self._settings.window_minutes)
        )
        self._activity.append(activity_df, load_id)
        affected_df = self._activity.read(
            period + offset
            for period in collect_distinct_periods(activity_df, "period")
            for offset in (-1, 0, 1)
        )
        # Other windows at the edges of the scanned range are undercounted, but merging by max keeps the stored counts.
        self._alerts.upsert(detect_burst_windows(affected_df, self._settings), load_id)
