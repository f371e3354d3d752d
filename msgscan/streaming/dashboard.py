"""Per-minute throughput and detection metrics for the live dashboard.

Lateness is determined from each row's `detected_at` and `stored_at` rather than a watermark, and every metric is
stored as a sum. Results are therefore exact regardless of micro-batch boundaries, and include the current minute.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from msgscan.functions import stats, times
from msgscan.operators.log_stats import decision_counts
from msgscan.sources.stored import KeyedTable
from msgscan.streaming.runner import StreamRun

WATERMARK_DELAY = timedelta(minutes=10)


class Dashboard:
    """Dashboard metrics table. `start` updates it from a detection log stream; `read` returns the display metrics."""

    SCHEMA = """
        window_start timestamp, late boolean, checked bigint, detections bigint, blocked bigint, timed bigint,
        seconds double"""

    def __init__(
        self, spark: SparkSession, path: str, allowed_delay: timedelta = WATERMARK_DELAY
    ):
        self._table = KeyedTable.of_sums(
            spark, path, self.SCHEMA, ["window_start", "late"]
        )
        self._allowed_delay = allowed_delay

    def start(self, log_df: DataFrame, run: StreamRun) -> StreamingQuery:
        decisions_df = log_df.select(
            times.floor_to("detected_at", times.SECONDS_PER_MINUTE).alias(
                "window_start"
            ),
            (
                ~times.is_within_delay("detected_at", "stored_at", self._allowed_delay)
            ).alias("late"),
            "is_spam",
            "action_taken",
            when(
                stats.is_valid_duration("processing_time"), col("processing_time")
            ).alias("seconds"),
        )
        return run.for_each_batch(decisions_df, self._add)

    def read(self) -> DataFrame:
        on_time_df = self._table.read().filter(~col("late"))
        return on_time_df.select(
            "window_start",
            "checked",
            "detections",
            "blocked",
            stats.ratio("detections", "checked").alias("detection_rate"),
            (col("checked") / times.SECONDS_PER_MINUTE).alias("per_second"),
            (1000 * stats.ratio("seconds", "timed")).alias("mean_ms"),
        )

    def late_rows(self) -> int:
        """Return the number of late-arriving rows excluded from the dashboard."""
        return self._table.read().filter("late").agg(stats.total("checked")).first()[0]

    def _add(self, batch_df: DataFrame, load_id: str) -> None:
        latency_aggs = (
            count("seconds").alias("timed"),
            F.sum("seconds").alias("seconds"),
        )
        self._table.upsert(
            batch_df.groupBy("window_start", "late").agg(
                *decision_counts(), *latency_aggs
            ),
            load_id,
        )
