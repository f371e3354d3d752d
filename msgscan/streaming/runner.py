"""Run streaming queries that resume after a restart without losing or duplicating rows."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from msgscan.functions import times
from msgscan.session import cached, materialize, repartition_small_scan
from msgscan.sources import filesystem
from msgscan.sources.stored import PeriodTable, collect_distinct_periods

logger = logging.getLogger(__name__)

REFRESH_SECONDS = 30

type Store = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a stream. With `drain`, it processes available input and stops.

    A checkpoint and its stream's output tables must be kept together, because batches are identified by batch ID.
    """

    checkpoint: str
    refresh_seconds: float = REFRESH_SECONDS
    drain: bool = False

    def branch(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query in a multi-query job."""
        return replace(self, checkpoint=self.path(name))

    def path(self, *parts: str) -> str:
        return filesystem.join(self.checkpoint, *parts)

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        return self._start(df.writeStream.format("parquet").option("path", path))

    def for_each_batch(self, df: DataFrame, sink: Store) -> StreamingQuery:
        """Pass each micro-batch to `sink`, with a load ID that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with cached(batch_df):
                count = batch_df.count()
                sink(batch_df, f"batch_{batch_id}")
            metrics = {
                "batch": batch_id,
                "rows": count,
                "rows_per_second": count / (time.monotonic() - start_time),
            }
            logger.info(
                "Batch %(batch)d: %(rows)d rows, %(rows_per_second).0f a second",
                metrics,
            )
            if not filesystem.exists(
                batch_df.sparkSession, path := self.path("figures", f"{batch_id}.json")
            ):
                filesystem.write_text(batch_df.sparkSession, path, json.dumps(metrics))

        return self._start(df.writeStream.foreachBatch(process_batch))

    def for_first_deliveries(
        self, df: DataFrame, key_cols: Sequence[str], instant: str, sink: Store
    ) -> StreamingQuery:
        """Like `for_each_batch`, but drop exact duplicates across the stream's entire history.

        A duplicate has the same event time (`instant`) as its original. Seen keys are therefore stored in a table
        partitioned by `hour`, a column added to each batch, and a batch is checked only against the hours it contains.
        No watermark is needed, so late rows are not dropped, and there is no unbounded streaming state.
        """
        hourly_df = df.withColumn(
            "hour", times.periods_since_epoch(instant, times.SECONDS_PER_HOUR)
        )
        schema = hourly_df.select(*key_cols, "hour").schema.toNullable().toDDL()
        seen_keys_table = PeriodTable(
            df.sparkSession, self.path("seen"), schema, "hour"
        )

        def deduplicate_and_write(batch_df: DataFrame, load_id: str) -> None:
            seen_keys_df = seen_keys_table.read(
                collect_distinct_periods(batch_df, "hour"), without_load=load_id
            )
            new_df = materialize(
                batch_df.distinct().join(seen_keys_df, list(key_cols), "left_anti")
            )
            seen_keys_table.append(new_df, load_id)
            sink(repartition_small_scan(new_df), load_id)

        return self.for_each_batch(hourly_df, deduplicate_and_write)

    def batch_figures(self, spark: SparkSession) -> DataFrame:
        """Return the row count and throughput of every batch so far, including batches from before a restart."""
        filesystem.make_folder(spark, self.path("figures"))
        return spark.read.json(
            self.path("figures"), "batch bigint, rows bigint, rows_per_second double"
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": f"{self.refresh_seconds} seconds"}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
