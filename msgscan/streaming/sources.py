"""Streaming sources for the relay tables: read live from a landing directory or replayed from a stored table."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from msgscan.session import materialize
from msgscan.sources import filesystem
from msgscan.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3
_MIN_ROWS_PER_FILE = 5_000
ARRIVAL_ORDER = {
    "relay_messages": ("queued_at", "message_id"),
    "detection_log": ("stored_at", "log_id"),
    "user_feedback": ("submitted_at", "feedback_id"),
}


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, using the schema of `table`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(landing_dir))
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream in arrival order, to backfill a streaming job's output.

    Rows are staged as files in `staging_dir`. Subsequent replays to the same directory stage only new rows.
    """
    landing_dir = filesystem.join(staging_dir, table)
    filesystem.make_folder(spark, landing_dir)
    existing_files = set(filesystem.glob(spark, landing_dir, "*.parquet"))
    # Duplicate rows tie on every column, so salt by source file position to avoid partition skew.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    df = read_table(spark, data_dir, table).withColumn("_place", salt)
    if existing_files:
        _, id_col = ARRIVAL_ORDER[table]
        new_df = (
            df.drop("_place")
            .distinct()
            .join(spark.read.parquet(landing_dir).select(id_col), id_col, "left_anti")
        )
        df = materialize(new_df.withColumn("_place", lit(0)))

    row_count, num_files = df.count(), num_batches
    if row_count:
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            row_count // num_batches // _MIN_ROWS_PER_FILE,
        )
        num_files *= max(
            math.ceil(df.rdd.getNumPartitions() / num_batches), parallelism, 1
        )
        df.repartitionByRange(num_files, *ARRIVAL_ORDER[table], "_place").drop(
            "_place"
        ).write.parquet(landing_dir, "append")
        base_mtime_ms = int(time.time() - num_files) * 1000
        for index, path in enumerate(
            sorted(
                set(filesystem.glob(spark, landing_dir, "*.parquet")) - existing_files
            )
        ):
            filesystem.set_modification_time(spark, path, base_mtime_ms + index * 1000)
    return read_parquet_stream(spark, landing_dir, table, num_files // num_batches)
