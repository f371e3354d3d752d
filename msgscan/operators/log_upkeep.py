"""Detection log maintenance: incremental daily statistics, archiving and retention."""

import json
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from msgscan.functions import stats, times
from msgscan.operators.log_stats import decision_counts
from msgscan.sources import filesystem
from msgscan.sources.stored import KeyedTable
from msgscan.sources.tables import SCHEMAS, create_small_df

RETENTION_DAYS = 90


class DailyStats:
    """Counts per UTC day and message type, stored as sums so incremental loads need not rescan the log."""

    SCHEMA = """
        log_date date, message_type string, open_in string, checked bigint, detections bigint, failed bigint,
        blocked bigint, scored bigint, score_sum double"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable.of_sums(
            spark, path, self.SCHEMA, ["log_date", "message_type", "open_in"]
        )

    def merge_until(self, log_df: DataFrame, end: datetime | None = None) -> None:
        """Merge the log rows stored since the last load, up to `end` (exclusive) if given.

        The load ID holds the high watermark and the row count at that timestamp, so the table is its own checkpoint.
        More rows may arrive with that timestamp, so its aggregates are marked open and recomputed by the next load.
        """
        stored_at = F.col("stored_at")
        if load_ids := self._table.loads():
            log_df = log_df.filter(
                stored_at >= timestamp_micros(lit(int(load_ids[-1].partition("+")[0])))
            )
        if end:
            log_df = log_df.filter(stored_at < end)
        high_watermark = log_df.agg(unix_micros(F.max(stored_at))).first()[0]
        if high_watermark is not None:
            is_open = stored_at == timestamp_micros(lit(high_watermark))
            load_id = f"{high_watermark}+{log_df.filter(is_open).count()}"
            self._merge(log_df.withColumn("open_in", when(is_open, load_id)), load_id)

    def _merge(self, log_df: DataFrame, load_id: str) -> None:
        score = when(stats.is_valid_score("spam_score"), F.col("spam_score"))
        increments = log_df.groupBy(
            times.day_of("detected_at").alias("log_date"),
            stats.or_unknown(upper("message_type")).alias("message_type"),
            "open_in",
        ).agg(
            *decision_counts(),
            count_if(F.col("is_spam").isNull()).alias("failed"),
            count(score).alias("scored"),
            F.sum(score).alias("score_sum"),
        )
        self._table.upsert(increments, load_id)

    def read(self) -> DataFrame:
        is_current = F.col("open_in").isNull() | F.col("open_in").isin(
            self._table.loads()[-1:]
        )
        partials = self._table.read().filter(is_current).drop("open_in")
        keys = ["log_date", "message_type"]
        totals = partials.groupBy(*keys).agg(
            *(F.sum(col).alias(col) for col in partials.columns if col not in keys)
        )
        return totals.withColumn("mean_score", stats.ratio("score_sum", "scored")).drop(
            "scored", "score_sum"
        )


class LogArchive:
    """A persistent copy of the log, partitioned by load and UTC day, with a manifest of live partitions.

    Loads append only new rows, and purges drop days from the manifest. Expired partitions are deleted only if this
    instance wrote them. Those from earlier runs are marked `released` in the manifest and left for storage cleanup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path)
        self._own_loads: list[filesystem.OwnFolder] = []
        manifest_paths = filesystem.glob(spark, self._path, "lists/*.json")
        self._list_count = len(manifest_paths)
        empty_manifest = {
            "live": [],
            "released": [],
            "stored_until": None,
            "first_day": None,
        }
        self._list = (
            json.loads(filesystem.read_text(spark, manifest_paths[-1]))
            if manifest_paths
            else empty_manifest
        )

    def read(self) -> DataFrame:
        paths = [filesystem.join(self._path, folder) for folder in self._list["live"]]
        schema = SCHEMAS["detection_log"]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self._spark, [], schema)
        )

    def add_new(self, df: DataFrame) -> None:
        """Archive the log rows stored since the last load, skipping days that have already expired."""
        if self._list["first_day"]:
            df = df.filter(
                times.within_days(
                    "detected_at", date.fromisoformat(self._list["first_day"]), None
                )
            )
        if self._list["stored_until"] is not None:
            is_recent = F.col("stored_at") >= timestamp_micros(
                lit(self._list["stored_until"])
            )
            df = df.filter(is_recent).join(
                self.read().filter(is_recent), "log_id", "left_anti"
            )
        high_watermark = df.agg(unix_micros(F.max("stored_at"))).first()[0]
        if high_watermark is None:
            return
        self._own_loads.append(
            load_dir := filesystem.OwnFolder(self._spark, self._path, "load")
        )
        # Range partitioning keeps the file count per day low while still splitting days too large for one task.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        output_df = df.withColumn(
            "log_date", times.day_of("detected_at")
        ).repartitionByRange(num_partitions, "log_date", "log_id")
        output_df.write.parquet(load_dir.path, "append", partitionBy="log_date")
        new_folders = [
            f"{load_dir.name}/{partition}"
            for partition in load_dir.children("log_date=*")
        ]
        self._store_list(
            live=self._list["live"] + new_folders, stored_until=high_watermark
        )

    def purge(self, retention_days: int = RETENTION_DAYS) -> list[date]:
        """Drop partitions outside the retention period ending on the latest archived day. Return the removed dates."""
        if retention_days < 1:
            raise ValueError("The retention period must be at least one day")
        folder_dates = {
            folder: date.fromisoformat(folder.rpartition("=")[2])
            for folder in self._list["live"]
        }
        max_date = max(folder_dates.values(), default=None)
        expired = {
            folder
            for folder, day in folder_dates.items()
            if max_date - day >= timedelta(days=retention_days)
        }
        if expired:
            owned_prefixes = tuple(f"{load_dir.name}/" for load_dir in self._own_loads)
            self._store_list(
                live=[folder for folder in folder_dates if folder not in expired],
                released=sorted(
                    folder
                    for folder in expired
                    if not folder.startswith(owned_prefixes)
                ),
                first_day=(max_date - timedelta(days=retention_days - 1)).isoformat(),
            )
            for load_dir in self._own_loads:
                load_dir.remove({folder.partition("/")[2] for folder in expired})
        return sorted({folder_dates[folder] for folder in expired})

    def _store_list(self, **updates) -> None:
        self._list, self._list_count = (
            self._list | {"released": []} | updates,
            self._list_count + 1,
        )
        path = filesystem.join(self._path, "lists", f"{self._list_count:08d}.json")
        filesystem.write_text(self._spark, path, json.dumps(self._list, indent=2))


def count_rows_per_day(log_df: DataFrame, count_col: str) -> DataFrame:
    return log_df.groupBy(times.day_of("detected_at").alias("log_date")).agg(
        count("*").alias(count_col)
    )
