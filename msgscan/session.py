"""Spark session setup and helpers for checkpointing, repartitioning, caching and concurrent jobs."""

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Increase the stack size for regex rules, since Java's regex engine matches recursively.
    "spark.driver.defaultJavaOptions": "-Xss16m",
    "spark.executor.defaultJavaOptions": "-Xss16m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also run on any caller-provided session, regardless of its time zone."""
    builder = SparkSession.builder.appName("msgscan").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, which only local mode may omit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="msgscan-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_evenly(rows: DataFrame, row_id: str, max_rows: int) -> DataFrame:
    """Give every core the same number of equal tasks before costly per-row work. `row_id` must be unique.

    After a shuffle, Spark sizes tasks by their bytes alone. That leaves few long ones, and cores idle at the end.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        parallelism * max(math.ceil(max_rows / (parallelism * MAX_ROWS_PER_TASK)), 1),
        row_id,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
