"""Stores the intermediate tables of long-running jobs in shared storage, so they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from msgscan.session import get_checkpoint_dir
from msgscan.sources import filesystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStore:
    """Checkpoints each step to Parquet, so only one step's shuffle files are on disk at a time."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = filesystem.OwnFolder(spark, get_checkpoint_dir(spark), job)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        path = filesystem.join(self._folder.path, f"step-{next(self._numbers)}")
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the tables stored so far."""
        self._folder.remove(set(self._folder.children()))
