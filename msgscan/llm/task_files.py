"""Manifest-based commit protocol for binary files that Spark tasks read and write directly.

Each task attempt writes uniquely named files and emits their names as rows. Spark commits the rows of one attempt
per task to the folder's manifest, and readers open only the files listed there. Orphaned files from lost executors
or speculative attempts are therefore never read, and no file needs to be renamed.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from msgscan.sources import filesystem

MANIFEST_FILENAME = "manifest.parquet"


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI for use in tasks. Fails rather than overwrite committed output."""
    if has_manifest(spark, folder):
        raise FileExistsError(filesystem.join(folder, MANIFEST_FILENAME))
    filesystem.make_folder(spark, folder)
    return filesystem.as_uri(spark, folder)


def create_file(folder_uri: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a file for the current task and return its name and output stream. Names sort by partition id."""
    filename = (
        f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{extension}"
    )
    fs, path = FileSystem.from_uri(filesystem.join(folder_uri, filename))
    return filename, fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, filesystem.join(folder, MANIFEST_FILENAME))


def write_manifest(entries: DataFrame, folder: str) -> DataFrame:
    entries.write.parquet(filesystem.join(folder, MANIFEST_FILENAME))
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(filesystem.join(folder, MANIFEST_FILENAME))
