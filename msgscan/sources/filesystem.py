"""Small-file I/O and directory listing on any Hadoop file system that Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(directory))
    fs, hadoop_path = _get_fs_and_path(spark, join(escaped_dir, pattern))
    return fs.globStatus(hadoop_path) or []


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match `pattern`."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, directory, pattern)
    )


def has_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    return len(_glob(spark, directory, pattern)) > 0


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def write_text(spark: SparkSession, path: str, content: str) -> None:
    write_bytes(spark, path, content.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise `FileExistsError` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, join(target_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnFolder:
    """A uniquely named scratch directory created by this run. The library never deletes files anywhere else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        make_folder(spark, self.path)

    def children(self, pattern: str = "*") -> list[str]:
        return [
            path.rpartition("/")[2] for path in glob(self._spark, self.path, pattern)
        ]

    def remove(self, names: set[str]) -> None:
        """Recursively delete the direct children listed in `names`."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        for status in fs.listStatus(hadoop_path):
            if status.getPath().getName() in names:
                fs.delete(status.getPath(), True)
