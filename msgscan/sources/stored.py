"""Incrementally loaded Parquet tables.

Each write goes to a new directory and is committed once Spark writes its _SUCCESS marker. An interrupted write leaves
the table unchanged, and files are never overwritten or deleted. Naming a write after its load or micro-batch makes it
idempotent: writing the same name again is a no-op. Each table supports only one writer at a time.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from msgscan.sources import filesystem
from msgscan.sources.tables import create_small_df

COMPACT_EVERY = 32
# Skip compaction when the appends exceed this total size, since their files are already large enough.
COMPACT_BYTES = 1 << 30


class _Commit(NamedTuple):
    """A committed write that covers all versions from `first` through its own `number`."""

    number: int
    first: int
    load: str
    path: str


class StoredTable:
    """A table that supports appending rows and replacing its latest commits.

    Compaction is tiered: every `compact_every` small appends are merged into one commit, as are every `compact_every`
    of those commits, and so on. Readers therefore open few directories, and each row is rewritten only a few times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int | None = COMPACT_EVERY,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._compact_every = compact_every
        self._current: list[_Commit] = []
        self._loads: dict[str, None] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        self._writes()
        return list(self._loads)

    def write_count(self) -> int:
        """Return the total number of commits, including superseded ones."""
        commits = self._writes()
        return commits[-1].number if commits else 0

    def read(
        self, load_filter: Callable[[str], bool] = lambda load: True, first: int = 1
    ) -> DataFrame:
        """Read the table, optionally restricted to loads matching `load_filter` and commits from `first` onwards."""
        paths = [
            commit.path
            for commit in self._writes()
            if commit.number >= first and load_filter(commit.load)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, load: str = "") -> None:
        first = self.next_fold()
        paths_to_compact = [
            commit.path for commit in self._writes() if commit.number >= first
        ]
        if (
            paths_to_compact
            and sum(
                filesystem.size_bytes(self.spark, path) for path in paths_to_compact
            )
            <= COMPACT_BYTES
        ):
            self.replace(self.read(first=first).union(self._conformed(df)), load, first)
        else:
            self._write(df, "more", load)

    def next_fold(self) -> int:
        """Return the first version the next commit should compact, or its own version if no compaction is due."""
        next_version = self.write_count() + 1
        compaction_span = 1
        while (
            self._compact_every
            and next_version % (compaction_span * self._compact_every) == 0
        ):
            compaction_span *= self._compact_every
        return next_version - compaction_span + 1

    def replace(self, df: DataFrame, load: str = "", first: int = 1) -> None:
        """Replace the commits from `first` onwards with `df`. By default, replace the whole table."""
        self._write(df, "whole" if first == 1 else str(first), load)

    def _write(self, df: DataFrame, commit_type: str, load: str) -> None:
        commit_dir = f"{self.write_count() + 1:08d}/{commit_type}-{uuid.uuid4().hex[:8]}-{quote(load, safe='')}"
        if load in self._loads:
            return
        writer = self._conformed(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(filesystem.join(self.path, commit_dir))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def _writes(self) -> list[_Commit]:
        """Return the active commits. After the initial full listing, check only for the next version."""
        while new_commits := self._list(
            f"{self._current[-1].number + 1:08d}" if self._current else "[0-9]*"
        ):
            for commit in new_commits:
                while self._current and self._current[-1].number >= commit.first:
                    self._current.pop()
                self._current.append(commit)
            self._loads.update(
                (commit.load, None) for commit in new_commits if commit.load
            )
        return self._current

    def _list(self, version_pattern: str) -> list[_Commit]:
        commits = []
        for marker in filesystem.glob(
            self.spark, self.path, f"{version_pattern}/*/_SUCCESS"
        ):
            commit_dir = marker.removesuffix("/_SUCCESS")
            *_, version, name = commit_dir.split("/")
            commit_type, _, load = name.split("-", 2)
            first = {"more": version, "whole": 1}.get(commit_type, commit_type)
            commits.append(_Commit(int(version), int(first), unquote(load), commit_dir))
        return commits


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only the incoming rows unless compaction is due.

    `merge` holds the aggregate expressions that combine a key's rows into one row with the same columns. They are
    applied on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Sequence[Column],
        compact_every: int = COMPACT_EVERY,
    ):
        self._changes = StoredTable(spark, path, schema, compact_every)
        self._key = list(key)
        self._merge = list(merge)

    @classmethod
    def of_sums(
        cls, spark: SparkSession, path: str, schema: str, key: Sequence[str], **kwargs
    ) -> "KeyedTable":
        """Create a counter table whose non-key columns are summed across upserts."""
        sums = [
            F.sum(name).alias(name)
            for name in StructType.fromDDL(schema).names
            if name not in key
        ]
        return cls(spark, path, schema, key, sums, **kwargs)

    def loads(self) -> list[str]:
        return self._changes.loads()

    def read(self) -> DataFrame:
        return self._fold(self._changes.read())

    def upsert(self, df: DataFrame, load: str = "") -> None:
        first = self._changes.next_fold()
        existing_df = self._changes.read(first=first)
        self._changes.replace(
            self._fold(existing_df.unionByName(df.select(*existing_df.columns))),
            load,
            first,
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(*self._merge)


class PeriodTable:
    """An append-only table queried by an integer period column, such as an hour index.

    Each load's name encodes its minimum and maximum period, so reads can prune non-overlapping loads regardless of
    table size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, period_col: str):
        self._table = StoredTable(spark, path, schema, compact_every=None)
        self._period = period_col

    def append(self, df: DataFrame, load: str) -> None:
        min_period, max_period = df.agg(
            F.min(self._period), F.max(self._period)
        ).first()
        if min_period is not None:
            self._table.append(
                df.sortWithinPartitions(self._period),
                f"{load}~{min_period}~{max_period}",
            )

    def read(
        self, periods: Iterable[int], without_load: str | None = None
    ) -> DataFrame:
        periods = sorted(set(periods))

        def should_read_load(name: str) -> bool:
            load, min_period, max_period = name.rsplit("~", 2)
            return load != without_load and bisect_left(
                periods, int(min_period)
            ) < bisect_right(periods, int(max_period))

        return self._table.read(should_read_load).filter(
            f"{self._period} IN ({', '.join(map(str, periods)) or 'NULL'})"
        )


def collect_distinct_periods(df: DataFrame, period_col: str) -> list[int]:
    """Collect the distinct periods to the driver. The result size is bounded by the time range, not the row count."""
    return df.agg(collect_set(period_col)).first()[0]
