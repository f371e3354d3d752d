"""LLM judges backed by a hosted model or by its recorded responses."""

import logging
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from itertools import islice
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from msgscan.functions import judge as wording
from msgscan.operators.grouping import latest_per_key
from msgscan.operators.joins import fits_broadcast, lookup_join
from msgscan.session import materialize, get_checkpoint_dir
from msgscan.sources import filesystem

logger = logging.getLogger(__name__)

CALL_ORDER = ("called_at", "call_id")
MAX_REPLIES_PER_CHUNK = 1_000
PROGRESS_SECONDS = 5
_CALL_SCHEMA = pa.schema(
    {
        "request_key": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "elapsed_seconds": pa.float64(),
        "attempts": pa.int32(),
        "error": pa.string(),
    }
)


class Judge(Protocol):
    """Interface for fetching model responses for a DataFrame of reports."""

    name: str

    def ask(self, reports_df: DataFrame) -> DataFrame:
        """Return at most one response per report, with seq_no, http_status, body and elapsed_seconds."""


@dataclass(frozen=True)
class RecordedJudge:
    """Judge that returns the latest recorded response for each report, including failed responses."""

    name: str
    replies: DataFrame

    def ask(self, reports_df: DataFrame) -> DataFrame:
        responses_df = self.replies.where(col("judge") == self.name)
        report_keys_df = reports_df.select("seq_no")
        if fits_broadcast(report_keys_df):
            responses_df = responses_df.join(
                broadcast(report_keys_df), "seq_no", "left_semi"
            )
        calls_df = responses_df.select(
            "seq_no", "http_status", "body", "elapsed_seconds", *CALL_ORDER
        )
        return latest_per_key(calls_df, ["seq_no"], CALL_ORDER).drop(*CALL_ORDER)


@dataclass(frozen=True)
class ReplayedJudge:
    """Judge that replays a hosted model's recorded responses, keyed by request, to avoid paying for a call twice.

    If a request was recorded more than once, the first success is used, falling back to the first failure.
    Recordings have no durations, and a request with no recording is marked as failed.
    """

    name: str
    exchanges: DataFrame
    prompt_style: str = "brief"

    def ask(self, reports_df: DataFrame) -> DataFrame:
        failed = ~col("http_status").eqNullSafe(wording.HTTP_OK)
        error = when(col("http_status").isNull(), "timeout").when(
            failed, format_string("HTTP %d", "http_status")
        )
        response = min_by(
            struct("http_status", "body", error.alias("error")),
            struct(failed, "exchange_id"),
        )
        responses_df = materialize(
            self.exchanges.where(col("model_id") == self.name)
            .groupBy(wording.request_key("request_body").alias("request_key"))
            .agg(response.alias("reply"), count("*").cast("int").alias("attempts"))
            .select("request_key", "reply.*", "attempts")
        )
        call_metadata = {
            "elapsed_seconds": lit(None).cast("double"),
            "error": when(col("attempts").isNull(), "not recorded").otherwise(
                col("error")
            ),
            "attempts": coalesce("attempts", lit(0)),
        }
        return _join_replies(
            _build_requests(reports_df, self.prompt_style), responses_df
        ).withColumns(call_metadata)


@dataclass(frozen=True)
class HttpEndpoint:
    """Callable that POSTs a JSON request and returns the response status and body."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, request_body: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, request_body.encode(), headers)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HostedJudge:
    """Judge that calls a service from the executors, with at most `tasks * calls_per_task` concurrent requests.

    `send` takes a request body and returns the response status and body, like `HttpEndpoint`. Identical requests are
    deduplicated. Exceptions, rate limiting and server errors are retried with exponential backoff. Remaining
    failures are recorded in `error` and never fail the job.

    Calls cost money, so tasks cache responses incrementally in `reply_folder`, and cached requests are not resent.
    An interruption loses only each task's in-flight chunk: at most a tenth of its calls.
    """

    name: str
    send: Callable[[str], tuple[int, str]]
    prompt_style: str = "brief"
    tasks: int | None = None
    calls_per_task: int = 4
    attempts: int = 3
    first_pause_seconds: float = 1.0
    model: str | None = None
    reply_folder: str | None = None

    def ask(self, reports_df: DataFrame) -> DataFrame:
        spark = reports_df.sparkSession
        cache_dir = self.reply_folder or filesystem.join(
            get_checkpoint_dir(spark), f"replies-{uuid.uuid4().hex}"
        )
        chunks_dir = filesystem.join(cache_dir, uuid.uuid4().hex)
        filesystem.make_folder(spark, chunks_dir)

        def read_cached_responses() -> DataFrame:
            return spark.read.schema(from_arrow_schema(_CALL_SCHEMA)).parquet(
                cache_dir, recursiveFileLookup=True
            )

        requests_df = _build_requests(reports_df, self.prompt_style, self.model)
        pending_df = (
            requests_df.drop("seq_no")
            .distinct()
            .join(read_cached_responses(), "request_key", "left_anti")
        )
        num_tasks = self.tasks or spark.sparkContext.defaultParallelism
        pending_df = materialize(
            pending_df.repartition(num_tasks, "request_key").sortWithinPartitions(
                "request_key"
            )
        )
        with _log_progress(spark, self.name, chunks_dir, pending_df.count()):
            pending_df.foreachPartition(
                partial(self._call_all, filesystem.as_uri(spark, chunks_dir))
            )
        return _join_replies(
            requests_df,
            materialize(read_cached_responses().dropDuplicates(["request_key"])),
        )

    def _call_all(self, chunks_uri: str, requests: Iterator[Row]) -> None:
        """Send a partition's requests in chunks, naming each file by cumulative count so a retried task can resume."""
        fs, task_dir = FileSystem.from_uri(
            filesystem.join(chunks_uri, str(TaskContext.get().partitionId()))
        )
        fs.create_dir(task_dir)
        files = fs.get_file_info(FileSelector(task_dir))
        offset = max(
            (
                _parse_call_count(file.base_name)
                for file in files
                if file.extension == "parquet"
            ),
            default=0,
        )
        requests = islice(requests, offset, None)
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            while chunk := list(
                islice(
                    requests,
                    max(self.calls_per_task, min(offset // 10, MAX_REPLIES_PER_CHUNK)),
                )
            ):
                responses = list(
                    pool.map(
                        lambda row: self._call(row.request_key, row.request), chunk
                    )
                )
                offset, temp_path = (
                    offset + len(responses),
                    f"{task_dir}/.draft-{uuid.uuid4().hex}",
                )
                pq.write_table(
                    pa.Table.from_pylist(responses, _CALL_SCHEMA),
                    temp_path,
                    filesystem=fs,
                )
                fs.move(temp_path, f"{task_dir}/{offset}.parquet")

    def _call(self, request_key: str, request: str) -> dict:
        for attempt in range(1, self.attempts + 1):
            start_time = time.monotonic()
            try:
                status, body = self.send(request)
                error = None if status == HTTPStatus.OK else f"HTTP {status}"
            except Exception as exc:
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            elapsed = time.monotonic() - start_time
            if not _is_retryable(status) or attempt == self.attempts:
                break
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return dict(
            zip(
                _CALL_SCHEMA.names, (request_key, status, body, elapsed, attempt, error)
            )
        )


def _build_requests(
    reports_df: DataFrame, prompt_style: str, model: str | None = None
) -> DataFrame:
    request = wording.request_body(wording.prompt("content", prompt_style), model)
    return reports_df.select("seq_no", request.alias("request")).withColumn(
        "request_key", wording.request_key("request")
    )


def _join_replies(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    return lookup_join(
        requests_df.drop("request"), responses_df, "request_key", "seq_no"
    ).drop("request_key")


def _parse_call_count(chunk_name: str) -> int:
    return int(chunk_name.removesuffix(".parquet"))


@contextmanager
def _log_progress(
    spark: SparkSession, judge: str, chunks: str, total: int
) -> Iterator[None]:
    """Log the number of responses written by the tasks, at increasing intervals and on exit."""
    stop_event = threading.Event()

    def log_response_count() -> None:
        counts_by_task = {}
        for task_dir, _, name in (
            path.rpartition("/")
            for path in filesystem.glob(spark, chunks, "*/*.parquet")
        ):
            counts_by_task[task_dir] = max(
                counts_by_task.get(task_dir, 0), _parse_call_count(name)
            )
        logger.info(
            "%s has answered %d of %d requests",
            judge,
            sum(counts_by_task.values()),
            total,
        )

    def poll_progress() -> None:
        start_time = time.monotonic()
        while not stop_event.wait(
            max(PROGRESS_SECONDS, (time.monotonic() - start_time) / 20)
        ):
            log_response_count()

    threading.Thread(target=poll_progress, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
        log_response_count()


def _is_retryable(status: int | None) -> bool:
    """Return whether a call should be retried: no response, HTTP 429 or a server error."""
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
