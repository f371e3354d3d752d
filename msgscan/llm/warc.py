"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, sha1
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from msgscan.llm import batches, task_files
from msgscan.llm.selection import bloom_anti_join
from msgscan.llm.warc_format import (
    CorruptRecordError,
    Record,
    format_digest,
    encode_record,
    parse_digest,
    read_records,
)
from msgscan.operators.joins import lookup_join
from msgscan.session import materialize
from msgscan.sources import filesystem

EXTENSION = ".warc.gz"
# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint,
    payload_digest string, archive string, offset bigint, damage string"""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to archives capped at roughly `archive_bytes`, and return their manifest.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest id is written as a
    response record and the rest as revisit records that refer to it. All other pages are written as responses.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL or id is omitted from the record
    and read back as null; whitespace and control characters in URLs are percent-encoded. Pages with a null id are
    always responses, as are all rows tied for their group's largest id. Empty input produces no archives.
    """
    batches.use_small_batches(pages.sparkSession)
    folder_uri = task_files.prepare_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        col(url_column).alias("url"),
        batches.to_utf8(html_column).alias("payload"),
    ).withColumns({"digest": sha1("payload"), "size": length("payload")})

    revisits = _find_revisits(
        hashed_pages.where(col("size") >= min_revisit_bytes).drop("payload")
    )
    responses = bloom_anti_join(hashed_pages, revisits.select("page_id", "digest"))

    def write(input_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(warc_date, **page)
            for batch in input_batches
            for page in batch.to_pylist()
        )
        for first_member in members:
            filename, stream = task_files.create_file(folder_uri, EXTENSION)
            n_records = n_bytes = 0
            with stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [filename], "records": [n_records], "bytes": [n_bytes]}
            )

    records = responses.unionByName(revisits, allowMissingColumns=True)
    return task_files.write_manifest(
        records.mapInArrow(write, "file string, records bigint, bytes bigint"), folder
    )


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the records from a folder's archives (see `RECORD_SCHEMA`), verifying lengths and digests.

    Reads the archives listed in the manifest, or all `.warc.gz` files if there is none. Each archive is streamed by
    its own task. Revisit records have no payload, but report the length and hex digest of the referenced payload.
    A corrupt record fails the job if `strict`; otherwise it is returned with `damage` set and no payload.
    """
    if task_files.has_manifest(spark, folder):
        prefix = lit(filesystem.join(filesystem.as_uri(spark, folder), ""))
        archives = task_files.read_manifest(spark, folder).select(
            concat(prefix, "file").alias("path")
        )
    else:
        archives = spark.read.load(
            folder, "binaryFile", pathGlobFilter=f"*{EXTENSION}"
        ).select("path")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(
            batch["path"].to_pylist() for batch in path_batches
        ):
            with task_files.open_file(path) as file:
                for record in read_records(
                    pa.input_stream(file, None, batches.SLICE_BYTES)
                ):
                    if record.damage and strict:
                        raise CorruptRecordError(
                            f"{path}, at byte {record.offset}: {record.damage}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"") + len(path)
                    if buffered_bytes >= batches.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartitionByRange(max(1, archives.count()), "path").mapInArrow(
        read, RECORD_SCHEMA
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return duplicate pages with the id they refer to. Payloads are not needed to find or write revisits."""
    pages = materialize(pages)
    digest_groups = pages.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("pages")
    )
    duplicates = materialize(digest_groups.where(col("pages") > 1).drop("pages"))
    return materialize(
        lookup_join(pages, duplicates, "digest", "page_id").where(
            col("page_id") < col("refers_to")
        )
    )


def _encode_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    digest: str,
    size: int,
    refers_to: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{target_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return encode_record(headers, http_header.encode() + (payload or b""))


def _record_to_row(path: str, record: Record) -> dict:
    headers, size, digest = record.headers, None, None
    if record.payload is not None:
        size = len(record.payload)
        digest = hashlib.sha1(record.payload).hexdigest()
    elif not record.damage and "warc-payload-digest" in headers:
        size = _parse_int(record.http_headers.get("content-length"))
        digest = parse_digest(headers["warc-payload-digest"])[1].hex()
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload": record.payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": path,
        "offset": record.offset,
        "damage": record.damage,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
