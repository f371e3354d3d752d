import gzip
import hashlib
import io

import pytest

from msgscan.llm.warc import read_archives, write_archives
from msgscan.llm.warc_format import encode_record, read_records
from msgscan.sources.tables import create_small_df
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

# Synthetic pages. "é" * 500 just meets the size threshold for payload deduplication; "s" * 999 is just below it.
LARGE = "é" * 500
SMALL = "s" * 999
HUGE = generate_text(100_000, seed=0)
PAGES = [
    *((page_id, f"https://example.test/{page_id}", LARGE) for page_id in range(40)),
    (39, "https://example.test/39", LARGE),
    (None, None, LARGE),
    (5, "", "the same id, another payload"),
    (50, "https://example.test/a\r\nWARC-Type: revisit", SMALL),
    (51, None, SMALL),
    (52, "https://example.test/null", None),
    (-53, "https://example.test/empty", ""),
    (
        54,
        "https://example.test/frames",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (55, "https://example.test/huge", HUGE),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, as_on_a_cluster
):
    manifest = write_archives(pages(spark, PAGES), str(tmp_path), archive_bytes=1_000)
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "part-000000-lost.warc.gz").write_bytes(
        encode_record({"Page-ID": 7}, b"lost")[:-9]
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id not in (None, 39)
        record_fields = (
            ("revisit", 39, None) if is_revisit else ("response", None, payload)
        )
        return page_id, *record_fields, len(payload), hashlib.sha1(payload).hexdigest()

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(records_df, *columns) == sort_rows(
        build_expected_row(*page) for page in PAGES
    )
    assert (
        records_df.filter("page_id = 50").first().url
        == "https://example.test/a%0D%0AWARC-Type:%20revisit"
    )
    for archive in manifest.collect():
        assert gzip.decompress((tmp_path / archive.file).read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(tmp_path))


def make_corrupted_record(old: bytes, new: bytes) -> bytes:
    """Return a deliberately corrupted WARC record inside a valid gzip member."""
    return gzip.compress(
        gzip.decompress(encode_record({"WARC-Type": "resource"}, b"content")).replace(
            old, new
        )
    )


@pytest.mark.parametrize(
    ("member", "damage"),
    [
        (make_corrupted_record(b"content", b"CONTENT"), "warc-block-digest"),
        (make_corrupted_record(b"Length: 7", b"Length: 6"), "Content-Length says"),
        (make_corrupted_record(b"Length: 7", b"Length: 8"), "Content-Length says"),
        (make_corrupted_record(b"Length: 7", b"Length: -"), "no Content-Length"),
        (make_corrupted_record(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"content"),
            "warc-payload-digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_continues_after_corrupted_record(member, damage):
    valid = encode_record(
        {"WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"ok").hexdigest()}, b"ok"
    )
    first, corrupted, last = read_records(io.BytesIO(valid + member + valid))
    assert damage in corrupted.damage and corrupted.payload is None
    assert (first.payload, last.payload, corrupted.offset, last.offset) == (
        b"ok",
        b"ok",
        len(valid),
        len(valid + member),
    )


def test_reports_truncated_third_party_archive(spark, tmp_path):
    record = encode_record({"WARC-Type": "resource"}, b"content")
    (tmp_path / "crawl.warc.gz").write_bytes(record + record[:-5])
    actual = collect_sorted_tuples(
        read_archives(spark, str(tmp_path), strict=False).selectExpr(
            "payload", "damage IS NULL"
        )
    )
    assert actual == sort_rows([(b"content", True), (None, False)])
    with pytest.raises(Exception, match="ends inside a gzip member"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
