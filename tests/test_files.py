"""Test file readers and writers. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile

import pytest

from msgscan.plans import ingest
from msgscan.sources.outputs import MAX_DOCUMENT_ROWS, OutputFolder
from msgscan.sources.samples import generate_sample_messages
from msgscan.sources.workbooks import Workbooks, write_workbooks
from msgscan.sources.xlsx import iter_sheet_rows, serialize_workbook
from tests.plain_python import parse_uploaded_rows
from tests.support import (
    assert_same_rows,
    at,
    document,
    collect_rows,
    settings,
    read_table_rows,
    write_tables,
)


def make_complex_workbook() -> bytes:
    """Build a workbook with rich-text shared strings, a date, row and column gaps, and its first tab in sheet2.xml."""

    def build_rels_xml(**targets: str) -> str:
        items = (
            f'<Relationship Id="{kind}" Type="kinds/{kind}" Target="{target}"/>'
            for kind, target in targets.items()
        )
        return f'<Relationships xmlns="urn:links">{"".join(items)}</Relationships>'

    parts = {
        "_rels/.rels": build_rels_xml(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            notes="sheet1.xml",
            data="/xl/sheet2.xml",
            sharedStrings="s.xml",
            styles="styles.xml",
        ),
        "xl/workbook.xml": """<w xmlns="urn:s" xmlns:r="urn:r">
            <sheets><sheet r:id="data"/><sheet name="메모" r:id="notes"/></sheets></w>""",
        "xl/s.xml": """<sst xmlns="urn:s"><si><t>message</t></si><si><t>is_spam</t></si><si><t>timestamp</t></si>
            <si><r><t> two </t></r><r><t>runs_x000D_</t></r><rPh><t>reading aid</t></rPh></si><si><t/></si></sst>""",
        "xl/styles.xml": '<s xmlns="urn:s"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></s>',
        "xl/sheet1.xml": '<w xmlns="urn:s"><sheetData><row r="2"><c r="A2"><v>99</v></c></row></sheetData></w>',
        "xl/sheet2.xml": """<w xmlns="urn:s"><sheetData>
            <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>0</v></c>
                <c r="AA1" t="s"><v>2</v></c></row>
            <row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2"><v>1.0</v></c><c r="D2" t="s"><v>1</v></c>
                <c r="AA2" s="1"><v>45658.5</v></c></row>
            <row r="3"><c r="A3" t="s"><v>4</v></c></row>
            <row r="5"><c r="C5"><v>0.5</v></c></row>
            <row r="6"><c r="B6"><v>7</v></c></row></sheetData></w>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def write_uploads(data_dir, files: dict[str, bytes]) -> str:
    rows = [
        {"file_name": name, "modified_at": at("2025-01-01"), "file_bytes": content}
        for name, content in files.items()
    ]
    return write_tables(data_dir, upload_files=rows)


SIMPLE_WORKBOOK = serialize_workbook(
    [
        ["memo", "is_spam", "Message", "memo", "a.b"],
        ["note", 0, "other case", "second", "dot"],
    ]
)


def test_ingest_fails_without_a_readable_workbook(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        ingest.workbook_ingest(spark, write_uploads(tmp_path / "none", {"a.csv": b"x"}))
    with pytest.raises(ValueError, match="readable"):
        ingest.workbook_ingest(
            spark, write_uploads(tmp_path / "broken", {"a.xlsx": b"x"})
        )


def test_ingest_of_sample_uploads_matches_reference_parser(spark, data_dir):
    expected = [
        row
        for upload in read_table_rows(data_dir, "upload_files")
        for row in parse_uploaded_rows(upload)
    ]
    assert len(expected) > 100
    assert_same_rows(collect_rows(ingest.workbook_ingest(spark, data_dir)), expected)


def test_selects_sheet_by_name(spark, tmp_path):
    (tmp_path / "with.xlsx").write_bytes(make_complex_workbook())
    (tmp_path / "without.xlsx").write_bytes(SIMPLE_WORKBOOK)
    workbooks = Workbooks.from_path(spark, tmp_path, sheet="메모")
    assert workbooks.rows().count() == 1
    assert tuple(workbooks.skipped().first()) == (
        "without.xlsx",
        "LookupError: No sheet named '메모'",
    )


def test_splits_large_table_across_workbooks(spark, tmp_path):
    write_workbooks(
        spark.range(25, numPartitions=1), f"{tmp_path}/out", rows_per_workbook=10
    )
    assert sorted(
        len(list(iter_sheet_rows(file.read_bytes())))
        for file in tmp_path.glob("out/*.xlsx")
    ) == [6, 11, 11]
    with pytest.raises(FileExistsError):
        write_workbooks(spark.range(1), f"{tmp_path}/out")


def test_embed_writes_parquet_when_table_exceeds_row_limit(spark, tmp_path):
    embedded = OutputFolder(spark, "job", tmp_path).embed(
        "long", spark.range(MAX_DOCUMENT_ROWS + 5)
    )
    assert spark.read.parquet(embedded["table"]).count() == MAX_DOCUMENT_ROWS + 5


def test_sample_messages_have_expected_size_and_class_balance(spark):
    sample = collect_rows(generate_sample_messages(spark, 55))
    assert (
        len({row["row_id"] for row in sample}),
        sum(row["is_spam"] for row in sample),
    ) == (55, 16)
    assert sample == collect_rows(generate_sample_messages(spark, 55))
    assert "is_spam" not in generate_sample_messages(spark, labelled=False).columns
