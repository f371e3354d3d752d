"""Performance test for the XLSX reader, using a synthetic worksheet."""

from xml.etree import ElementPath

from msgscan.sources.xlsx import iter_sheet_rows, serialize_workbook


def test_xpath_lookups_do_not_scale_with_cell_count(monkeypatch):
    calls = []
    original_iterfind = ElementPath.iterfind
    monkeypatch.setattr(
        ElementPath,
        "iterfind",
        lambda *args: calls.append(args) or original_iterfind(*args),
    )
    rows = list(
        iter_sheet_rows(serialize_workbook([[f" text {i}", i] for i in range(200)]))
    )
    assert rows == [(i + 1, {1: f" text {i}", 2: str(i)}) for i in range(200)]
    assert len(calls) < 20
