"""Read and write the cells of a single XLSX file using only the standard library."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape

# IDs of the built-in XLSX date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Static OOXML package parts for a single-sheet workbook.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}


def iter_sheet_rows(
    content: bytes, sheet: str | None = None
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, {column number: text}) for each non-empty row of `sheet` (default: the first sheet)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        row_number, column_number_cache = 0, {}
        for _, row in ElementTree.iterparse(archive.open(workbook.sheet_path(sheet))):
            if not row.tag.endswith("}row"):
                continue
            row_number, column_number, cells = int(row.get("r", row_number + 1)), 0, {}
            for cell in row.findall(_namespace(row) + "c"):
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_number_cache:
                    column_number_cache[letters] = _column_number(letters)
                column_number = column_number_cache[letters] or column_number + 1
                if value := workbook.text_of(cell):
                    cells[column_number] = value
            row.clear()
            if cells:
                yield row_number, cells


def serialize_workbook(rows: Iterable[Sequence]) -> bytes:
    """Serialize rows to a single-sheet workbook. Values other than finite numbers and booleans are written as text."""
    buffer = io.BytesIO()
    rows_xml = "".join(f"<row>{''.join(map(_cell_xml, row))}</row>" for row in rows)
    sheet_xml = f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in {
            **_FIXED_PARTS,
            "xl/worksheets/sheet1.xml": sheet_xml,
        }.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def _cell_xml(value: object) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, int | float) and math.isfinite(value):
        return f"<c><v>{value}</v></c>"
    # Most control characters are invalid in XML, so XLSX escapes them as _xHHHH_.
    text = re.sub(
        r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]",
        lambda match: f"_x{ord(match[0]):04X}_",
        str(value),
    )
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text, {"\r": "&#13;"})}</t></is></c>'


class _Workbook:
    """Workbook-level metadata needed to decode cells: shared strings and number formats."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        path = self._parts("")["officeDocument"]
        root, parts = self._xml(path), self._parts(path)
        sheets = (
            {key.rpartition("}")[2]: value for key, value in sheet.items()}
            for sheet in root.find("{*}sheets")
        )
        self._tabs = [(sheet.get("name"), parts.get(sheet["id"])) for sheet in sheets]
        self._strings = [
            _join_text_runs(item)
            for item in self._xml(parts.get("sharedStrings")).iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._xml(parts.get("styles")))
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def sheet_path(self, sheet: str | None) -> str:
        for name, path in self._tabs:
            if sheet in (None, name):
                return path
        raise LookupError(f"No sheet named {sheet!r}")

    def text_of(self, cell: Element) -> str:
        namespace = _namespace(cell)
        cell_type = cell.get("t", "n")
        value = cell.findtext(namespace + "v", "")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(namespace + "is")))
        if not value or cell_type not in ("s", "b", "n"):
            return value
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        number = float(value)
        if (
            cell.get("s") in self._date_styles
            and 0 <= number < (datetime.max - self._day_zero).days
        ):
            return str(
                self._day_zero
                + timedelta(seconds=round(timedelta(days=number).total_seconds()))
            )
        return (
            str(int(number)) if number.is_integer() and not value.isdigit() else value
        )

    def _xml(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(path))
            if path
            else Element("absent")
        )

    def _parts(self, source_part: str) -> dict[str, str]:
        """Return the paths of the parts referenced by `source_part`, keyed by both relationship ID and type."""
        directory, name = posixpath.split(source_part)
        parts = {}
        for relationship in self._xml(
            posixpath.join(directory, "_rels", f"{name}.rels")
        ):
            path = posixpath.normpath(
                posixpath.join(directory, relationship.get("Target"))
            ).lstrip("/")
            parts[relationship.get("Id")] = parts[
                posixpath.basename(relationship.get("Type"))
            ] = path
        return parts


def _namespace(element: Element) -> str:
    """Return the element's `{namespace}` prefix, for building qualified child tags.

    Qualified tags are looked up in C, whereas a wildcard falls back to a slower path search in Python.
    """
    return element.tag[: element.tag.find("}") + 1]


def _join_text_runs(item: Element) -> str:
    namespace = _namespace(item)
    runs = item, *item.findall(namespace + "r")
    return "".join(
        [node.text or "" for run in runs for node in run.findall(namespace + "t")]
    )


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _date_styles(styles: Element) -> set[str]:
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.get("numFmtId"))
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[ymdhs]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode")),
        )
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if format_id in date_format_ids
    }
