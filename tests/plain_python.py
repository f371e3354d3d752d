"""Text handling and workbook reading in plain Python, for brute-force comparisons."""

import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from xml.dom import minidom


def normalized(message: str | None) -> str:
    masked = (message or "").lower()
    for name, pattern in {
        "URL": r"https?://\S+|www\.\S+",
        "EMAIL": r"\S+@\S+",
        "PHONE": r"\d{2,4}[-\s]?\d{3,4}[-\s]?\d{4}",
    }.items():
        masked = re.sub(pattern, f"[{name}]", masked)
    return " ".join(re.findall(r"\w+", masked))


def extract_unigrams_and_bigrams(message: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFKD", normalized(message).lower())
    words = re.findall(
        r"\w+", "".join(char for char in decomposed if not unicodedata.combining(char))
    )
    return words + [" ".join(pair) for pair in zip(words, words[1:])]


def _read_first_sheet(archive: zipfile.ZipFile) -> dict[int, dict[str, str | int]]:
    """The filled cells by row number and column letter. Enough for simple workbooks of under 27 columns."""

    def elements(part: str, tag: str) -> list:
        return (
            minidom.parse(archive.open(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def text(element, tag: str) -> str:
        return "".join(
            node.data
            for found in element.getElementsByTagName(tag)
            for node in found.childNodes
        )

    shared = [text(item, "t") for item in elements("xl/sharedStrings.xml", "si")]
    link_id = elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    links = elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        link.getAttribute("Target")
        for link in links
        if link.getAttribute("Id") == link_id
    )

    rows = defaultdict(dict)
    for cell in elements(f"xl/{target}", "c"):
        kind = cell.getAttribute("t")
        place = cell.getAttribute("r")
        value = text(cell, "t") if kind == "inlineStr" else int(text(cell, "v"))
        if (value := shared[value] if kind == "s" else value) != "":
            rows[int(place[1:])][place[0]] = value
    return rows


def parse_uploaded_rows(file: dict) -> list[dict]:
    content = io.BytesIO(file["file_bytes"])
    if not file["file_name"].endswith(".xlsx") or not zipfile.is_zipfile(content):
        return []
    rows = _read_first_sheet(zipfile.ZipFile(content))
    letters = {header: letter for letter, header in rows.pop(1).items()}
    columns = {"sent_time": "timestamp", "message": "message", "is_spam": "is_spam"}
    return [
        {
            "file_name": file["file_name"],
            "row_no": row_no,
            **{
                name: cells.get(letters.get(header)) for name, header in columns.items()
            },
            "other_headers": sorted(set(letters) - set(columns.values())),
        }
        for row_no, cells in rows.items()
    ]
