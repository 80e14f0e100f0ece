"""Cells of the first sheet of spreadsheet workbooks (.xlsx).

A workbook is a ZIP archive of XML parts.  The sheet is parsed as a stream; only the
workbook's shared texts are held whole.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

from billforge.sources.archives import BROKEN, UNREADABLE, in_batches

ROWS = "workbook string, row_no bigint, sheet_name string, sheet_count int, cells array<string>, reason string"

RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
EXACT_DIGITS = 15


def children(element: ElementTree.Element, name: str) -> list[ElementTree.Element]:
    return [child for child in element if child.tag.endswith("}" + name)]


def text_of(element: ElementTree.Element) -> str:
    """Text of a string item: its own or that of its formatted runs, not the
    pronunciation hints beside them.  ``_x000D_`` stands for a character by its code."""
    parts = children(element, "t") + [t for run in children(element, "r") for t in children(run, "t")]
    return ESCAPED.sub(lambda code: chr(int(code[1], 16)), "".join(t.text or "" for t in parts))


def plain_number(text: str) -> str:
    """A number without exponent and trailing zeros.  Spreadsheets keep 15 digits;
    what is written beyond them is the error of a binary fraction."""
    number = Decimal(text)
    if len(number.as_tuple().digits) > EXACT_DIGITS:
        number = Decimal(repr(float(number)))
    return format(number.normalize(), "f") if number else "0"


def cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(map(text_of, children(cell, "is"))) or None
    value = next((v.text for v in children(cell, "v")), None)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)] or None
    return plain_number(value) if kind == "n" else value


def column_of(reference: str) -> int:
    """0 for A, 25 for Z, 26 for AA."""
    place = 0
    for letter in reference.rstrip("0123456789"):
        place = place * 26 + ord(letter) - ord("A") + 1
    return place - 1


def sheet_rows(part: io.BufferedIOBase, shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cells of each row that has a value, up to its last one."""
    number = 0
    for _, element in ElementTree.iterparse(part):
        if element.tag.endswith("}row"):
            number = int(element.get("r", number + 1))
            cells: list[str | None] = []
            at = -1
            for cell in children(element, "c"):
                at = column_of(cell.get("r")) if cell.get("r") else at + 1
                value = cell_value(cell, shared)
                if value is not None:
                    cells += [None] * (at + 1 - len(cells))
                    cells[at] = value
            if cells:
                yield number, cells
            element.clear()


def workbook_rows(path: str, content: bytes) -> Iterator[tuple]:
    """The first sheet's rows, or one row with the reason why there are none.  Like an
    archive, a workbook is read through before its first row is passed on."""
    def opened() -> Iterator[tuple]:
        with zipfile.ZipFile(io.BytesIO(content)) as parts:
            sheets = [s for group in children(ElementTree.fromstring(parts.read("xl/workbook.xml")), "sheets") for s in group]
            links = ElementTree.fromstring(parts.read("xl/_rels/workbook.xml.rels"))
            target = next(link.get("Target") for link in links if link.get("Id") == sheets[0].get(RELATION))
            shared = []
            if "xl/sharedStrings.xml" in parts.namelist():
                shared = [text_of(item) for item in ElementTree.fromstring(parts.read("xl/sharedStrings.xml"))]
            with parts.open(posixpath.join("/xl", target).lstrip("/")) as sheet:
                for number, cells in sheet_rows(sheet, shared):
                    yield path, number, sheets[0].get("name"), len(sheets), cells, None

    try:
        for _ in opened():
            pass
    except (*BROKEN, ElementTree.ParseError, InvalidOperation, LookupError, StopIteration, TypeError):
        yield path, None, None, None, None, UNREADABLE
        return
    yield from opened()


def workbook_cells(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of each workbook among ``files`` (path, content), with the
    sheet's name and the number of sheets; one row with a ``reason`` for each workbook
    that can't be opened."""
    columns = [part.split()[0] for part in ROWS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from in_batches(workbook_rows(path, content), columns)

    return files.select("path", "content").mapInPandas(read, ROWS)
