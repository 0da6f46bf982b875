"""Parse Excel workbooks (.xlsx) into rows of text cells. Each task parses the files in its partition."""

import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

ROWS_PER_BATCH = 10_000

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
_WORKBOOK_READ_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)


def _iter_elements(
    workbook: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements with the given tag from a workbook's XML part, ignoring namespaces."""
    with workbook.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _get_first_sheet_path(workbook: ZipFile) -> str:
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.get("Id"): rel.get("Target", "") for rel in relationships}
    sheets = _iter_elements(workbook, "xl/workbook.xml", "sheet")
    target = [
        targets[rel_id]
        for sheet in sheets
        for name, rel_id in sheet.items()
        if name.endswith("}id")
    ][0]
    return target[1:] if target.startswith("/") else f"xl/{target}"


def _parse_rich_text(holder: ElementTree.Element) -> str:
    """Concatenate an element's text runs and decode escapes such as ``_x000D_``, used for characters XML forbids."""
    text = "".join(
        run.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for run in holder.iterfind(path)
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _parse_cell_text(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is"))) or None
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)] or None
    if cell_type in (None, "n") and re.search(r"[eE]|\..{9}", value):
        # Stored values can have floating-point noise or exponents; spreadsheets display 15 significant digits.
        return format(Decimal(f"{float(value):.15g}"), "f")
    return str(value == "1") if cell_type == "b" else value


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's column number: 1 for ``A7``, 28 for ``AB7``, or 0 if it has no letters."""
    letters = re.match("[A-Z]{0,3}", cell_ref)[0]
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _iter_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    with ZipFile(BytesIO(content)) as workbook:
        part_path = "xl/sharedStrings.xml"
        shared_strings = (
            list(map(_parse_rich_text, _iter_elements(workbook, part_path, "si")))
            if part_path in workbook.namelist()
            else []
        )
        row_number = 0
        for row in _iter_elements(workbook, _get_first_sheet_path(workbook), "row"):
            row_number, cells = int(row.get("r", row_number + 1)), []
            for cell in row.iterfind("{*}c"):
                cells += [None] * (
                    _parse_column_number(cell.get("r", "")) - 1 - len(cells)
                )
                cells.append(_parse_cell_text(cell, shared_strings))
            yield row_number - 1, cells


def _iter_workbook_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        try:
            for row_no, cells in _iter_sheet_rows(file.pop("content")):
                yield {**file, "row_no": row_no, "cells": cells}
        except _WORKBOOK_READ_ERRORS as error:
            yield {**file, "error": repr(error)}


def _parse_workbook_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = _iter_workbook_rows(batches)
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _SHEET_ROW_SCHEMA)


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse each workbook's first sheet into rows (file_id, file_name, row_no, cells, error), numbered from 0.

    Cells are strings, or null if empty. A file that can't be fully parsed produces a row
    with an ``error`` and no cells, possibly after some valid rows.
    """
    # Pickle this module by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    repartitioned = workbooks.select("file_id", "file_name", "content").repartition(
        "file_id"
    )
    return repartitioned.mapInArrow(
        _parse_workbook_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )
