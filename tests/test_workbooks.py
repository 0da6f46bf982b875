"""Tests for .xlsx ingestion using synthetic workbooks, some of them intentionally corrupt."""

from io import BytesIO
from zipfile import ZipFile

import pytest

from tallyhouse.ingest import jobs
from tallyhouse.plans.jobs import ingestion_run
from tallyhouse.sources.workbooks import parse_workbooks
from tests.support import (
    make_csv_file_row,
    make_input_df,
    to_sorted_tuples,
    write_inputs,
)

NAMESPACES = 'xmlns="urn:example:sheet" xmlns:r="urn:example:links"'


def make_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an .xlsx workbook whose first sheet is stored in sheet2.xml."""
    parts = {
        "xl/workbook.xml": f'<workbook {NAMESPACES}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {NAMESPACES}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NAMESPACES}/>",
        "xl/worksheets/sheet2.xml": f"<worksheet {NAMESPACES}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_text_rows_xml(*lines: str) -> str:
    rows = (
        "".join(
            f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in line.split("|")
        )
        for line in lines
    )
    return "".join(f"<row>{row}</row>" for row in rows)


def test_parsing_preserves_cell_positions_and_text(spark):
    shared_strings = "<si><r><t>R &amp; </t></r><r><t>é_x000D_</t></r><rPh><t>reading aid</t></rPh></si>"
    sheet_data = """<row r="3"><c r="B3" t="s"><v>0</v></c><c r="AA3"><f>1+1</f><v>2.50</v></c></row>
        <row><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c/><c t="str"><v>007</v></c></row>"""
    files_df = make_input_df(
        spark,
        "landed_files",
        [{"file_name": "a.xlsx", "content": make_workbook(sheet_data, shared_strings)}],
    )
    assert to_sorted_tuples(parse_workbooks(files_df), "row_no", "cells") == [
        (2, [None, "R & é\r", *[None] * 24, "2.50"]),
        (3, ["True", None, None, "007"]),
    ]


def test_rejects_unknown_kind(spark, empty_data_dir):
    with pytest.raises(ValueError, match="Unknown kind"):
        jobs.ingest_workbooks(spark, empty_data_dir, kind="results")


def test_ingestion_routes_workbooks_by_file_name_and_reports_load_status(
    spark, tmp_path, warehouse
):
    amount_rows_xml = (
        "<row><c><v>1.5E7</v></c></row><row><c><v>41.999999999999993</v></c></row>"
    )
    contents = {
        "pca.xlsx": make_workbook(
            make_text_rows_xml("District Name|TOT_P", "Hill|12", "Total|12")
        ),
        "affidavits.xlsx": make_workbook(
            make_text_rows_xml("Total Assets") + amount_rows_xml
        ),
        "datagov.xlsx": make_workbook(make_text_rows_xml("seats", "40")),
        "census.xlsx": b"",
        "census.xlsx.part": b"",
    }
    workbooks = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    input_dir = write_inputs(
        tmp_path,
        landed_workbooks=workbooks,
        landed_files=[make_csv_file_row("pca.csv", "District Name", "Dale")],
    )
    jobs.ingest_census_files(spark, input_dir, warehouse.root)
    report_df = jobs.ingest_excel_workbooks(spark, input_dir, warehouse.root)
    assert to_sorted_tuples(
        report_df.selectExpr(
            "file_id", "kind", "loaded_rows", "control_total", "error IS NOT NULL"
        )
    ) == [
        (1, "census", 1, 12, False),
        (2, "affidavits", 2, 15_000_042, False),
        (3, "opendata", 1, None, False),
        (4, "census", 0, None, True),
        (5, None, 0, None, False),
    ]
