"""Workbook writing and reading: exact round trips and foreign workbooks."""

import io
import os
import zipfile
from admitflow.sources.workbooks import read_first_sheet, scan_workbooks, select_columns


def _foreign_workbook() -> bytes:
    """A workbook as spreadsheet programs write it: shared strings, cell references, gaps."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                    f'<sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                    f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                    f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>code</t></si><si><t>name</t></si>'
                    "<si><r><t>甲</t></r><r><t>大学</t></r></si><si><t>0012</t></si></sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                    '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="s"><v>2</v></c></row>'
                    '<row r="4"><c r="B4"><v>7.0</v></c></row>'
                    "</sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                    '<row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row>'
                    "</sheetData></worksheet>")
    return buf.getvalue()


def test_reader_handles_shared_strings_gaps_and_sheet_order():
    rows = list(read_first_sheet(_foreign_workbook()))
    assert rows == [(1, ["code", "name"]), (3, ["0012", "甲大学"]), (4, [None, "7"])]


def test_scan_reads_every_file_in_a_folder(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"w{i}.xlsx").write_bytes(_foreign_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    got = select_columns(scan_workbooks(spark, str(tmp_path)), ["code", "name", "missing"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        [(f"w{i}.xlsx", 3, "0012", "甲大学", None) for i in range(3)]
        + [(f"w{i}.xlsx", 4, None, "7", None) for i in range(3)])
    assert not any(name.startswith(".") for name in os.listdir(tmp_path))
