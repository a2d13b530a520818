"""Bulk ingest of .xlsx workbooks: the first sheet of every file, as text rows.

Spark has no spreadsheet source, so files are read with ``binaryFile`` and
each workbook is parsed inside ``mapInArrow`` with ``zipfile`` and
``xml.etree`` (no spreadsheet library needed on executors). A workbook cannot
be split, so parallelism comes from the number of files. Every value comes
back as text exactly as stored: codes keep their leading zeros, whole numbers
have no decimal point, missing cells are null.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{" + _NS["m"] + "}"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    """A numeric cell as text: whole numbers without a decimal point."""
    if re.fullmatch(r"-?[0-9]+", v):
        return v
    try:
        f = float(v)
    except ValueError:
        return v
    if f.is_integer() and abs(f) < 2 ** 63:
        return str(int(f))
    return repr(f)


def _text_of(node) -> str:
    """The text of a cell or shared string, without phonetic hints."""
    hints = {t for hint in node.iter(f"{_M}rPh") for t in hint.iter(f"{_M}t")}
    return "".join(t.text or "" for t in node.iter(f"{_M}t") if t not in hints)


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def read_first_sheet(content: bytes):
    """Yield (row number, list of text or None) for the first sheet's rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append(_unescape(_text_of(si)))
        with zf.open(_first_sheet_part(zf)) as part:
            last_row = 0
            for _event, row in ET.iterparse(part):
                if row.tag != f"{_M}row":
                    continue
                last_row = int(row.get("r")) if row.get("r") else last_row + 1
                values: dict[int, str | None] = {}
                for pos, c in enumerate(row.findall(f"{_M}c")):
                    ref = c.get("r")
                    idx = _column_index(_REF.match(ref).group(1)) if ref else pos
                    kind = c.get("t")
                    v = c.find(f"{_M}v")
                    if kind == "inlineStr":
                        is_node = c.find(f"{_M}is")
                        values[idx] = _unescape(_text_of(is_node)) if is_node is not None else None
                    elif v is None or v.text is None:
                        values[idx] = None
                    elif kind == "s":
                        values[idx] = shared[int(v.text)]
                    elif kind == "b":
                        values[idx] = "TRUE" if v.text == "1" else "FALSE"
                    elif kind in ("str", "e"):
                        values[idx] = _unescape(v.text)
                    else:
                        values[idx] = _number_text(v.text)
                width = max(values) + 1 if values else 0
                yield last_row, [values.get(i) for i in range(width)]
                row.clear()


# Rows per output batch: a sheet can hold a million rows, which are handed
# back to Spark in chunks rather than all at once.
ROWS_PER_BATCH = 10_000

SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every row below the header of each workbook's first sheet.

    Output: path (file name), row_no (sheet row; the header is row 1), header
    and cells (text aligned to the header, null where a cell is missing).
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def flush(paths, row_nos, headers, cells):
        return pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(row_nos, pa.int64()),
             pa.array(headers, pa.list_(pa.string())), pa.array(cells, pa.list_(pa.string()))],
            names=["path", "row_no", "header", "cells"])

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                name = posixpath.basename(path)
                header = None
                paths, row_nos, headers, cells = [], [], [], []
                for row_no, values in read_first_sheet(content):
                    if header is None:
                        header = [v if v is not None else "" for v in values]
                        continue
                    paths.append(name)
                    row_nos.append(row_no)
                    headers.append(header)
                    cells.append(values + [None] * (len(header) - len(values)))
                    if len(paths) >= ROWS_PER_BATCH:
                        yield flush(paths, row_nos, headers, cells)
                        paths, row_nos, headers, cells = [], [], [], []
                if paths:
                    yield flush(paths, row_nos, headers, cells)

    return files.mapInArrow(run, SHEET_ROWS)


def select_columns(sheet_rows: DataFrame, columns) -> DataFrame:
    """Pick named columns from scanned rows by header name (null when a file lacks one)."""
    def pick(name: str):
        position = F.array_position(F.col("header"), F.lit(name))
        return F.when(position > 0, F.get(F.col("cells"), (position - 1).cast("int")))

    return sheet_rows.select("path", "row_no", *[pick(c).alias(c) for c in columns])
