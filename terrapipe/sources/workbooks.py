"""Decode XLSX workbooks into headerless cell rows.

An XLSX file is a zip of XML parts.  Each workbook is decoded inside one task
(a zip cannot be split), with ``zipfile`` and ``xml.etree``; Spark spreads the
files over tasks.  Output rows are ``(file, sheet_idx, row_idx, cells)``:
sheets in workbook order and rows by their sheet row number, both from 0, one
row per sheet row holding a value, cells left to right up to the last cell
element of the row (styled empty cells included), NULL for empty cells.

Cell text: shared and inline strings as stored; numbers as their stored text;
booleans as ``TRUE``/``FALSE``; numbers in a date style as ISO text
(``yyyy-MM-dd 00:00:00``, with the time of day when there is one), because a
serial day number cast to a date would be read as a year.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Full names are looked up much faster than names with a prefix.
_CELL, _VALUE, _INLINE = (f"{{{_NS['m']}}}{name}" for name in ("c", "v", "is"))
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_DIGITS = "0123456789"

# What a damaged file, or one that is no workbook, can raise.
UNREADABLE = (zipfile.BadZipFile, ElementTree.ParseError, LookupError, ValueError, TypeError, AttributeError, zlib.error)

DECODED = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@functools.lru_cache(4096)
def _column_of(ref: str) -> int:
    """Column of a cell reference."""
    return _column_index(_CELL_REF.match(ref).group(1))


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy") or "mm:" in code or "h" in code
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[str]:
    """Worksheet part names in workbook order."""
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    parts = []
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        parts.append(target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target)))
    return parts


def _serial_to_text(value: str) -> str:
    moment = _EPOCH + dt.timedelta(days=float(value))
    moment = moment.replace(microsecond=0) if moment.microsecond < 500000 else (
        moment + dt.timedelta(seconds=1)).replace(microsecond=0)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def decode_workbook(content: bytes, max_sheets: int | None = None) -> Iterator[tuple[int, int, list]]:
    """Yield ``(sheet_idx, row_idx, cells)`` for the non-empty rows of all, or the first, sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        dates = _date_styles(z)
        for sheet_idx, part in enumerate(_sheet_parts(z)[:max_sheets]):
            root = ElementTree.fromstring(z.read(part))
            row_idx = -1
            for row in root.iterfind("m:sheetData/m:row", _NS):
                # A row without a number follows the one before it.
                row_idx = int(row.get("r")) - 1 if row.get("r") else row_idx + 1
                values = {}
                width = 0
                col = -1
                for c in row.findall(_CELL):
                    ref = c.get("r")
                    # One digit of the row number is enough to tell the column.
                    col = _column_of(ref[:len(ref.rstrip(_DIGITS)) + 1]) if ref else col + 1
                    width = max(width, col + 1)
                    kind = c.get("t", "n")
                    v = c.find(_VALUE)
                    if kind == "inlineStr":
                        is_node = c.find(_INLINE)
                        text = _text(is_node) if is_node is not None else None
                    elif v is None or v.text is None:
                        text = None
                    elif kind == "s":
                        text = strings[int(v.text)]
                    elif kind == "b":
                        text = "TRUE" if v.text.strip() == "1" else "FALSE"
                    elif kind == "n" and int(c.get("s", "0")) in dates:
                        text = _serial_to_text(v.text)
                    else:
                        text = v.text
                    if text is not None:
                        values[col] = text
                if values:
                    yield sheet_idx, row_idx, [values.get(i) for i in range(width)]


def _decode_files(max_sheets: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                try:
                    rows = [(file, *row, None) for row in decode_workbook(content, max_sheets)]
                except UNREADABLE as err:
                    rows = [(file, None, None, None, f"{type(err).__name__}: {err}")]
                yield pd.DataFrame(rows, columns=DECODED.fieldNames())

    return run


def read_workbooks(files: DataFrame, max_sheets: int | None = None) -> DataFrame:
    """Cell rows of every workbook in ``files`` (columns ``file`` and ``content``).

    A file that cannot be decoded gives one row with NULL cells and its ``error``;
    it does not stop the others.
    """
    return files.select("file", "content").mapInPandas(_decode_files(max_sheets), DECODED)


def read_workbook_folder(spark: SparkSession, path: str, max_sheets: int | None = None) -> DataFrame:
    """Cell rows of every ``.xlsx`` file under ``path``, keyed by the file's path."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true").load(path)
        .select(F.col("path").alias("file"), "content")
    )
    return read_workbooks(files, max_sheets)
