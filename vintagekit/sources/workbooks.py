"""Decode a folder of ``.xlsx`` workbooks into the release grid, on the executors.

Files are listed and read by Spark (``binaryFile``), one workbook per row, and each task unpacks
its workbooks with the standard library (``zipfile`` + ``xml.etree``): shared and inline strings,
numbers as stored whatever their format, booleans, and cached formula results. Empty text is NULL.
Rows keep the sheet's own row numbers (0-based), blank rows included, and every row is padded to
the sheet's width, so positions match what a spreadsheet reader sees.
"""

from __future__ import annotations

import sys

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.sources.tables import Tables

# Functions of this module run inside Python tasks; ship them by value so executors do not need
# this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_SCHEMA = "release_id string, row_idx int, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """All formatted runs of a text, without the phonetic hints that may stand beside them."""
    return "".join(t.text or "" for t in [*el.findall("m:t", _NS), *el.findall("m:r/m:t", _NS)])


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def sheet_names(content: bytes) -> list[str]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        return [s.get("name") for s in ET.fromstring(z.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)]


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise KeyError(sheet)
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def read_sheet(content: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet as lists of text (``None`` for empty cells), blank rows included."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        path = _sheet_path(z, sheet)
        rows: dict[int, dict[int, str]] = {}
        width = 0
        next_row = 0
        with z.open(path) as f:
            for _, el in ET.iterparse(f):
                if el.tag == f"{{{_NS['m']}}}dimension":
                    last_ref = _CELL_REF.match(el.get("ref", "").split(":")[-1])
                    if last_ref:
                        width = max(width, _column_index(last_ref.group(1)) + 1)
                    continue
                if el.tag != f"{{{_NS['m']}}}row":
                    continue
                r = int(el.get("r")) - 1 if el.get("r") else next_row
                next_row = r + 1
                cells: dict[int, str] = {}
                next_col = 0
                for c in el.findall("m:c", _NS):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    kind, v = c.get("t", "n"), c.find("m:v", _NS)
                    if kind == "inlineStr":
                        is_ = c.find("m:is", _NS)
                        value = _text(is_) if is_ is not None else None
                    elif v is None or v.text is None:
                        value = None
                    elif kind == "s":
                        value = strings[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text
                    if value:
                        cells[col] = value
                        width = max(width, col + 1)
                rows[r] = cells
                el.clear()
    last = max(rows) if rows else -1
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(last + 1)]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for release_id, content, sheet in zip(b["release_id"], b["content"], b["sheet"]):
            try:
                rows = read_sheet(content, sheet if isinstance(sheet, str) else None)
            except Exception:      # no such sheet, or content that is broken in any way
                continue
            yield pd.DataFrame({"release_id": [release_id] * len(rows),
                                "row_idx": list(range(len(rows))), "cells": rows})


def decode_folder(spark: SparkSession, folder: str, sheet: str | None = None,
                     manifest: DataFrame | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """Grid rows ``(release_id, row_idx, cells)`` of every workbook under ``folder``.

    ``release_id`` is the file name without extension. The sheet is ``sheet``, or, with a
    ``manifest``, each release's ``sheet_name``; with neither, the first sheet. Files
    that the manifest does not list, lack the sheet or are broken give no rows.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder)
             .select(F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1).alias("release_id"), "content"))
    if manifest is not None:
        files = files.join(manifest.select("release_id", F.col("sheet_name").alias("sheet")),
                           "release_id")
    else:
        files = files.withColumn("sheet", F.lit(sheet).cast("string"))
    return files.mapInPandas(_decode_batches, GRID_SCHEMA)


def decode_listed(workbooks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Grid rows of the sheet that each manifest release names, from a table of files
    (``source_file``, ``content``). Unlisted, broken and absent files give no rows."""
    listed = manifest.select("release_id", "source_file", F.col("sheet_name").alias("sheet"))
    return workbooks.join(listed, "source_file").select("release_id", "content", "sheet").mapInPandas(_decode_batches, GRID_SCHEMA)


def decode_tabs(workbooks: DataFrame) -> DataFrame:
    """Rows ``(source_file, sheet_name, row_idx, cells)`` of every tab of every file. A tab that can't be read
    gives one row without position and cells, and so does a file, which has no tab name either."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for source, content in zip(b["source_file"], b["content"]):
                for tab, rows in tabs(content):
                    yield pd.DataFrame({"source_file": source, "sheet_name": tab, "row_idx": range(len(rows)) if rows else [None],
                                        "cells": rows or [None]})

    def tabs(content: bytes):
        try:
            names = sheet_names(content)
        except Exception:          # not a workbook, or broken off
            names = [None]
        for name in names:
            try:
                yield name, name and read_sheet(content, name)
            except Exception:
                yield name, None

    return workbooks.select("source_file", "content").mapInPandas(decode, "source_file string, sheet_name string, row_idx int, cells array<string>")


def decode_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release sheets of all workbook files as a grid, one row per sheet row, all cells as text."""
    t = Tables(spark, tables_dir)
    return decode_listed(t.release_workbooks, t.workbook_manifest)
