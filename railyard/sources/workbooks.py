"""Survey workbooks (``.xlsx``) to the cell table ``(file, sheet, row, col, value)``.

Spark has no spreadsheet source, so each workbook is read as a binary file and
decoded inside its task with the standard library (an ``.xlsx`` file is a zip
of XML parts).  One task handles one workbook, a bounded document; all
reshaping afterwards runs on the cell table with joins.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.schemas import SURVEY_CELLS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    value = float(raw)
    return str(int(value)) if value.is_integer() and abs(value) < 1e15 else repr(value)


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def decode_xlsx(content: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(sheet, row, col, value)`` for every non-blank cell, positions 0-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")]
            part = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
            data = ElementTree.fromstring(zf.read(part))
            for cell in data.iter(f"{{{_NS['m']}}}c"):
                letters, number = _REF.match(cell.get("r")).groups()
                kind, v = cell.get("t", "n"), cell.find("m:v", _NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = _text(cell)
                elif kind == "b" and v is not None:
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif v is not None and v.text is not None:
                    value = v.text if kind in ("str", "e") else _number_text(v.text)
                else:
                    continue
                if value != "":
                    yield sheet.get("name"), int(number) - 1, _column_index(letters), value


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = [(path, *cell) for cell in decode_xlsx(bytes(content))]
            yield pd.DataFrame(rows, columns=SURVEY_CELLS.fieldNames())


def read_workbooks(spark: SparkSession, folder: str, lines: list[str] | None = None) -> DataFrame:
    """Cell table of every ``.xlsx`` workbook in ``folder`` and the folders below it.

    ``file`` is the path relative to ``folder``. ``lines`` names workbooks that must be
    present (``<line>.xlsx``); a missing one, or a folder without workbooks, raises
    before any work starts. A workbook that cannot be read fails the job.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    listing = fs.listFiles(root, True) if fs.exists(root) else None
    while listing is not None and listing.hasNext():
        found.append(listing.next().getPath().getName())
    found = [n for n in found if n.endswith(".xlsx")]
    if not found:
        raise FileNotFoundError(f"no survey workbook in {folder}")
    missing = [line for line in (lines or []) if f"{line}.xlsx" not in found]
    if missing:
        raise FileNotFoundError(f"survey workbook missing for lines {missing} in {folder}")
    base = fs.makeQualified(root).toString().rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
             .load(folder).select(F.substring("path", len(base) + 2, 1 << 16).alias("path"), "content")
             .repartition(len(found), "path"))
    return files.mapInPandas(_decode_files, SURVEY_CELLS)
