"""Reading named columns of one sheet from Excel workbooks, in parallel.

Spark has no Excel source, so workbooks travel as bytes (``binaryFile``
content) and are decoded inside ``mapInArrow``: one workbook per row, many
workbooks per task, columns emitted as text so that codes keep their
leading zeros. Typing happens afterwards in Spark, where a bad number
fails the cast. Only cell values are read: the sheet is found through the
workbook's relationships; shared strings, inline strings, numbers and
cached formula results are decoded. Columns that must hold numbers are
checked here, where every row is seen, also those a later step drops.
"""

from __future__ import annotations

import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator, Mapping
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_STRICT_REL_ID = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"
_COLUMN = re.compile(r"[A-Z]+")
ROWS_AT_ONCE = 10_000
_NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


class WorkbookError(ValueError):
    """A workbook lacks the sheet or a header, or is not a workbook at all."""


class CellError(str):
    """The text of an error cell, such as #DIV/0!."""


@functools.lru_cache(1024)  # asked for every element of a sheet
def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text_of(elem) -> str:
    """Concatenated text of <t> descendants, skipping phonetic runs."""
    parts = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


@functools.lru_cache(1024)
def _column_index(letters: str) -> int:
    """The index of a column from its letters: A is 0."""
    if not _COLUMN.fullmatch(letters):
        raise ValueError(f"no column {letters!r}")
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_member(z: zipfile.ZipFile, sheet: str) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for elem in book.iter():
        if _local(elem.tag) == "sheet" and elem.get("name") == sheet:
            rel_id = elem.get(_REL_ID) or elem.get(_STRICT_REL_ID)
            break
    if rel_id is None:
        raise WorkbookError(f"no sheet named {sheet!r}")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise WorkbookError(f"sheet {sheet!r} has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        for child in cell:
            if _local(child.tag) == "is":
                return _text_of(child)
        return None
    value = None
    for child in cell:
        if _local(child.tag) == "v":
            value = child.text
    if value is None:
        return None
    if kind == "e":
        return CellError(value)
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind == "s":
        return shared[int(value)]
    return value


def sheet_rows(content: bytes, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every row of a sheet that has a value."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as exc:
        raise WorkbookError("not an xlsx workbook") from exc
    with z:
        member = _sheet_member(z, sheet)
        shared = _shared_strings(z)
        with z.open(member) as fh:
            position = 0
            for _, elem in ET.iterparse(fh, events=("end",)):
                if _local(elem.tag) != "row":
                    continue
                position += 1
                number = int(elem.get("r", position))
                position = number
                cells = {}
                for i, cell in enumerate(c for c in elem if _local(c.tag) == "c"):
                    ref = cell.get("r")
                    col = _column_index(ref.rstrip("0123456789")) if ref else i
                    value = _cell_value(cell, shared)
                    if value is not None and value != "":
                        cells[col] = value
                elem.clear()
                if cells:
                    yield number, cells


def decode_columns(content: bytes, sheet: str, headers: Mapping[str, str],
                   numbers: Collection[str] = (), null_texts: Collection[str] = ()) -> list[tuple]:
    """Rows after the header of one sheet, with the columns named by header text.

    A cell of a column in ``numbers`` must hold a number or one of
    ``null_texts``, or ``WorkbookError`` names the row. In other columns an
    error cell reads as empty.

    Returns (row_number, text of each requested column...) per row that has
    a value in any column. Missing sheet or header raises ``WorkbookError``.
    """
    rows = sheet_rows(content, sheet)
    header_row = None
    out = []
    for number, cells in rows:
        if header_row is None:
            if number != 1:
                break
            header_row = cells
            positions = {}
            for name, header in headers.items():
                found = [c for c, v in header_row.items() if v == header]
                if not found:
                    raise WorkbookError(f"sheet {sheet!r} has no column {header!r}")
                positions[name] = min(found)
            continue
        row = [number]
        for name, column in positions.items():
            value = cells.get(column)
            if name not in numbers:
                value = None if isinstance(value, CellError) else value
            elif value is not None and value not in null_texts and not _NUMBER.fullmatch(value):
                raise WorkbookError(f"row {number}, column {headers[name]!r}: {str(value)!r} is not a number")
            row.append(value)
        out.append(tuple(row))
    if header_row is None:
        raise WorkbookError(f"sheet {sheet!r} has no header row")
    return out


def xlsx_scan(files: DataFrame, sheet: str, columns: Mapping[str, str], numbers: Collection[str] = (),
              null_texts: Collection[str] = (), key: Collection[str] = ("path",)) -> DataFrame:
    """Decode one sheet of every workbook in ``files`` (columns ``path``, ``content`` and ``key``).

    ``columns`` maps output names to header texts. Output: the ``key``
    columns, ``row_number`` and one text column per requested column. A
    workbook without the sheet or a header, or with a bad number, fails the
    job, naming the file. Workbooks are spread over the tasks by ``path``.
    """
    names, key = list(columns), list(key)
    schema = T.StructType([files.schema[k] for k in key]
                          + [T.StructField("row_number", T.IntegerType())]
                          + [T.StructField(n, T.StringType()) for n in names])
    header_map, nulls = dict(columns), frozenset(null_texts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                try:
                    decoded = decode_columns(batch.column("content")[i].as_py(), sheet, header_map, numbers, nulls)
                except WorkbookError as exc:
                    raise WorkbookError(f"{path}: {exc}") from exc
                for first in range(0, len(decoded), ROWS_AT_ONCE):
                    part = decoded[first:first + ROWS_AT_ONCE]
                    row_number, *texts = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.repeat(batch.column(k)[i], len(part)) for k in key), pa.array(row_number, pa.int32()),
                         *(pa.array(values, pa.string()) for values in texts)], names=[*key, "row_number", *names])

    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism  # few workbooks share a task by chance
    wanted = list(dict.fromkeys([*key, "path", "content"]))
    return files.select(*wanted).repartition(tasks, "path").mapInArrow(decode, schema)
