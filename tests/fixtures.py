"""Small hand-made tables for operator tests, with the Latin labels of the worked examples."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

from defecta import schemas
from defecta.config import MartConfig
from defecta.sources.tables import SourceTables

# The worked examples use Latin labels; the jobs take them from the config.
LATIN = MartConfig(
    own_brand_classes=("OWN",),
    region_columns=(("buffer_central", "CENTRAL"), ("buffer_south", "REGIONAL")),
    central="CENTRAL", regional="REGIONAL", central_ab="CENTRAL_AB", regional_ab="REGIONAL_AB",
    db_label_db="DB", db_label_other="NOT_DB",
)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def q(v) -> Decimal | None:
    return None if v is None else Decimal(str(v))


def golden_tables(spark) -> SourceTables:
    """Inputs of the hand-worked mart for run date 2024-01-08 (window 5-7 January)."""
    dictionary = [(1, "A", "OWN"), (1, "A", "OWN"), (2, "B", "OWN"), (3, "C", "OWN"), (4, "-", "OWN"),
                  (5, "E", "OTHER"), (6, "F", "OWN"), (7, None, "OWN")]
    dim = [(1, "A", 10, "Acme", "North"), (2, "B", 20, "Borea", "South"), (3, "C", 10, "Acme", "North"),
           (4, "-", 10, "Acme", "North"), (5, "E", 20, "Borea", "South"), (7, "G", 20, "Borea", "South")]
    buffers = [("2024-01-04", 1, 30, 0, "DB APT"), ("2024-01-05", 1, 30, 9, "DB APT"),
               ("2024-01-06", 1, 30, 0, "DB APT"), ("2024-01-07", 1, 30, None, "DB APT"),
               ("2024-01-08", 1, 30, 0, "DB APT"), ("2024-01-05", 2, 60, 12, "DB"),
               ("2024-01-06", 2, 60, -1, "Symphony"), ("2024-01-07", 3, 15, 6, "OTHER"),
               ("2024-01-05", 4, 10, 10, "DB"), ("2024-01-05", 5, 10, 10, "DB"),
               ("2024-01-05", 6, 10, 10, "DB"), ("2024-01-05", 7, 10, 10, "DB")]
    snaps = [("2024-01-05 09:00:00", 1, 10, 31, 7, 100, 0), ("2024-01-05 16:00:00", 1, 10, 31, 7, 12, 2),
             ("2024-01-05 18:00:00", 1, 15, 36, 31, 2, 0), ("2024-01-06 15:59:59", 1, 10, 31, 7, 40, 0),
             ("2024-01-07 17:00:00", 1, 10, 31, 7, 6, 0), ("2024-01-07 20:00:00", 1, 10, 31, 7, 6, 0),
             ("2024-01-05 17:00:00", 2, 15, 34, 26, 50, 0), ("2024-01-05 17:00:00", 2, 26, 31, 25, 1, 4),
             ("2024-01-06 17:00:00", 2, 10, 99, 7, 500, 0), ("2024-01-06 17:00:00", 2, 10, 31, 44, 500, 0),
             ("2024-01-07 17:00:00", 3, 126, 39, 7, 8, 0)]
    prices = [("2023-12-01 00:00:00", "2023-12-01", "A", 12, 10), ("2024-01-06 00:00:00", "2024-01-06", "A", 13.2, 11),
              ("2024-01-08 00:00:00", "2024-01-08", "A", 24, 20), ("2024-01-06 00:00:00", "2024-01-06", "B", 0, 5)]
    lists = [("2024-01-05 10:00:00", 1, 1), ("2024-01-06 10:00:00", 1, None), ("2024-01-04 23:59:59", 2, 1),
             ("2024-01-06 08:00:00", 2, 1), ("2024-01-06 12:00:00", 2, 0)]
    return SourceTables(
        product_dictionary=spark.createDataFrame(dictionary, schemas.PRODUCT_DICTIONARY),
        product_dim=spark.createDataFrame(dim, schemas.PRODUCT_DIM),
        buffers=spark.createDataFrame([(d(a), b, q(c), q(e), f) for a, b, c, e, f in buffers], schemas.BUFFERS),
        stock_snapshots=spark.createDataFrame(
            [(ts(a), b, c, e, f, q(g), q(h)) for a, b, c, e, f, g, h in snaps], schemas.STOCK_SNAPSHOTS),
        purchase_prices=spark.createDataFrame(
            [(ts(a), d(b), c, q(e), q(f)) for a, b, c, e, f in prices], schemas.PURCHASE_PRICES),
        purchase_lists=spark.createDataFrame([(ts(a), b, c) for a, b, c in lists], schemas.PURCHASE_LISTS),
    )


# Expected mart rows with the default switches, in the mart's column order.
GOLDEN_MART = [
    ("2024-01-05", "CENTRAL_AB", 1, 10, "Acme", "North", "A", 1, 0, "NOT_DB", 1, 10, 30, 10, 12),
    ("2024-01-05", "REGIONAL_AB", 1, 10, "Acme", "North", "A", 1, 1, "NOT_DB", 1, 2, 9, 10, 12),
    ("2024-01-06", "CENTRAL_AB", 1, 10, "Acme", "North", "A", 1, 0, "NOT_DB", 0, 40, 30, 11, 13.2),
    ("2024-01-07", "CENTRAL_AB", 1, 10, "Acme", "North", "A", 1, 0, "NOT_DB", 0, 12, 30, 11, 13.2),
    ("2024-01-05", "CENTRAL", 2, 20, "Borea", "South", "B", 1, 0, "DB", 0, 50, 60, 0, 0),
    ("2024-01-05", "REGIONAL", 2, 20, "Borea", "South", "B", 1, 1, "DB", 0, -3, 12, 0, 0),
    ("2024-01-06", "CENTRAL", 2, 20, "Borea", "South", "B", 1, 1, "NOT_DB", 1, 0, 60, 5, 0),
    ("2024-01-06", "CENTRAL", 2, 20, "Borea", "South", "B", 1, 1, "NOT_DB", 0, 0, 60, 5, 0),
    ("2024-01-07", "REGIONAL", 3, 10, "Acme", "North", "C", 1, 1, "NOT_DB", 0, 0, 15, 0, 0),
    ("2024-01-07", "REGIONAL", 3, 10, "Acme", "North", "C", 1, 0, "NOT_DB", 0, 8, 6, 0, 0),
]


def golden_row(r):
    return (d(r[0]), *r[1:11], *(q(v).quantize(Decimal("0.0001")) for v in r[11:]))


# Header texts of the price sheet, as the buyers' workbooks write them.
ITEM, GROSS, NET = "Код товара И", "Закупочная цена с НДС", "Закупочная цена без НДС"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared: list[str]) -> str:
    out = []
    for rn, row in rows:
        cells = []
        for ci, value in enumerate(row):
            ref = f"{_col(ci)}{rn}"
            if value is None:
                continue
            if isinstance(value, tuple) and value[0] == "s":
                shared.append(value[1])
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(value, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        out.append(f'<row r="{rn}">{"".join(cells)}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{ns}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(sheets: list[tuple[str, list]]) -> bytes:
    """An xlsx file with the given sheets; each sheet is a list of rows (row 1 first).

    A cell is a number, an inline string, None (no cell) or ("s", text) for a
    shared string. A row may be given as (row_number, cells) to leave gaps.
    """
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared: list[str] = []
    parts = {}
    entries, rels = [], []
    for i, (name, rows) in enumerate(sheets, start=1):
        numbered = [r if isinstance(r, tuple) and len(r) == 2 and isinstance(r[0], int) and isinstance(r[1], list)
                    else (n, r) for n, r in enumerate(rows, start=1)]
        parts[f"xl/worksheets/sheet{i}.xml"] = _sheet_xml(numbered, shared)
        entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append(f'<Relationship Id="rId{i}" Type="{rns}/worksheet" Target="worksheets/sheet{i}.xml"/>')
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{ns}" xmlns:r="{rns}"><sheets>{"".join(entries)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                       + "".join(rels) + "</Relationships>"),
    }
    if shared:
        sst = "".join(f"<si><t>{escape(t)}</t></si>" for t in shared)
        members["xl/sharedStrings.xml"] = f'<sst xmlns="{ns}">{sst}</sst>'
    members.update(parts)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in members.items():
            z.writestr(zipfile.ZipInfo(name, date_time=(2024, 1, 1, 0, 0, 0)), xml)
    return buf.getvalue()


def price_workbook() -> bytes:
    """The price-sheet example: a summary sheet first, then the price sheet with an unused column."""
    rows = [
        ["Наименование", ITEM, GROSS, NET],
        ["a", "A", 12, 10],
        ["b", "B", None, 5],
        ["c", "C", 7, None],
        ["x", None, 7, 6],
        ["d", "D", 0, 0],
        ["z", ("s", "007"), 1.2, 1],
        ["a2", "A", 13.2, 11],
    ]
    return workbook([("Сводка", [["итоги"]]), ("products_stm_only", rows)])


def listing(spark, files: list[tuple[str, dt.datetime, bytes]]):
    """A drop-folder listing DataFrame like Spark's binaryFile source gives."""
    return spark.createDataFrame([(p, m, len(c), c) for p, m, c in files], schemas.LANDING_FILES)
