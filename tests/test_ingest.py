"""Price workbooks: decoding, cleaning, the drop-folder rules, the ledger and the daily run."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from defecta import schemas
from defecta.config import DEFAULT_CONFIG
from defecta.plans import loads
from defecta.sources import landing, sinks
from defecta.sources.xlsx import ROWS_AT_ONCE, WorkbookError, decode_columns
from fixtures import GROSS, ITEM, NET, golden_tables, listing, price_workbook, workbook

HEADERS = {"item": ITEM, "gross": GROSS, "net": NET}
T0 = dt.datetime(2025, 4, 1, 10, 0, 0)
RUN_TS = dt.datetime(2024, 1, 8, 6, 12, 0, 123456)
FOLDER = DEFAULT_CONFIG.landing_folder


def test_decode_keeps_text_codes_and_skips_other_columns():
    rows = decode_columns(price_workbook(), "products_stm_only", HEADERS)
    assert [r[0] for r in rows] == [2, 3, 4, 5, 6, 7, 8]
    assert rows[5] == (7, "007", "1.2", "1")
    assert rows[1] == (3, "B", None, "5")


def test_decode_failures():
    with pytest.raises(WorkbookError):
        decode_columns(price_workbook(), "missing", HEADERS)
    with pytest.raises(WorkbookError):
        decode_columns(workbook([("products_stm_only", [[ITEM, GROSS]])]), "products_stm_only", HEADERS)
    with pytest.raises(WorkbookError):
        decode_columns(b"not a zip", "products_stm_only", HEADERS)


def test_rows_are_found_by_header_in_any_order_and_blank_rows_skipped():
    rows = [[NET, "x", ITEM, GROSS], ["5", None, "A", 6], (4, []), (5, [None, "Итого: 1"])]
    got = decode_columns(workbook([("products_stm_only", rows)]), "products_stm_only", HEADERS)
    assert got == [(2, "A", "6", "5"), (5, None, None, None)]


def load(spark, scratch, content, run_ts=RUN_TS, name="a.xlsx"):
    files = listing(spark, [(f"{FOLDER}{name}", T0, content)])
    price_table = f"{scratch}/prices"
    result = loads.price_load(spark, files, f"{scratch}/ledger", price_table, run_ts)
    return result, sinks.read_table(spark, price_table, schemas.PURCHASE_PRICES)


def test_price_load_cleans_and_stamps(spark, scratch):
    result, prices = load(spark, scratch, price_workbook())
    assert result.rows == 5
    got = sorted((r.item_code, r.price_gross, r.price_net) for r in prices.collect())
    q = Decimal
    assert got == sorted([("A", q("12.0000"), q("10.0000")), ("B", q("0.0000"), q("5.0000")),
                          ("D", q("0.0000"), q("0.0000")), ("007", q("1.2000"), q("1.0000")),
                          ("A", q("13.2000"), q("11.0000"))])
    stamps = prices.select("load_ts", "ddate").distinct().collect()
    assert [(r.load_ts, r.ddate) for r in stamps] == [(dt.datetime(2024, 1, 8, 6, 12, 0), dt.date(2024, 1, 8))]


def test_header_only_sheet_fails_and_writes_nothing(spark, scratch):
    content = workbook([("products_stm_only", [[ITEM, GROSS, NET]])])
    with pytest.raises(ValueError):
        load(spark, scratch, content)
    assert not sinks.path_exists(spark, f"{scratch}/ledger")


def test_non_numeric_price_fails(spark, scratch):
    content = workbook([("products_stm_only", [[ITEM, GROSS, NET], ["A", "много", 1]])])
    with pytest.raises(Exception):
        load(spark, scratch, content)


def test_missing_value_texts_read_as_null(spark, scratch):
    content = workbook([("products_stm_only", [[ITEM, GROSS, NET], ["A", "N/A", 1], ["B", 2, "NULL"]])])
    result, prices = load(spark, scratch, content)
    assert [(r.item_code, r.price_gross) for r in prices.collect()] == [("A", Decimal("0.0000"))]


def test_sheet_of_only_invalid_rows_clears_the_day(spark, scratch):
    price_table = f"{scratch}/prices"
    old = spark.createDataFrame([(dt.datetime(2024, 1, 8), dt.date(2024, 1, 8), "OLD", Decimal(1), Decimal(1)),
                                 (dt.datetime(2024, 1, 7), dt.date(2024, 1, 7), "KEEP", Decimal(1), Decimal(1))],
                                schemas.PURCHASE_PRICES)
    sinks.append_rows(old, price_table)
    content = workbook([("products_stm_only", [[ITEM, GROSS, NET], ["A", 1, None], [None, 1, 2]])])
    files = listing(spark, [(f"{FOLDER}a.xlsx", T0, content)])
    result = loads.price_load(spark, files, f"{scratch}/ledger", price_table, RUN_TS)
    assert result.rows == 0
    left = sinks.read_table(spark, price_table, schemas.PURCHASE_PRICES).collect()
    assert [r.item_code for r in left] == ["KEEP"]


def test_pending_rules_and_latest(spark):
    later = T0 + dt.timedelta(hours=1)
    files = listing(spark, [
        (f"{FOLDER}a.xlsx", T0, b"x"), (f"{FOLDER}b.xlsx", later, b"x"), (f"{FOLDER}c.xlsx", later, b"x"),
        (f"{FOLDER}d.XLSX", later, b"x"), (f"{FOLDER}~$e.xlsx", later, b"x"), (f"{FOLDER}f.csv", later, b"x"),
        (f"{FOLDER}sub/g.xlsx", later, b"x"), (f"{FOLDER}h.xlsx", later, b""),
    ])
    pending = {r.path for r in landing.pending_workbooks(files, None, RUN_TS.date()).collect()}
    assert pending == {f"{FOLDER}a.xlsx", f"{FOLDER}b.xlsx", f"{FOLDER}c.xlsx"}
    latest = landing.latest_file(landing.pending_workbooks(files, None, RUN_TS.date())).collect()
    assert [r.path for r in latest] == [f"{FOLDER}c.xlsx"]


def test_ledger_excludes_files_of_other_run_dates_only(spark, scratch):
    files = listing(spark, [(f"{FOLDER}a.xlsx", T0, price_workbook()),
                            (f"{FOLDER}b.xlsx", T0 + dt.timedelta(hours=1), price_workbook())])
    ledger, prices = f"{scratch}/ledger", f"{scratch}/prices"
    first = loads.price_load(spark, files, ledger, prices, RUN_TS)
    again = loads.price_load(spark, files, ledger, prices, RUN_TS)
    assert first.path == again.path == f"{FOLDER}b.xlsx"
    entries = loads.read_ledger(spark, ledger).collect()
    assert len(entries) == 1
    assert entries[0].archive_name == "b_2024-01-08_06-12-00.xlsx"
    assert entries[0].content == price_workbook()
    nxt = loads.price_load(spark, files, ledger, prices, RUN_TS + dt.timedelta(days=1))
    assert nxt.path == f"{FOLDER}a.xlsx"
    done = loads.price_load(spark, files, ledger, prices, RUN_TS + dt.timedelta(days=2))
    assert done.path is None and done.rows == 0


def test_archive_name_rules(spark):
    df = spark.createDataFrame([("/x/a.b.xlsx",), ("/x/name",), ("/x/.hidden",), ("/x/c.",)], "path string")
    from defecta.functions.columns import archive_name

    got = [r[0] for r in df.select(archive_name(F.col("path"), dt.datetime(2024, 1, 8, 6, 12))).collect()]
    stamp = "2024-01-08_06-12-00"
    assert got == [f"a.b_{stamp}.xlsx", f"name_{stamp}", f".hidden_{stamp}", f"c_{stamp}."]


def test_workbooks_with_hidden_names_are_listed_and_loaded(spark, scratch):
    fs, root = sinks._fs_path(spark, f"{scratch}/drop")
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for n, name in enumerate(["a.xlsx", "_x.xlsx", ".x.xlsx", "~$x.xlsx", "_notes.txt"]):
        out = fs.create(path_of(root, name))
        out.write(price_workbook())
        out.close()
        fs.setTimes(path_of(root, name), 1_700_000_000_000 + 1000 * n, -1)
    fs.mkdirs(path_of(root, "_sub"))
    files = landing.landing_scan(spark, f"{scratch}/drop", "*.xlsx")
    name = lambda path: path.rsplit("/", 1)[1]
    assert {name(r.path) for r in files.collect()} == {"a.xlsx", "_x.xlsx", ".x.xlsx", "~$x.xlsx"}
    cfg = DEFAULT_CONFIG.with_(landing_folder=f"{scratch}/drop")
    paths = loads.RunPaths(f"{scratch}/prices", f"{scratch}/ledger", f"{scratch}/mart")
    loaded = loads.price_backlog_drain(spark, files, paths, RUN_TS, cfg)
    assert [name(r.path) for r in loaded] == [".x.xlsx", "_x.xlsx", "a.xlsx"] and {r.rows for r in loaded} == {5}


def test_landing_scan_of_a_missing_folder_is_empty(spark, scratch):
    assert landing.landing_scan(spark, f"{scratch}/nowhere", "*.xlsx").count() == 0


def test_daily_run_loads_records_and_refreshes(spark, scratch):
    tables = golden_tables(spark)
    paths = loads.RunPaths(f"{scratch}/prices", f"{scratch}/ledger", f"{scratch}/mart")
    sinks.append_rows(tables.purchase_prices, paths.price_table)
    files = listing(spark, [(f"{FOLDER}a.xlsx", T0, price_workbook())])
    from fixtures import LATIN

    row = loads.daily_run(spark, tables, files, paths, RUN_TS, LATIN).collect()[0]
    assert (row.loaded_path, row.price_rows, row.mart_rows) == (f"{FOLDER}a.xlsx", 5, 10)
    again = loads.daily_run(spark, tables, files, paths, RUN_TS, LATIN).collect()[0]
    assert tuple(again) == tuple(row)
    assert loads.read_ledger(spark, paths.ledger).count() == 1
    assert loads.read_mart(spark, paths.mart_table).count() == 10


def test_failed_load_stops_the_run(spark, scratch):
    tables = golden_tables(spark)
    paths = loads.RunPaths(f"{scratch}/prices", f"{scratch}/ledger", f"{scratch}/mart")
    files = listing(spark, [(f"{FOLDER}a.xlsx", T0, workbook([("other", [["x"]])]))])
    with pytest.raises(Exception):
        loads.daily_run(spark, tables, files, paths, RUN_TS)
    assert not sinks.path_exists(spark, paths.ledger)
    assert not sinks.path_exists(spark, paths.mart_table)


def test_no_pending_file_still_refreshes(spark, scratch):
    from fixtures import LATIN

    tables = golden_tables(spark)
    paths = loads.RunPaths(f"{scratch}/prices", f"{scratch}/ledger", f"{scratch}/mart")
    sinks.append_rows(tables.purchase_prices, paths.price_table)
    row = loads.daily_run(spark, tables, listing(spark, []), paths, RUN_TS, LATIN).collect()[0]
    assert (row.loaded_path, row.price_rows, row.mart_rows) == (None, 0, 10)


def bad_sheet(cell):
    """A made-up sheet whose last row, which the load would drop, has a bad gross price."""
    return workbook([("products_stm_only", [[ITEM, GROSS, NET], ["A", 2, 1], ["B", cell, None]])])


def test_bad_price_on_a_dropped_row_fails_and_changes_nothing(spark, scratch):
    files = listing(spark, [(f"{FOLDER}a.xlsx", T0, bad_sheet("много"))])
    with pytest.raises(Exception, match="is not a number"):
        loads.price_load(spark, files, f"{scratch}/ledger", f"{scratch}/prices", RUN_TS)
    with pytest.raises(Exception, match="is not a number"):
        loads.price_sheet_rejects(loads.decode_price_sheets(files)).collect()
    assert not sinks.path_exists(spark, f"{scratch}/ledger")
    assert sinks.read_table(spark, f"{scratch}/prices", schemas.PURCHASE_PRICES).count() == 0


def test_error_and_boolean_prices_fail_but_missing_values_do_not():
    from defecta.sources import xlsx

    for kind, text, fails in (("e", "#DIV/0!", True), ("b", "1", True), ("e", "#N/A", False)):
        cell = xlsx.ET.fromstring(f'<c t="{kind}"><v>{text}</v></c>')
        value = xlsx._cell_value(cell, [])
        ok = value in DEFAULT_CONFIG.null_texts or bool(xlsx._NUMBER.fullmatch(value))
        assert ok is not fails


def test_real_drop_folder(spark, tmp_path):
    """Workbooks in a folder with a subfolder and a lock file: the newest first, the next a day later."""
    import os
    from dataclasses import replace

    from fixtures import LATIN

    folder = tmp_path / "цены"
    (folder / "архив").mkdir(parents=True)
    for i, name in enumerate(["Цены 1.xlsx", "Цены 2.xlsx", "~$Цены 2.xlsx", "архив/Цены 3.xlsx"]):
        (folder / name).write_bytes(price_workbook())
        os.utime(folder / name, (1_700_000_000 + i, 1_700_000_000 + i))
    tables = golden_tables(spark)
    paths = loads.RunPaths(*(str(tmp_path / n) for n in ("prices", "ledger", "mart")))
    sinks.append_rows(tables.purchase_prices, paths.price_table)
    for day, name in enumerate(["Цены 2.xlsx", "Цены 1.xlsx", None]):
        row = loads.daily_run(spark, tables, landing.landing_scan(spark, str(folder)), paths,
                              RUN_TS + dt.timedelta(days=day), replace(LATIN, landing_folder=str(folder))).first()
        assert (row.loaded_path and row.loaded_path.rsplit("/", 1)[-1]) == name
    assert loads.read_ledger(spark, paths.ledger).count() == 2


def test_audit_of_a_file_name_delivered_twice(spark, scratch):
    """Two made-up deliveries under one name, loaded on two days, are audited each by its own day."""
    ledger, prices = f"{scratch}/ledger", f"{scratch}/prices"
    for day, rows in enumerate(([["A", 2, 1], ["B", 2, 1]], [["C", 3, 2]])):
        content = workbook([("products_stm_only", [[ITEM, GROSS, NET], *rows])])
        files = listing(spark, [(f"{FOLDER}a.xlsx", T0 + dt.timedelta(days=day), content)])
        loads.price_load(spark, files, ledger, prices, RUN_TS + dt.timedelta(days=day))
    audit = loads.ledger_audit(loads.read_ledger(spark, ledger),
                               sinks.read_table(spark, prices, schemas.PURCHASE_PRICES)).collect()
    assert sorted((r.decoded_rows, r.kept_rows, r.loaded_rows, r.matches) for r in audit) == [
        (1, 1, 1, True), (2, 2, 2, True)]


def drain_three(spark, scratch, monkeypatch, contents):
    """Drain a folder of workbooks, the newest first: the loads' results, or the error, and how many runs each job took."""
    files = listing(spark, [(f"{FOLDER}{n}.xlsx", T0 - dt.timedelta(hours=n), c) for n, c in enumerate(contents)])
    paths, sizes, load_runs = loads.RunPaths(f"{scratch}/prices", f"{scratch}/ledger", ""), [], loads.load_runs
    monkeypatch.setattr(loads, "load_runs", lambda spark, files, runs, *rest: sizes.append(len(runs)) or load_runs(spark, files, runs, *rest))
    try:
        return loads.price_backlog_drain(spark, files, paths, RUN_TS), sizes, paths
    except Exception as error:
        return error, sizes, paths


def test_workbooks_before_a_bad_one_are_loaded(spark, scratch, monkeypatch):
    error, sizes, paths = drain_three(spark, scratch, monkeypatch, [price_workbook(), b"made-up text, not a workbook", price_workbook()])
    assert isinstance(error, Exception) and sizes == [3, 1, 1]
    assert [r.path for r in loads.read_ledger(spark, paths.ledger).collect()] == [f"{FOLDER}0.xlsx"]


def test_a_long_sheet_leaves_its_task_in_parts(spark):
    """Made-up prices of more items than are handed over at once."""
    n = ROWS_AT_ONCE + 5
    content = workbook([(DEFAULT_CONFIG.sheet_name, [[ITEM, GROSS, NET], *[[f"{i:08}", i + 2, i + 1] for i in range(n)]])])
    files = spark.createDataFrame([("long.xlsx", bytearray(content))], "path string, content binary")
    rows = loads.decode_price_sheets(files).collect()
    assert [tuple(r) for r in rows] == [("long.xlsx", i + 2, f"{i:08}", i + 2, i + 1) for i in range(n)]
