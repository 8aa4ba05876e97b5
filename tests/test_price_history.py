"""Rebuilding the price history: archived workbooks count from their own time."""

import datetime as dt

import pytest

from defecta import schemas
from defecta.config import DEFAULT_CONFIG
from defecta.plans import history, loads
from defecta.sources import sinks
from fixtures import GROSS, ITEM, NET, d, listing, q, ts, workbook

FOLDER = DEFAULT_CONFIG.landing_folder
RUN_TS = ts("2024-02-01 06:12:00")


def sheet(*rows):
    """A made-up price workbook of (item, gross, net) rows."""
    return workbook([("products_stm_only", [[ITEM, GROSS, NET], *rows])])


def utc(text):
    return ts(text).replace(tzinfo=dt.timezone.utc)


def stored(spark, table):
    rows = sinks.read_table(spark, table, schemas.PURCHASE_PRICES).collect()
    return sorted(map(tuple, rows), key=lambda row: tuple(map(str, row)))


def other_rows(spark):
    """Made-up rows from before the workbooks; two equal ones share a workbook's time and values."""
    same = (ts("2024-01-10 23:30:05"), d("2024-01-10"), "A", q(12), q(10))
    rows = [same, same, (ts("2024-01-15 06:00:00"), d("2024-01-15"), "C", q(6), q(5))]
    return rows, spark.createDataFrame(rows, schemas.PURCHASE_PRICES)


@pytest.fixture(params=["path", "name"])
def drained(request, spark, scratch):
    """A price table and ledger after three workbooks were loaded, the newest first."""
    if request.param == "path":
        prices, ledger = f"{scratch}/prices", f"{scratch}/ledger"
    else:
        database = f"history_{scratch[-12:]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
        prices, ledger = f"{database}.prices", f"{database}.ledger"
    sinks.append_rows(other_rows(spark)[1], prices)
    files = listing(spark, [
        (f"{FOLDER}old.xlsx", utc("2024-01-10 23:30:05") + dt.timedelta(microseconds=900_000),
         sheet(["A", 12, 10], ["B", 24, 20], ["C", 99, 90], ["D", 1, None])),
        (f"{FOLDER}mid.xlsx", utc("2024-01-20 08:00:00"), sheet(["B", None, 21])),
        (f"{FOLDER}new.xlsx", utc("2024-02-02 00:10:00"), sheet(["A", 13, 11], ["B", 26, 22]))])
    loads.price_backlog_drain(spark, files, loads.RunPaths(prices, ledger, ""), RUN_TS)
    return prices, ledger


def test_old_workbooks_loaded_late_no_longer_set_the_price(spark, drained):
    prices, ledger = drained
    report = history.rebuild_price_history(spark, prices, ledger)
    assert sorted(map(tuple, report.collect())) == [
        ("A", q(10), q(12), q(11), q(13), d("2024-02-02")),
        ("B", q(20), q(24), q(22), q(26), d("2024-02-02")),
        ("C", q(90), q(99), q(5), q(6), d("2024-01-15"))]
    old, mid, new = ts("2024-01-10 23:30:05"), ts("2024-01-20 08:00:00"), ts("2024-02-02 00:10:00")
    want = other_rows(spark)[0] + [
        (at, at.date(), item, q(gross), q(net)) for at, item, gross, net in [
            (old, "A", 12, 10), (old, "B", 24, 20), (old, "C", 99, 90), (mid, "B", 0, 21), (new, "A", 13, 11), (new, "B", 26, 22)]]
    assert stored(spark, prices) == sorted(want, key=lambda row: tuple(map(str, row)))
    assert history.rebuild_price_history(spark, prices, ledger).count() == 0
    assert stored(spark, prices) == sorted(want, key=lambda row: tuple(map(str, row)))


def test_a_load_after_a_rebuild_keeps_other_workbooks_prices(spark, drained):
    """The load of a day replaces what a rebuild put there; the next rebuild brings it back."""
    prices, ledger = drained
    history.rebuild_price_history(spark, prices, ledger)
    before = stored(spark, prices)
    late = listing(spark, [(f"{FOLDER}late.xlsx", utc("2024-01-05 08:00:00"), sheet(["E", 2, 1]))])
    loads.price_load(spark, late, ledger, prices, ts("2024-01-20 06:12:00"))
    assert len(stored(spark, prices)) == len(before)
    history.rebuild_price_history(spark, prices, ledger)
    want = before + [(ts("2024-01-05 08:00:00"), d("2024-01-05"), "E", q(2), q(1))]
    assert stored(spark, prices) == sorted(want, key=lambda row: tuple(map(str, row)))


def test_a_workbook_that_cannot_be_decoded_changes_nothing(spark, drained):
    prices, ledger = drained
    before = stored(spark, prices)
    bad = listing(spark, [(f"{FOLDER}bad.xlsx", utc("2024-01-11 08:00:00"), b"not a workbook")])
    loads.record_in_ledger(spark, loads.ledger_entry(bad, bad.first(), ts("2024-02-09 06:12:00")), ledger)
    with pytest.raises(Exception, match="bad.xlsx"):
        history.rebuild_price_history(spark, prices, ledger)
    assert stored(spark, prices) == before


def test_without_archived_workbooks_the_table_stays(spark, scratch):
    rows, df = other_rows(spark)
    sinks.append_rows(df, f"{scratch}/prices")
    assert history.rebuild_price_history(spark, f"{scratch}/prices", f"{scratch}/ledger").count() == 0
    assert stored(spark, f"{scratch}/prices") == sorted(rows, key=lambda row: tuple(map(str, row)))
