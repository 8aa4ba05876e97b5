"""Streams: late rows update their own day, restarts count no row twice, replays are idempotent."""

import datetime as dt
import glob
import os
from decimal import Decimal

from defecta import schemas
from defecta.plans import mart
from defecta.sources.tables import SourceTables
from defecta.streaming import prices as price_streams
from defecta.streaming import stock as stock_streams
from fixtures import LATIN, golden_tables, q, ts

SPAN = dt.date(2024, 1, 4), dt.date(2024, 1, 8)


def snap(t, group=1, dept=10, storage=31, gg=7, amount=1, reserve=0):
    return (ts(t), group, dept, storage, gg, q(amount), q(reserve))


def drop(spark, folder, name, rows, schema):
    """Add one file of rows to a feed folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def daily(spark, scratch):
    return {(r.ddate, r.group_code): (r.available, r.from_evening)
            for r in stock_streams.daily_from_location(
                stock_streams.read_location_stock(spark, f"{scratch}/loc")).collect()}


def test_stock_stream_late_rows_and_restart(spark, scratch):
    feed, loc, ckpt = f"{scratch}/feed", f"{scratch}/loc", f"{scratch}/ckpt"
    drop(spark, feed, "f1", [snap("2025-03-03 09:00:00", amount=5), snap("2025-03-04 18:00:00", amount=7)],
         schemas.STOCK_SNAPSHOTS)
    stock_streams.run_stock_stream(spark, f"{feed}/*", loc, ckpt, max_files_per_trigger=1)
    first = daily(spark, scratch)
    assert first[(dt.date(2025, 3, 3), 1)] == (Decimal("5.0000"), False)
    # A late evening row for the 3rd and a repeated row arrive in a second file.
    drop(spark, feed, "f2", [snap("2025-03-03 17:00:00", amount=2), snap("2025-03-04 18:00:00", amount=7)],
         schemas.STOCK_SNAPSHOTS)
    stock_streams.run_stock_stream(spark, f"{feed}/*", loc, ckpt, max_files_per_trigger=1)
    stock_streams.run_stock_stream(spark, f"{feed}/*", loc, ckpt, max_files_per_trigger=1)
    got = daily(spark, scratch)
    assert got[(dt.date(2025, 3, 3), 1)] == (Decimal("2.0000"), True)
    assert got[(dt.date(2025, 3, 4), 1)] == (Decimal("14.0000"), True)


def test_shortage_stream_equals_the_batch_mart(spark, scratch):
    tables = golden_tables(spark)
    feed = f"{scratch}/feed"
    rows = tables.stock_snapshots.collect()
    drop(spark, feed, "f1", rows[:5], schemas.STOCK_SNAPSHOTS)
    drop(spark, feed, "f2", rows[5:], schemas.STOCK_SNAPSHOTS)
    streamed = stock_streams.shortage_stream(spark, tables, f"{feed}/*", f"{scratch}/loc", f"{scratch}/mart",
                                             f"{scratch}/ckpt", *SPAN, LATIN, max_files_per_trigger=1)
    batch = mart.shortage_mart(tables, *SPAN, LATIN)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_shortage_stream_fills_a_day_without_snapshots(spark, scratch):
    golden = golden_tables(spark)
    without_6th = golden.stock_snapshots.where("cast(snapshot_ts as date) <> date'2024-01-06'")
    tables = SourceTables(golden.product_dictionary, golden.product_dim, golden.buffers, without_6th,
                          golden.purchase_prices, golden.purchase_lists)
    feed = f"{scratch}/feed"
    rows = sorted(without_6th.collect(), key=lambda r: r.snapshot_ts)
    drop(spark, feed, "f1", [r for r in rows if r.snapshot_ts.day == 5], schemas.STOCK_SNAPSHOTS)
    drop(spark, feed, "f2", [r for r in rows if r.snapshot_ts.day == 7], schemas.STOCK_SNAPSHOTS)
    streamed = stock_streams.shortage_stream(spark, tables, f"{feed}/*", f"{scratch}/loc", f"{scratch}/mart",
                                             f"{scratch}/ckpt", *SPAN, LATIN, max_files_per_trigger=1)
    batch = mart.shortage_mart(tables, *SPAN, LATIN)
    got = sorted(map(tuple, streamed.collect()))
    assert any(r[0] == dt.date(2024, 1, 6) for r in got)
    assert got == sorted(map(tuple, batch.collect()))


def test_price_upsert_ignores_arrival_order_and_replays(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/current"
    new = (dt.datetime(2025, 4, 2), dt.date(2025, 4, 2), "A", Decimal(2), Decimal(2))
    old = (dt.datetime(2025, 4, 1), dt.date(2025, 4, 1), "A", Decimal(1), Decimal(1))
    other = (dt.datetime(2025, 4, 1), dt.date(2025, 4, 1), "B", Decimal(3), Decimal(3))
    drop(spark, feed, "f1", [new], schemas.PURCHASE_PRICES)
    drop(spark, feed, "f2", [old, other], schemas.PURCHASE_PRICES)
    got = price_streams.price_stream_upsert(spark, f"{feed}/*", table, f"{scratch}/ckpt", max_files_per_trigger=1)
    want = {("A", dt.date(2025, 4, 2), Decimal("2.0000")), ("B", dt.date(2025, 4, 1), Decimal("3.0000"))}
    assert {(r.item_code, r.ddate, r.price_net) for r in got.collect()} == want
    replayed = price_streams.price_stream_upsert(spark, f"{feed}/*", table, f"{scratch}/ckpt2")
    assert {(r.item_code, r.ddate, r.price_net) for r in replayed.collect()} == want


def test_empty_tables_are_fine(spark):
    empty = SourceTables(*(spark.createDataFrame([], s) for s in (
        schemas.PRODUCT_DICTIONARY, schemas.PRODUCT_DIM, schemas.BUFFERS, schemas.STOCK_SNAPSHOTS,
        schemas.PURCHASE_PRICES, schemas.PURCHASE_LISTS)))
    assert mart.shortage_mart_for_run(empty, dt.date(2024, 1, 8)).count() == 0


def test_shortage_stream_has_days_before_and_after_the_stock(spark, scratch):
    golden = golden_tables(spark)
    only_6th = golden.stock_snapshots.where("cast(snapshot_ts as date) = date'2024-01-06'")
    tables = SourceTables(golden.product_dictionary, golden.product_dim, golden.buffers, only_6th,
                          golden.purchase_prices, golden.purchase_lists)
    drop(spark, f"{scratch}/feed", "f1", only_6th.collect(), schemas.STOCK_SNAPSHOTS)
    streamed = stock_streams.shortage_stream(spark, tables, f"{scratch}/feed/*", f"{scratch}/loc",
                                             f"{scratch}/mart", f"{scratch}/ckpt", dt.date(2024, 1, 4), dt.date(2024, 1, 9), LATIN)
    batch = mart.shortage_mart(tables, dt.date(2024, 1, 4), dt.date(2024, 1, 9), LATIN)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_price_replay_from_a_fresh_checkpoint_keeps_a_new_price(spark, scratch):
    feed, table = f"{scratch}/feed", f"{scratch}/current"
    for n in (1, 2, 3):
        drop(spark, feed, f"f{n}", [(dt.datetime(2025, 4, n), dt.date(2025, 4, n), "A", Decimal(n), Decimal(n))],
             schemas.PURCHASE_PRICES)
        got = price_streams.price_stream_upsert(spark, f"{feed}/*", table, f"{scratch}/ckpt{n}", max_files_per_trigger=1)
        assert [r.price_net for r in got.collect()] == [Decimal(n)]


def test_price_merge_writes_only_buckets_with_a_newer_price(spark, scratch):
    table = f"{scratch}/current"
    rows = lambda day, items: spark.createDataFrame(
        [(dt.datetime(2025, 4, day), dt.date(2025, 4, day), i, Decimal(day), Decimal(day)) for i in items], schemas.PURCHASE_PRICES)
    files = lambda: {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{table.removeprefix('file:')}/bucket=*/*.parquet")}
    items = [f"{i:08}" for i in range(200)]
    assert len(price_streams.merge_prices(spark, rows(2, items), table)) > 32
    before = files()
    assert price_streams.merge_prices(spark, rows(1, items), table) == [] and files() == before
    written = price_streams.merge_prices(spark, rows(3, items[:1]), table)
    changed = {p for p, at in before.items() if files().get(p) != at}
    assert len(written) == 1 and changed and all(f"/bucket={written[0]}/" in p for p in changed)
    got = {r.item_code: r.price_net for r in price_streams.read_current_prices(spark, table).collect()}
    assert got == {i: Decimal(3 if i == items[0] else 2) for i in items}
