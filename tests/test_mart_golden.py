"""The hand-worked mart: every boundary, the four switch settings and join fan-out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from defecta import schemas
from defecta.plans import mart
from defecta.sources.tables import SourceTables
from fixtures import GOLDEN_MART, LATIN, d, golden_row, golden_tables, q, ts

RUN = dt.date(2024, 1, 8)


def test_golden_mart_default(spark):
    rows = mart.shortage_mart_for_run(golden_tables(spark), RUN, LATIN).collect()
    got = sorted(tuple(r) for r in rows)
    want = sorted(golden_row(r) for r in GOLDEN_MART)
    assert got == want


@pytest.mark.parametrize("rule,fallback,zeroed,short,total", [
    ("intended", True, set(), 5, 119),
    ("intended", False, {3}, 6, 79),
    ("as_written", True, {5, 6, 10}, 7, 64),
    ("as_written", False, {3, 5, 6, 10}, 8, 24),
])
def test_switch_settings(spark, rule, fallback, zeroed, short, total):
    cfg = LATIN.with_(stock_rule=rule, morning_fallback=fallback)
    rows = mart.shortage_mart_for_run(golden_tables(spark), RUN, cfg).collect()
    assert len(rows) == 10
    assert sum(r.is_shortage for r in rows) == short
    assert sum(r.amount for r in rows) == Decimal(total)
    # Rows 7, 8 and 9 have no stock under every setting; the others listed become 0.
    assert sum(1 for r in rows if r.amount == 0) == 3 + len(zeroed)


def test_fanout_group_with_two_items(spark):
    """Group 9: items X and Y in both product tables, one central DB APT buffer, stock 5 then 7."""
    dictionary = spark.createDataFrame([(9, "X", "OWN"), (9, "Y", "OWN")], schemas.PRODUCT_DICTIONARY)
    dim = spark.createDataFrame([(9, "X", 1, "c", "m"), (9, "Y", 1, "c", "m")], schemas.PRODUCT_DIM)
    buffers = spark.createDataFrame([(d("2024-01-05"), 9, q(30), q(0), "DB APT")], schemas.BUFFERS)
    snaps = spark.createDataFrame([(ts("2024-01-05 09:00:00"), 9, 10, 31, 7, q(5), q(0)),
                                   (ts("2024-01-05 18:00:00"), 9, 10, 31, 7, q(7), q(0))],
                                  schemas.STOCK_SNAPSHOTS)
    empty_prices = spark.createDataFrame([], schemas.PURCHASE_PRICES)
    empty_lists = spark.createDataFrame([], schemas.PURCHASE_LISTS)
    t = SourceTables(dictionary, dim, buffers, snaps, empty_prices, empty_lists)
    rows = mart.shortage_mart_for_run(t, RUN, LATIN).collect()
    assert len(rows) == 8
    assert {r.amount for r in rows} == {Decimal("14.0000")}
    assert {r.is_shortage for r in rows} == {0}


def test_daily_stock_pairs_items_like_a_full_join(spark):
    """The k-copy shortcut gives the rows of the literal evening/morning full outer join."""
    from defecta.operators.joins import reconcile_snapshots

    t = golden_tables(spark)
    products = mart.own_brand_products(t.product_dictionary, LATIN)
    start, end = d("2024-01-05"), d("2024-01-08")
    half = mart.half_day_stock(t.stock_snapshots, products, start, end, LATIN)
    keys = ["ddate", "group_code", "dept_id", "storage_id", "goods_group"]
    literal = reconcile_snapshots(half.where(F.col("half") == "morning"), half.where(F.col("half") == "evening"),
                                  keys, ["item_code"], "available").withColumnRenamed("available", "amount")
    cols = ["ddate", "group_code", "item_code", "dept_id", "storage_id", "goods_group", "amount"]
    fast = mart.daily_stock(t.stock_snapshots, products, start, end, LATIN)
    assert sorted(map(tuple, fast.select(cols).collect())) == sorted(map(tuple, literal.select(cols).collect()))


def test_window_excludes_run_date_and_earlier_days(spark):
    rows = mart.shortage_mart_for_run(golden_tables(spark), RUN, LATIN).select("ddate").distinct().collect()
    assert {r.ddate for r in rows} <= {d("2024-01-05"), d("2024-01-06"), d("2024-01-07")}
