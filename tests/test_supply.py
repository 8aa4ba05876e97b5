"""Supply plans on hand-worked rows, with repeated items, dimension and buffer rows."""

import datetime as dt
import os
from decimal import Decimal

import duckdb

from defecta import schemas
from defecta.jobs import batch
from defecta.plans import hours, supply
from defecta.sources.tables import SourceTables
from fixtures import LATIN, d, q, ts
from oracle import data_dir

DAY = d("2025-04-13")


def tables(spark, buffers, snapshots, prices=(), dictionary=((1, "B"), (1, "A"), (1, "A"), (2, "C"), (3, "D"), (4, "E"), (5, "F"))):
    """Own-brand groups 1 to 5; group 1 has two items and two dimension rows."""
    return SourceTables(
        spark.createDataFrame([(g, i, "OWN") for g, i in dictionary], schemas.PRODUCT_DICTIONARY),
        spark.createDataFrame([(1, "A", 20, "x", "y"), (1, "B", 10, "x", "y"), (2, "C", 30, "x", "y")], schemas.PRODUCT_DIM),
        spark.createDataFrame([(d(day), g, q(c), q(s), "DB") for day, g, c, s in buffers], schemas.BUFFERS),
        spark.createDataFrame([(ts(t), g, dept, storage, goods, q(a), q(r)) for t, g, dept, storage, goods, a, r in snapshots],
                              schemas.STOCK_SNAPSHOTS),
        spark.createDataFrame([(ts(f"{day} 06:12:00"), d(day), i, q(gross), q(net)) for day, i, gross, net in prices],
                              schemas.PURCHASE_PRICES),
        spark.createDataFrame([], schemas.PURCHASE_LISTS))


def test_replenishment_moves_surplus_then_orders_the_cheapest_item(spark):
    t = tables(spark,
               [("2025-04-13", 1, 30, 5), ("2025-04-13", 1, 30, 5), ("2025-04-13", 1, 20, None), ("2025-04-13", 2, 10, 0), ("2025-04-12", 3, 9, 9)],
               [("2025-04-13 17:00:00", 1, 10, 31, 7, 12, 2), ("2025-04-13 09:00:00", 1, 10, 31, 7, 99, 0),
                ("2025-04-13 17:00:00", 1, 26, 31, 7, 13, 0), ("2025-04-13 17:00:00", 1, 26, 12, 7, 50, 0)],
               [("2025-04-01", "A", 0, 4), ("2025-04-01", "B", 0, 3), ("2025-04-10", "B", 0, 4), ("2025-04-14", "A", 0, 1), ("2025-04-01", "C", 0, 0)])
    got = {(r.group_code, r.region): tuple(r)[2:] for r in supply.replenishment_plan(t, DAY, LATIN).collect()}
    # Group 1: 30 wanted, 10 there; the south has 13 - 5 = 8 to give, 12 are ordered of item A at 4.
    assert got == {(1, "CENTRAL"): (10, "A", 30, 10, 20, 8, 12, 4, 48), (2, "CENTRAL"): (30, None, 10, 0, 10, 0, 10, None, None)}


def test_each_cause_of_a_shortage(spark):
    evening, morning = "2025-04-13 18:00:00", "2025-04-13 08:00:00"
    t = tables(spark, [("2025-04-13", g, 30, 0) for g in range(1, 6)] + [("2025-04-13", 1, 12, 0)],
               [("2025-04-12 18:00:00", 1, 10, 31, 7, 50, 0),                         # group 1 reported the day before only
                (evening, 2, 10, 31, 7, 12, 9), (morning, 2, 10, 31, 7, 90, 0),       # 3 free, 9 reserved
                (evening, 3, 10, 31, 7, 1, 0), (evening, 3, 10, 99, 7, 9, 0),         # 9 in a storage that doesn't count
                (evening, 4, 10, 31, 7, 4, None), (evening, 4, 26, 31, 7, 10, 0)])    # 10 in the south; a null reserve
    got = {r.group_code: (r.stock, r.reserved, r.outside, r.elsewhere, r.cause) for r in supply.shortage_causes(t, DAY, DAY + dt.timedelta(1), LATIN).collect()}
    assert got == {1: (0, 0, 0, 0, "missing_snapshot"), 2: (3, 9, 0, 0, "reserved"), 3: (1, 0, 9, 0, "outside"),
                   4: (0, 0, 0, 10, "other_region"), 5: (0, 0, 0, 0, "no_stock")}


def test_lost_outflow_counts_returns_days_without_rows_and_pairs_never_covered(spark):
    days = ["2025-04-10", "2025-04-11", "2025-04-12", "2025-04-13"]
    t = tables(spark, [(day, g, 30, 0) for day in days for g in (1, 2)],
               [(f"{day} 18:00:00", 1, 10, 31, 7, 10, 0) for day in days[:3]])
    moves = [(d("2025-04-10"), 1, 10, 99, q(7)), (d("2025-04-10"), 1, 10, 99, q(7)), (d("2025-04-11"), 1, 10, 31, q(-4)),
             (d("2025-04-11"), 1, 10, 31, None), (d("2025-04-13"), 1, 10, 31, q("0.125")), (d("2025-04-13"), 1, 26, 31, q(50)), (d("2025-04-10"), 2, 10, 31, q(1))]
    got = {r.group_code: tuple(r)[2:] for r in supply.lost_outflow(
        t, spark.createDataFrame(moves, schemas.STOCK_MOVEMENTS), d(days[0]), DAY + dt.timedelta(1), LATIN).collect()}
    # Group 1: (14 - 4 + 0) / 3 a day, less the 0.125 that left on its short day: 3.208.
    assert got == {1: (1, 3, Decimal("0.125"), 10, Decimal("3.21")), 2: (4, 0, 1, 0, None)}


def test_a_proposed_buffer_lasts_through_all_runs_but_those_allowed(spark):
    days = [f"2025-04-{n:02}" for n in range(8, 14)]
    t = tables(spark, [(day, 1, 30, 0) for day in days[:-1]] + [(days[-1], 1, 12, 0), (days[-1], 2, 10, 0)],
               [(f"{day} 18:00:00", 1, 10, 31, 7, 30, 0) for day in days if day != "2025-04-10"])
    moves = [(d(day), 1, 10, 31, q(n)) for day, n in zip(days, (1, 2, None, 3, 2, 7))] + [(d(days[0]), 1, 26, 31, q(-5))]
    got = {(r.group_code, r.region): tuple(r)[2:] for r in supply.buffer_proposal(
        t, spark.createDataFrame(moves, schemas.STOCK_MOVEMENTS), d(days[0]), DAY + dt.timedelta(1), LATIN, short_percent=25).collect()}
    # Group 1 was short on the 10th, which counts as the mean of the others, 3. Its runs need 6, 8, 8 and 12; one may end short.
    assert got == {(1, "CENTRAL"): (12, 1, 12), (1, "REGIONAL"): (0, 0, 0), (2, "CENTRAL"): (10, 0, 0)}


def test_short_hours_follow_every_snapshot_until_the_next(spark):
    t = tables(spark, [(day, g, 30, 0) for day in ("2025-04-12", "2025-04-13") for g in (1, 2, 3)],
               [("2025-04-12 06:00:00", 1, 10, 31, 7, 12, 0), ("2025-04-13 12:00:00", 1, 10, 31, 7, 5, 0),
                ("2025-04-13 18:00:00", 1, 10, 34, 7, 9, 4), ("2025-04-13 18:30:00", 1, 26, 31, 7, 99, 0),
                ("2025-04-13 00:00:00", 2, 10, 31, 7, 2, 0), ("2025-04-13 00:00:00", 2, 10, 31, 7, 2, 0),
                ("2025-04-13 10:00:00", 3, 10, 31, 7, 50, None), ("2025-04-14 00:00:00", 3, 10, 31, 7, 50, 0)])
    found = hours.shortage_hours(t, d("2025-04-12"), DAY + dt.timedelta(1), LATIN).collect()
    got = {(r.group_code, r.ddate.day): (r.short_hours, r.unseen_hours, r.lowest_stock) for r in found}
    assert got == {(1, 12): (6, 6, 0), (1, 13): (6, 0, 5),    # short from 12:00 until the second storage reports
                   (2, 12): (24, 24, 0), (2, 13): (24, 0, 4),  # two rows of one moment add up
                   (3, 12): (24, 24, 0), (3, 13): (24, 10, 0)}  # an unknown reserve reads as no stock


def test_short_hours_carry_stock_over_days_without_snapshots(spark):
    days = ["2025-04-10", "2025-04-11", "2025-04-12", "2025-04-13"]
    t = tables(spark, [(day, 1, 30, 0) for day in days],
               [("2025-03-01 08:00:00", 1, 10, 31, 7, 7, 0), ("2025-04-01 08:00:00", 1, 10, 31, 7, 12, 0),
                ("2025-04-12 12:00:00", 1, 10, 31, 7, 5, 0), ("2025-04-11 06:00:00", 1, 10, 34, 7, -4, 0)])
    got = {r.ddate.day: (r.short_hours, r.unseen_hours, r.lowest_stock) for r in hours.shortage_hours(t, d(days[0]), DAY + dt.timedelta(1), LATIN).collect()}
    assert got == {10: (0, 0, 12), 11: (18, 0, 8), 12: (24, 0, 1), 13: (24, 0, 1)}


def test_forecast_beats_the_plain_mean_and_ignores_later_movements(spark):
    folder = data_dir("sf0.01")
    found = batch.demand_forecast(spark, folder).toPandas()
    assert len(found) == 14 * len(found[["group_code", "region"]].drop_duplicates()) and found["forecast"].min() >= 0
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE flow AS SELECT ddate, group_code, SUM(shipped)::DOUBLE AS q,
        CASE WHEN dept_id IN (26, 126) OR (dept_id = 15 AND storage_id IN (36, 39)) THEN 'РС' ELSE 'ЦС' END AS region
        FROM '{os.path.join(folder, "stock_movements.parquet")}' GROUP BY ALL""")
    own, plain = con.sql("""WITH m AS (SELECT group_code, region, SUM(q) / 28 AS mean FROM flow
            WHERE ddate >= DATE '2025-03-10' AND ddate < DATE '2025-04-07' GROUP BY ALL)
        SELECT SUM(ABS(forecast - COALESCE(q, 0))), SUM(ABS(COALESCE(mean, 0) - COALESCE(q, 0))) FROM found
        LEFT JOIN flow USING (group_code, region, ddate) LEFT JOIN m USING (group_code, region) WHERE ddate < DATE '2025-04-14'""").fetchall()[0]
    assert own <= 0.7 * plain
    t, week = batch.load_tables(spark, folder), dt.date(2025, 4, 7)
    moves = batch._movements(spark, folder)
    before = lambda m: sorted(map(tuple, supply.demand_forecast(t, m, [week], week).collect()))
    assert before(moves) == before(moves.filter("ddate < '2025-04-07'"))
