"""Guarded refreshes: days without all of their data keep their rows until it has come."""

import datetime as dt

from defecta import schemas
from defecta.plans import guarded, loads, mart
from defecta.sources import sinks
from fixtures import LATIN, d, golden_tables, q, ts


def stored(spark, mart_table, checks):
    key = lambda row: tuple(map(str, row))
    return (sorted(map(tuple, loads.read_mart(spark, mart_table).collect()), key=key),
            sorted(map(tuple, sinks.read_table(spark, checks, guarded.DAY_CHECKS).collect()), key=key))


def test_days_are_held_until_every_branch_has_reported(spark, scratch):
    first = golden_tables(spark)
    # Branches 15 and 26 report for the 6th a day late, and only branch 15 for the 7th.
    late = [("2024-01-06 17:00:00", 1, 15, 36, 7), ("2024-01-06 17:00:00", 1, 26, 31, 7), ("2024-01-07 17:00:00", 1, 15, 36, 7)]
    late = spark.createDataFrame([(ts(t), *rest, q(5), q(0)) for t, *rest in late], schemas.STOCK_SNAPSHOTS)
    then = first.with_snapshots(first.stock_snapshots.unionByName(late))
    mart_table, checks = f"{scratch}/mart", f"{scratch}/checks"

    assert guarded.guarded_refresh(spark, first, mart_table, checks, d("2024-01-08"), LATIN) == [d("2024-01-05")]
    assert {r[0] for r in stored(spark, mart_table, checks)[0]} == {d("2024-01-05")}
    assert guarded.guarded_refresh(spark, then, mart_table, checks, d("2024-01-09"), LATIN) == [d("2024-01-06")]
    once = stored(spark, mart_table, checks)
    assert guarded.guarded_refresh(spark, then, mart_table, checks, d("2024-01-09"), LATIN) == [d("2024-01-06")]
    assert stored(spark, mart_table, checks) == once
    fresh = mart.shortage_mart(then, d("2024-01-05"), d("2024-01-07"), LATIN)
    assert once[0] == sorted(map(tuple, fresh.collect()), key=lambda row: tuple(map(str, row)))

    report = {r.ddate.day: tuple(r)[1:] for r in guarded.refresh_report(spark, mart_table, checks).collect()}
    rows = {n: sum(r[0].day == n for r in once[0]) for n in (5, 6)}
    assert report == {5: (0, None, d("2024-01-08"), rows[5]), 6: (1, [15, 26], d("2024-01-09"), rows[6]),
                      7: (2, [26], None, 0), 8: (1, [10, 15, 26, 126], None, 0)}


def test_held_days_are_checked_after_they_left_the_window(spark, scratch):
    tables, day = golden_tables(spark), d("2024-01-06")
    mart_table, checks = f"{scratch}/mart", f"{scratch}/checks"
    guarded.guarded_refresh(spark, tables, mart_table, checks, d("2024-01-08"), LATIN)
    guarded.guarded_refresh(spark, tables, mart_table, checks, d("2024-01-20"), LATIN)
    found = sinks.read_table(spark, checks, guarded.DAY_CHECKS).filter("run_date = '2024-01-20'").collect()
    assert {r.ddate for r in found if r.held} >= {day, day + dt.timedelta(1)}
    # A day without any buffer row isn't complete, though no branch is missing.
    assert {tuple(r)[1:3] + (len(r.missing_depts),) for r in found if r.ddate.day > 16} == {(d(f"2024-01-{n}"), True, 0) for n in (17, 18, 19)}
