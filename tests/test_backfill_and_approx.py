"""Backfill resume, and the approximate dashboards against exact answers."""

import datetime as dt

import duckdb

from defecta.jobs import batch
from defecta.plans import loads, mart
from fixtures import LATIN, golden_tables
from oracle import data_dir


def mart_rows(spark, path):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in loads.read_mart(spark, path).collect())


def test_backfill_resumes_and_equals_a_fresh_span(spark, scratch):
    tables = golden_tables(spark)
    first, last = dt.date(2024, 1, 6), dt.date(2024, 1, 9)
    done = loads.mart_backfill(spark, tables, f"{scratch}/a", f"{scratch}/a_runs", first, dt.date(2024, 1, 7), LATIN)
    assert done == [dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    rest = loads.mart_backfill(spark, tables, f"{scratch}/a", f"{scratch}/a_runs", first, last, LATIN)
    assert rest == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    assert loads.mart_backfill(spark, tables, f"{scratch}/a", f"{scratch}/a_runs", first, last, LATIN) == []
    loads.mart_backfill(spark, tables, f"{scratch}/b", f"{scratch}/b_runs", first, last, LATIN)
    fresh = sorted(tuple("" if v is None else str(v) for v in r)
                   for r in mart.shortage_mart(tables, dt.date(2024, 1, 3), last, LATIN).collect())
    assert mart_rows(spark, f"{scratch}/a") == mart_rows(spark, f"{scratch}/b") == fresh


def test_refresh_is_idempotent_and_keeps_older_days(spark, scratch):
    tables = golden_tables(spark)
    path = f"{scratch}/m"
    loads.refresh_mart(spark, tables, path, dt.date(2024, 1, 7), LATIN)
    loads.refresh_mart(spark, tables, path, dt.date(2024, 1, 8), LATIN)
    once = mart_rows(spark, path)
    loads.refresh_mart(spark, tables, path, dt.date(2024, 1, 8), LATIN)
    assert mart_rows(spark, path) == once
    days = {r[0] for r in once}
    assert "2024-01-04" in days or "2024-01-05" in days


def test_quantiles_are_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    got = batch.approx_stock_quantiles(spark, folder).collect()
    regional = batch.regional_stock(spark, folder, run_date=dt.date(2025, 4, 14))
    from defecta.jobs.defaults import SPAN_END, SPAN_START
    from defecta.plans import reports
    from defecta.sources.tables import load_tables

    values = {}
    for r in reports.regional_item_stock(load_tables(spark, folder), SPAN_START, SPAN_END).collect():
        if r.stock_total is not None:
            values.setdefault((r.ddate, r.region), []).append(float(r.stock_total))
    assert regional.count() > 0 and len(got) == len(values)
    for row in got:
        vals = sorted(values[(row.ddate, row.region)])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_groups_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.ddate, r.dept_id): r.groups for r in batch.approx_distinct_stocked_groups(spark, folder).collect()}
    exact = duckdb.sql(f"""SELECT CAST(snapshot_ts AS DATE), dept_id, COUNT(DISTINCT group_code)
                           FROM '{folder}/stock_snapshots.parquet' WHERE amount > 0 GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    assert all(abs(got[(d, k)] - n) <= 0.05 * n for d, k, n in exact)


def test_backfill_fills_gaps_and_ignores_later_runs(spark, scratch):
    tables = golden_tables(spark)
    log, table = f"{scratch}/log", f"{scratch}/mart"
    day = lambda d: dt.date(2024, 1, d)
    assert loads.mart_backfill(spark, tables, table, log, day(8), day(8), LATIN) == [day(8)]
    assert loads.mart_backfill(spark, tables, table, log, day(6), day(6), LATIN) == [day(6)]
    assert loads.mart_backfill(spark, tables, table, log, day(5), day(8), LATIN) == [day(5), day(7)]
