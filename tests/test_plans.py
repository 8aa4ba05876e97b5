"""Physical plans: no pair-producing joins or Python in the mart; filters reach the scans."""

import datetime as dt

from defecta.jobs import batch
from defecta.operators import joins
from defecta.plans import mart, reports
from defecta.sources.tables import load_tables
from oracle import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_nested_loop_cartesian_or_python(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    text = plan_text(mart.shortage_mart_for_run(tables, dt.date(2025, 4, 14)))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_window_bounds_are_pushed_to_the_snapshot_scan(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    df = mart.location_stock(tables.stock_snapshots, dt.date(2025, 4, 11), dt.date(2025, 4, 14))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "stock_snapshots" in line and "PushedFilters" in line]
    assert scan and "snapshot_ts" in scan[0] and "storage_id" in scan[0]
    assert "ReadSchema: struct<snapshot_ts" in scan[0] and "goods_group" in scan[0]


def test_transfer_pairs_use_an_equi_join(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    svb = reports.span_stock_vs_buffer(tables, dt.date(2025, 3, 3), dt.date(2025, 4, 14))
    text = plan_text(reports.transfer_candidates(svb))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def scans_of(text, table):
    return sum(1 for line in text.splitlines() if "FileScan" in line and f"/{table}.parquet" in line)


def test_mart_and_stock_value_aggregate_the_snapshots_once(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    start, end = dt.date(2025, 3, 3), dt.date(2025, 4, 14)
    assert scans_of(plan_text(mart.shortage_mart(tables, start, end)), "stock_snapshots") == 1
    assert scans_of(plan_text(reports.stock_value_at_cost(tables, start, end)), "stock_snapshots") == 1


def test_mart_reads_buffers_and_prices_once(spark):
    text = plan_text(mart.shortage_mart_for_run(load_tables(spark, data_dir("sf0.01")), dt.date(2025, 4, 14)))
    assert scans_of(text, "buffers") == scans_of(text, "purchase_prices") == 1


def test_short_hours_order_the_snapshots_once_by_location_and_once_by_day(spark):
    text = plan_text(batch.shortage_hours(spark, data_dir("sf0.01")))
    assert scans_of(text, "stock_snapshots") == 1
    assert sum("Window [" in line for line in text.splitlines()) == 2


def test_price_changes_are_costed_without_a_row_for_each_item_and_day(spark):
    assert "Generate" not in plan_text(batch.price_change_cost(spark, data_dir("sf0.01")))


def test_days_of_prices_in_force_are_generated_last(spark):
    above = plan_text(batch.price_in_force(spark, data_dir("sf0.01"))).split("Generate explode")
    assert len(above) == 2 and not any(step in above[0] for step in ("Join", "Sort", "Aggregate", "Exchange"))


def test_stock_is_valued_without_a_price_row_for_each_day(spark):
    assert "Generate" not in plan_text(batch.stock_value_at_cost(spark, data_dir("sf0.01")))


def test_reports_without_prices_read_none(spark):
    folder = data_dir("sf0.01")
    for job in (batch.concern_rollup, batch.shortage_streaks, batch.rule_reconciliation):
        assert scans_of(plan_text(job(spark, folder)), "purchase_prices") == 0
    assert scans_of(plan_text(batch.mart_day_summary(spark, folder)), "purchase_prices") == 1


def test_snapshots_of_other_groups_are_dropped_before_they_are_aggregated(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    products = mart.own_brand_products(tables.product_dictionary)
    start, end = dt.date(2025, 4, 11), dt.date(2025, 4, 14)
    lines = plan_text(mart.half_day_stock(tables.stock_snapshots, products, start, end)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "stock_snapshots" in line)
    semi = max(i for i, line in enumerate(lines[:scan]) if "BroadcastHashJoin" in line and "LeftSemi" in line)
    assert not any("Aggregate" in line for line in lines[semi:scan])
    everything = mart.location_stock(tables.stock_snapshots, start, end)
    few = joins.only_groups(everything, products)
    assert 0 < few.count() < everything.count() == joins.only_groups(everything, products, max_bytes=0).count()


def test_shuffle_partition_count_does_not_change_the_mart(spark):
    tables = load_tables(spark, data_dir("odd"))
    start, end = dt.date(2025, 3, 3), dt.date(2025, 4, 14)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, mart.shortage_mart(tables, start, end).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] and results[0] == results[1] == results[2]
