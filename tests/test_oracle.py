"""Every read-only job against its reference SQL in DuckDB, over the same tables.

The Spark plans take shuffle-saving routes (aggregate before fan-out, k-copy
pairing, distinct-key as-of lookups); the SQL states the same results the
literal way.
"""

import datetime as dt

import pytest

from defecta.jobs import batch, loads, streams
from defecta.jobs.defaults import AS_OF_DATE, AS_OF_TS, RUN_DATE, RUN_TS, SPAN_END, SPAN_START
from defecta.plans import loads_sql, mart, mart_sql, prices_sql, reports_sql, stock_sql, supply_sql
from oracle import assert_same, data_dir, duck

START, END = mart.refresh_window(RUN_DATE)


def window(sql):
    return mart_sql.render(sql, START, END)


def span(sql):
    return reports_sql.render(sql, SPAN_START, SPAN_END)


def feed(sql):
    return stock_sql.render(sql, AS_OF_DATE, AS_OF_TS)


CASES = {
    "own_brand_products": (batch.own_brand_products, mart_sql.OWN_BRAND_PRODUCTS_SQL),
    "buffer_targets": (batch.buffer_targets, window(mart_sql.BUFFER_TARGETS_SQL)),
    "half_day_stock": (batch.half_day_stock, window(mart_sql.HALF_DAY_STOCK_SQL)),
    "daily_stock": (batch.daily_stock, window(mart_sql.DAILY_STOCK_SQL)),
    "regional_stock": (batch.regional_stock, window(mart_sql.REGIONAL_STOCK_SQL)),
    "stock_vs_buffer": (batch.stock_vs_buffer, window(mart_sql.STOCK_VS_BUFFER_SQL)),
    "purchase_list_entries": (batch.purchase_list_entries, window(mart_sql.PURCHASE_LIST_ENTRIES_SQL)),
    "shortage_mart": (batch.shortage_mart, window(mart_sql.SHORTAGE_MART_SQL)),
    "shortage_mart_as_written": (batch.shortage_mart_as_written, window(mart_sql.SHORTAGE_MART_AS_WRITTEN_SQL)),
    "shortage_rate_by_concern": (batch.shortage_rate_by_concern, span(reports_sql.SHORTAGE_RATE_BY_CONCERN_SQL)),
    "concern_rollup": (batch.concern_rollup, span(reports_sql.CONCERN_ROLLUP_SQL)),
    "buffer_fill_weekly": (batch.buffer_fill_weekly, span(reports_sql.BUFFER_FILL_WEEKLY_SQL)),
    "shortage_streaks": (batch.shortage_streaks, span(reports_sql.SHORTAGE_STREAKS_SQL)),
    "newly_short_items": (batch.newly_short_items, span(reports_sql.NEWLY_SHORT_ITEMS_SQL)),
    "listed_vs_computed": (batch.listed_vs_computed, span(reports_sql.LISTED_VS_COMPUTED_SQL)),
    "top_short_groups": (batch.top_short_groups, span(reports_sql.TOP_SHORT_GROUPS_SQL)),
    "mart_day_summary": (batch.mart_day_summary, span(reports_sql.MART_DAY_SUMMARY_SQL)),
    "buffers_without_stock": (batch.buffers_without_stock, span(reports_sql.BUFFERS_WITHOUT_STOCK_SQL)),
    "transfer_candidates": (batch.transfer_candidates, span(reports_sql.TRANSFER_CANDIDATES_SQL)),
    "unmatched_buffer_groups": (batch.unmatched_buffer_groups, reports_sql.UNMATCHED_BUFFER_GROUPS_SQL),
    "product_fanout": (batch.product_fanout, reports_sql.PRODUCT_FANOUT_SQL),
    "stock_value_at_cost": (batch.stock_value_at_cost, span(reports_sql.STOCK_VALUE_AT_COST_SQL)),
    "buffer_history_intervals": (batch.buffer_history_intervals, reports_sql.BUFFER_HISTORY_INTERVALS_SQL),
    "rule_reconciliation": (batch.rule_reconciliation, span(reports_sql.RULE_RECONCILIATION_SQL)),
    "price_in_force": (batch.price_in_force, span(prices_sql.PRICE_IN_FORCE_SQL)),
    "price_intervals": (batch.price_intervals, prices_sql.PRICE_INTERVALS_SQL),
    "price_changes": (batch.price_changes, prices_sql.PRICE_CHANGES_SQL),
    "price_conflicts": (batch.price_conflicts, prices_sql.PRICE_CONFLICTS_SQL),
    "price_anomalies": (batch.price_anomalies, prices_sql.PRICE_ANOMALIES_SQL),
    "unpriced_buffered_items": (batch.unpriced_buffered_items, span(prices_sql.UNPRICED_BUFFERED_ITEMS_SQL)),
    "price_coverage_by_concern": (batch.price_coverage_by_concern, span(prices_sql.PRICE_COVERAGE_BY_CONCERN_SQL)),
    "morning_evening_delta": (batch.morning_evening_delta, stock_sql.MORNING_EVENING_DELTA_SQL),
    "days_of_cover": (batch.days_of_cover, mart_sql.render(stock_sql.DAYS_OF_COVER_SQL, SPAN_START, SPAN_END)),
    "multi_snapshot_halves": (batch.multi_snapshot_halves, stock_sql.MULTI_SNAPSHOT_HALVES_SQL),
    "stale_stock_locations": (batch.stale_stock_locations, feed(stock_sql.STALE_STOCK_LOCATIONS_SQL)),
    "current_stock": (batch.current_stock, feed(stock_sql.CURRENT_STOCK_SQL)),
    "stock_location_regions": (batch.stock_location_regions, stock_sql.STOCK_LOCATION_REGIONS_SQL),
    "duplicate_snapshots": (batch.duplicate_snapshots, stock_sql.DUPLICATE_SNAPSHOTS_SQL),
    "input_quality_report": (batch.input_quality_report, stock_sql.INPUT_QUALITY_REPORT_SQL),
    "purchase_list_conflicts": (batch.purchase_list_conflicts, stock_sql.PURCHASE_LIST_CONFLICTS_SQL),
    "replenishment_plan": (batch.replenishment_plan, reports_sql.render(
        supply_sql.REPLENISHMENT_PLAN_SQL, AS_OF_DATE, AS_OF_DATE + dt.timedelta(days=1))),
    "shortage_causes": (batch.shortage_causes, span(supply_sql.SHORTAGE_CAUSES_SQL)),
    "lost_outflow": (batch.lost_outflow, span(supply_sql.LOST_OUTFLOW_SQL)),
    "price_change_cost": (batch.price_change_cost, span(supply_sql.PRICE_CHANGE_COST_SQL)),
    "buffer_proposal": (batch.buffer_proposal, span(supply_sql.BUFFER_PROPOSAL_SQL)),
    "shortage_hours": (batch.shortage_hours, span(supply_sql.SHORTAGE_HOURS_SQL)),
    "pending_workbooks": (loads.pending_workbooks, loads_sql.PENDING_WORKBOOKS_SQL),
    "latest_workbook": (loads.latest_workbook, loads_sql.LATEST_WORKBOOK_SQL),
    "archive_ledger": (loads.archive_ledger, loads_sql.render(loads_sql.ARCHIVE_LEDGER_SQL, RUN_TS)),
    "stock_stream_daily": (streams.stock_stream_daily, stock_sql.STOCK_STREAM_DAILY_SQL),
    "price_stream_upsert": (streams.price_stream_upsert, loads_sql.CURRENT_PRICES_SQL),
}

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    folder, con = scale
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)


def test_span_mart_equals_the_backfill_sql(spark):
    folder = data_dir("odd")
    assert assert_same(batch.span_mart(spark, folder), duck(folder), span(reports_sql.MART_SQL)) > 0
