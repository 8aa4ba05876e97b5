"""Read-only batch jobs over a folder of source tables.

Each job takes a session and the folder holding ``<table>.parquet`` files
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from defecta import schemas
from defecta.config import AS_WRITTEN_CONFIG, DEFAULT_CONFIG, MartConfig
from defecta.jobs.defaults import AS_OF_DATE, AS_OF_TS, RUN_DATE, SPAN_END, SPAN_START
from defecta.plans import forecast, hours, mart, prices, quality, reports, stock, supply
from defecta.sources.tables import load_tables, table_path, table_scan


# Mart and its stages, for the refresh window of a run date.

def own_brand_products(spark: SparkSession, folder: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return mart.own_brand_products(load_tables(spark, folder).product_dictionary, cfg)


def buffer_targets(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    t = load_tables(spark, folder)
    start, end = mart.refresh_window(run_date, cfg)
    return mart.buffer_targets(t.buffers, mart.own_brand_products(t.product_dictionary, cfg), start, end, cfg)


def half_day_stock(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    t = load_tables(spark, folder)
    start, end = mart.refresh_window(run_date, cfg)
    return mart.half_day_stock(t.stock_snapshots, mart.own_brand_products(t.product_dictionary, cfg),
                               start, end, cfg)


def daily_stock(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    t = load_tables(spark, folder)
    start, end = mart.refresh_window(run_date, cfg)
    return mart.daily_stock(t.stock_snapshots, mart.own_brand_products(t.product_dictionary, cfg),
                            start, end, cfg)


def regional_stock(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    t = load_tables(spark, folder)
    start, end = mart.refresh_window(run_date, cfg)
    return reports.regional_item_stock(t, start, end, cfg)


def stock_vs_buffer(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                    cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    t = load_tables(spark, folder)
    start, end = mart.refresh_window(run_date, cfg)
    return reports.span_stock_vs_buffer(t, start, end, cfg)


def purchase_list_entries(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                          cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    start, end = mart.refresh_window(run_date, cfg)
    return mart.purchase_list_entries(load_tables(spark, folder).purchase_lists, start, end)


def shortage_mart(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                  cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return mart.shortage_mart_for_run(load_tables(spark, folder), run_date, cfg)


def shortage_mart_as_written(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return mart.shortage_mart_for_run(load_tables(spark, folder), run_date, AS_WRITTEN_CONFIG)


# Mart reports over the whole span.

def span_mart(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
              cfg: MartConfig = DEFAULT_CONFIG, columns: Sequence[str] = mart.MART_COLUMNS) -> DataFrame:
    """The mart rows of every day of the span, as a backfill leaves them, or some of their columns."""
    return mart.shortage_mart(load_tables(spark, folder), start, end, cfg, columns=columns)


# What the reports without prices read of the mart.
UNPRICED = [c for c in mart.MART_COLUMNS if not c.startswith("price_")]


def shortage_rate_by_concern(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shortage_rate_by_concern(span_mart(spark, folder, columns=UNPRICED))


def buffer_fill_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.buffer_fill_weekly(span_mart(spark, folder, columns=UNPRICED))


def concern_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.concern_rollup(span_mart(spark, folder, columns=UNPRICED))


def shortage_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shortage_streaks(span_mart(spark, folder, columns=UNPRICED))


def newly_short_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.newly_short_items(span_mart(spark, folder, columns=UNPRICED))


def listed_vs_computed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listed_vs_computed(span_mart(spark, folder, columns=UNPRICED))


def top_short_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_short_groups(span_mart(spark, folder, columns=UNPRICED))


def mart_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_day_summary(span_mart(spark, folder))


def buffers_without_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.buffers_without_stock(load_tables(spark, folder), SPAN_START, SPAN_END)


def transfer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    svb = reports.span_stock_vs_buffer(load_tables(spark, folder), SPAN_START, SPAN_END)
    return reports.transfer_candidates(svb)


def unmatched_buffer_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_buffer_groups(load_tables(spark, folder))


def product_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_fanout(load_tables(spark, folder))


def stock_value_at_cost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_value_at_cost(load_tables(spark, folder), SPAN_START, SPAN_END)


def approx_stock_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_stock_quantiles(load_tables(spark, folder), SPAN_START, SPAN_END)


# Prices.

def price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return prices.price_in_force(t.product_dictionary, t.purchase_prices, SPAN_START, SPAN_END)


def price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_intervals(load_tables(spark, folder).purchase_prices)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_changes(load_tables(spark, folder).purchase_prices)


def price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_conflicts(load_tables(spark, folder).purchase_prices)


def price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return prices.price_anomalies(t.purchase_prices, t.product_dictionary)


def unpriced_buffered_items(spark: SparkSession, folder: str) -> DataFrame:
    return prices.unpriced_buffered_items(load_tables(spark, folder), SPAN_START, SPAN_END)


def price_coverage_by_concern(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_coverage_by_concern(load_tables(spark, folder), SPAN_START, SPAN_END)


# Stock feed.

def morning_evening_delta(spark: SparkSession, folder: str) -> DataFrame:
    return stock.morning_evening_delta(load_tables(spark, folder).stock_snapshots)


def days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    return stock.days_of_cover(load_tables(spark, folder), SPAN_START, SPAN_END)


def multi_snapshot_halves(spark: SparkSession, folder: str) -> DataFrame:
    return stock.multi_snapshot_halves(load_tables(spark, folder).stock_snapshots)


def stale_stock_locations(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    return stock.stale_stock_locations(load_tables(spark, folder).stock_snapshots, as_of)


def current_stock(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    return stock.current_stock(load_tables(spark, folder).stock_snapshots, as_of)


def stock_location_regions(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_location_regions(load_tables(spark, folder).stock_snapshots)


def duplicate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return stock.duplicate_snapshots(load_tables(spark, folder).stock_snapshots)


def approx_distinct_stocked_groups(spark: SparkSession, folder: str) -> DataFrame:
    return stock.approx_distinct_stocked_groups(load_tables(spark, folder).stock_snapshots)


# Input checks.

def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.input_quality_report(load_tables(spark, folder))


def purchase_list_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.purchase_list_conflicts(load_tables(spark, folder).purchase_lists)


def buffer_history_intervals(spark: SparkSession, folder: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.buffer_history_intervals(load_tables(spark, folder).buffers, cfg)


# Supply.

def _movements(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, table_path(folder, "stock_movements"), schemas.STOCK_MOVEMENTS)


def replenishment_plan(spark: SparkSession, folder: str, day: dt.date = AS_OF_DATE) -> DataFrame:
    return supply.replenishment_plan(load_tables(spark, folder), day)


def shortage_causes(spark: SparkSession, folder: str) -> DataFrame:
    return supply.shortage_causes(load_tables(spark, folder), SPAN_START, SPAN_END)


def lost_outflow(spark: SparkSession, folder: str) -> DataFrame:
    return supply.lost_outflow(load_tables(spark, folder), _movements(spark, folder), SPAN_START, SPAN_END)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The coming week, and the past one as a test of the forecast."""
    past, coming = SPAN_END - dt.timedelta(days=7), SPAN_END
    return supply.demand_forecast(load_tables(spark, folder), _movements(spark, folder), [past, coming], past)


def price_change_cost(spark: SparkSession, folder: str) -> DataFrame:
    return supply.price_change_cost(load_tables(spark, folder), _movements(spark, folder), SPAN_START, SPAN_END)


def buffer_proposal(spark: SparkSession, folder: str) -> DataFrame:
    return supply.buffer_proposal(load_tables(spark, folder), _movements(spark, folder), SPAN_START, SPAN_END)


def shortage_hours(spark: SparkSession, folder: str) -> DataFrame:
    return hours.shortage_hours(load_tables(spark, folder), SPAN_START, SPAN_END).select(
        "ddate", "region", "group_code", "buffer", "short_hours", "unseen_hours", "lowest_stock")


# Forecast.

def shortage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.shortage_forecast(span_mart(spark, folder))


def rule_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Both stock rules over the span, compared per day and management class."""
    intended = span_mart(spark, folder, columns=UNPRICED)
    literal = span_mart(spark, folder, cfg=AS_WRITTEN_CONFIG, columns=UNPRICED)
    return reports.rule_reconciliation(intended, literal)
