"""Jobs of the price load and the mart table, over a folder of source tables.

Jobs that write create their tables in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.jobs.defaults import RUN_DATE, RUN_TS, SPAN_END, SPAN_START
from defecta.plans import loads
from defecta.session import work_folder
from defecta.sources import landing, sinks
from defecta.sources.tables import load_tables


def run_paths(spark: SparkSession, name: str) -> loads.RunPaths:
    root = work_folder(spark, name)
    return loads.RunPaths(price_table=f"{root}/purchase_prices", ledger=f"{root}/archive_ledger",
                          mart_table=f"{root}/shortage_mart")


def pending_workbooks(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                      cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return landing.pending_workbooks(load_tables(spark, folder).landing_files, None, run_date, cfg)


def latest_workbook(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                    cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return landing.latest_file(pending_workbooks(spark, folder, run_date, cfg))


def price_sheet_decode(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                       cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    files = load_tables(spark, folder).landing_files
    pending = landing.pending_workbooks(files, None, run_date, cfg)
    return loads.decode_price_sheets(landing.file_content(files, pending), cfg)


def price_sheet_rejects(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE,
                        cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    return loads.price_sheet_rejects(price_sheet_decode(spark, folder, run_date, cfg))


def price_load(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS,
               cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load the newest pending workbook into a new price table; return the day's rows."""
    paths = run_paths(spark, "price-load")
    files = load_tables(spark, folder).landing_files
    loads.price_load(spark, files, paths.ledger, paths.price_table, run_ts, cfg)
    prices = sinks.read_table(spark, paths.price_table, schemas.PURCHASE_PRICES)
    return prices.where(F.col("ddate") == F.lit(run_ts.date()))


def archive_ledger(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load and record the newest pending workbook; return the ledger."""
    paths = run_paths(spark, "archive-ledger")
    files = load_tables(spark, folder).landing_files
    loads.price_load(spark, files, paths.ledger, paths.price_table, run_ts, cfg)
    return loads.read_ledger(spark, paths.ledger)


def mart_backfill(spark: SparkSession, folder: str, first_run: dt.date = SPAN_START + dt.timedelta(days=3),
                  last_run: dt.date = SPAN_END, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh every run date of the span into a new mart table; return the table."""
    paths = run_paths(spark, "mart-backfill")
    loads.mart_backfill(spark, load_tables(spark, folder), paths.mart_table, f"{paths.mart_table}_runs",
                        first_run, last_run, cfg)
    return loads.read_mart(spark, paths.mart_table)
