"""Streaming jobs over a folder of source tables; each drains the feed and returns its table.

The table's file in the folder is the feed (other tables in the folder are
filtered out by name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.jobs.defaults import SPAN_END, SPAN_START
from defecta.session import work_folder
from defecta.sources.tables import load_tables
from defecta.streaming import prices as price_streams
from defecta.streaming import stock as stock_streams


def stock_stream_daily(spark: SparkSession, folder: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    root = work_folder(spark, "stock-stream-daily")
    return stock_streams.stock_stream_daily(spark, folder, f"{root}/location_stock", f"{root}/checkpoint",
                                            cfg, file_glob="stock_snapshots.parquet")


def shortage_stream(spark: SparkSession, folder: str, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    root = work_folder(spark, "shortage-stream")
    return stock_streams.shortage_stream(spark, load_tables(spark, folder), folder,
                                         f"{root}/location_stock", f"{root}/shortage_mart",
                                         f"{root}/checkpoint", SPAN_START, SPAN_END, cfg, file_glob="stock_snapshots.parquet")


def price_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "price-stream-upsert")
    return price_streams.price_stream_upsert(spark, folder, f"{root}/current_prices", f"{root}/checkpoint",
                                             file_glob="purchase_prices.parquet")
