"""Streaming daily stock per location, and the mart kept current from it.

The snapshot feed is read as a file stream with a declared schema. A
streaming aggregation keeps, per location and day, the evening and
morning sums and row counts in the state store (no watermark, so a late
snapshot still updates its own day). Each micro-batch emits the keys it
changed with their full values; ``foreachBatch`` merges them into a
day-partitioned table by rewriting only the days touched. Replaying a
micro-batch after a restart writes the same values again, so no row is
counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions import columns as C
from defecta.operators import filters
from defecta.plans import loads, mart
from defecta.session import work_folder
from defecta.sources import sinks
from defecta.sources.tables import SourceTables

LOCATION_STOCK = T.StructType([
    T.StructField("ddate", T.DateType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("storage_id", T.IntegerType()),
    T.StructField("goods_group", T.IntegerType()),
    T.StructField("evening_available", T.DecimalType(18, 4)),
    T.StructField("evening_rows", T.LongType()),
    T.StructField("morning_available", T.DecimalType(18, 4)),
    T.StructField("morning_rows", T.LongType()),
])


def feed_reader(spark: SparkSession, schema: T.StructType, file_glob: str | None,
                max_files_per_trigger: int | None):
    """A file-stream reader taking files oldest first, optionally only names matching a glob."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """The snapshot feed (a folder of Parquet files) as a stream, files taken oldest first."""
    return feed_reader(spark, schemas.STOCK_SNAPSHOTS, file_glob, max_files_per_trigger).parquet(source)


def streaming_location_stock(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG,
                             scoped: bool = False) -> DataFrame:
    """Running evening and morning sums per location and day of a snapshot stream."""
    if scoped:
        snapshots = snapshots.where(F.col("storage_id").isin(*cfg.storages)
                                    & F.col("goods_group").isin(*cfg.goods_groups))
    return mart.location_stock(snapshots, None, None, cfg, scoped=False)


def merge_days(spark: SparkSession, updates: DataFrame, target: str, keys: list[str],
               schema: T.StructType, day_col: str = "ddate") -> list[dt.date]:
    """Upsert full-value rows by key into a day-partitioned table, rewriting only touched days."""
    days = sorted(r[0] for r in updates.select(day_col).distinct().collect())
    if not days:
        return []
    existing = sinks.read_table(spark, target, schema).where(F.col(day_col).isin(*[C.date_lit(d) for d in days]))
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    sinks.replace_days(spark, kept.unionByName(updates.select(*schema.fieldNames())), target, days, schema,
                       day_col, reads_target=True)
    return days


def daily_from_location(location: DataFrame) -> DataFrame:
    """Daily stock per location: the evening sum when an evening snapshot exists, else the morning sum."""
    has_evening = F.col("evening_rows") > 0
    return location.select(*mart.LOCATION,
                           F.when(has_evening, F.col("evening_available"))
                           .otherwise(F.col("morning_available")).cast(mart.QTY).alias("available"),
                           has_evening.alias("from_evening"))


def run_stock_stream(spark: SparkSession, source: str, location_table: str, checkpoint: str,
                     cfg: MartConfig = DEFAULT_CONFIG, scoped: bool = False,
                     max_files_per_trigger: int | None = None, on_days=None,
                     file_glob: str | None = None) -> None:
    """Process every available snapshot file into ``location_table``, then stop.

    ``on_days(days)`` is called after each micro-batch with the days it
    changed, for downstream tables that follow the stock.
    """
    agg = streaming_location_stock(snapshot_stream(spark, source, max_files_per_trigger, file_glob), cfg, scoped)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Written once, since the merge reads it several times and would run the aggregation each time.
        staging = work_folder(spark, "stock-batch")
        batch.write.parquet(staging)
        days = merge_days(spark, sinks.read_table(spark, staging, LOCATION_STOCK), location_table, mart.LOCATION,
                          LOCATION_STOCK)
        sinks.remove_own_folder(spark, staging)
        if days and on_days is not None:
            on_days(days)

    query = (agg.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_location_stock(spark: SparkSession, location_table: str) -> DataFrame:
    return sinks.read_table(spark, location_table, LOCATION_STOCK)


def stock_stream_daily(spark: SparkSession, source: str, location_table: str, checkpoint: str,
                       cfg: MartConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """Run the snapshot stream to the end of the feed and return daily stock per location."""
    run_stock_stream(spark, source, location_table, checkpoint, cfg,
                     max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    return daily_from_location(read_location_stock(spark, location_table))


def shortage_stream(spark: SparkSession, tables: SourceTables, source: str, location_table: str,
                    mart_table: str, checkpoint: str, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG,
                    max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Keep the mart table of the days ``[start, end)`` current while snapshots stream in.

    After each micro-batch, the mart rows of the days whose stock changed
    are recomputed from the streamed location stock and the other tables
    (read whole), and only those days of the mart table are replaced. Days
    that have buffers but no snapshot at all are computed when the feed is
    drained; their buffers meet no stock.
    """
    def refresh(days: list[dt.date]) -> None:
        days = [day for day in days if start <= day < end]
        if not days:
            return
        location = read_location_stock(spark, location_table).where(
            F.col("ddate").isin(*[C.date_lit(d) for d in days]))
        rows = mart.shortage_mart(tables, min(days), max(days) + dt.timedelta(days=1), cfg, location=location) \
            .where(F.col("ddate").isin(*[C.date_lit(d) for d in days]))
        sinks.replace_days(spark, rows, mart_table, days, schemas.SHORTAGE_MART)

    run_stock_stream(spark, source, location_table, checkpoint, cfg, scoped=True,
                     max_files_per_trigger=max_files_per_trigger, on_days=refresh, file_glob=file_glob)
    stocked = read_location_stock(spark, location_table).select("ddate").distinct()
    # One value per day.
    buffered = filters.date_range(tables.buffers, "ddate", start, end).select("ddate").distinct()
    refresh([r[0] for r in buffered.join(stocked, "ddate", "left_anti").collect()])
    return loads.read_mart(spark, mart_table)
