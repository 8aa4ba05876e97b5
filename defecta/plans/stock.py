"""Stock-snapshot analytics: intraday change, feed health and location review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions import columns as C
from defecta.operators import aggregates
from defecta.plans import mart

LOCATION_KEY = ["group_code", "dept_id", "storage_id", "goods_group"]


def all_location_stock(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Evening and morning sums per location and day over every snapshot, unscoped."""
    return mart.location_stock(snapshots, None, None, cfg, scoped=False)


def morning_evening_delta(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Evening minus morning available stock for locations with both halves on a day."""
    loc = all_location_stock(snapshots, cfg)
    return (loc.where((F.col("evening_rows") > 0) & (F.col("morning_rows") > 0))
            .select(*mart.LOCATION, "morning_available", "evening_available",
                    (F.col("evening_available") - F.col("morning_available")).cast(mart.QTY).alias("delta")))


def daily_location_stock(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily stock per location: the evening sum when the day has an evening snapshot, else the morning sum."""
    loc = all_location_stock(snapshots, cfg)
    has_evening = F.col("evening_rows") > 0
    return loc.select(*mart.LOCATION,
                      F.when(has_evening, F.col("evening_available"))
                      .otherwise(F.col("morning_available")).cast(mart.QTY).alias("available"),
                      has_evening.alias("from_evening"))


def multi_snapshot_halves(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Location half-days with two or more snapshots, which the mart adds up."""
    return (snapshots.select(F.to_date("snapshot_ts").alias("ddate"),
                             C.half_label(F.col("snapshot_ts"), cfg).alias("half"),
                             *LOCATION_KEY, "snapshot_ts")
            .groupBy("ddate", "half", *LOCATION_KEY)
            .agg(F.count("*").alias("snapshots"), F.count_distinct("snapshot_ts").alias("distinct_times"))
            .where(F.col("snapshots") >= 2))


def stale_stock_locations(snapshots: DataFrame, as_of: dt.date, min_days: int = 3) -> DataFrame:
    """Locations whose latest snapshot up to ``as_of`` is ``min_days`` or more days old."""
    upto = snapshots.where(F.col("snapshot_ts") < C.day_start(as_of + dt.timedelta(days=1)))
    last = upto.groupBy(*LOCATION_KEY).agg(F.max("snapshot_ts").alias("last_snapshot_ts"))
    silent = F.datediff(C.date_lit(as_of), F.to_date("last_snapshot_ts")).cast("int")
    return (last.withColumn("days_silent", silent)
            .where(F.col("days_silent") >= min_days))


def current_stock(snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest available stock per location at ``as_of``: the sum over rows at the last snapshot time.

    Two partial aggregations (per snapshot time, then per location) instead
    of a window sort over every row.
    """
    upto = snapshots.where(F.col("snapshot_ts") <= C.ntz_lit(as_of))
    per_time = (upto.groupBy(*LOCATION_KEY, "snapshot_ts")
                .agg(F.sum(C.available_quantity(F.col("amount"), F.col("reserve"))).alias("available")))
    latest = per_time.groupBy(*LOCATION_KEY).agg(
        F.max(F.struct("snapshot_ts", "available")).alias("_last"))
    return latest.select(*LOCATION_KEY, F.col("_last.snapshot_ts").alias("last_ts"),
                         F.col("_last.available").cast(mart.QTY).alias("available"))


def stock_location_regions(snapshots: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Region and scope of each (dept, storage) pair, with its snapshot count."""
    counts = snapshots.groupBy("dept_id", "storage_id").agg(F.count("*").alias("snapshots"))
    return counts.select(
        "dept_id", "storage_id",
        C.stock_region(F.col("dept_id"), F.col("storage_id"), cfg).alias("region"),
        F.col("storage_id").isin(*cfg.storages).alias("in_scope"),
        "snapshots")


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows delivered two or more times (all columns equal, NULLs equal)."""
    cols = ["snapshot_ts", *LOCATION_KEY, "amount", "reserve"]
    return aggregates.count_copies(snapshots.select(*cols), "copies").where(F.col("copies") >= 2)


def approx_distinct_stocked_groups(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct groups in stock per day and branch (HyperLogLog++)."""
    return (snapshots.where(F.col("amount") > 0)
            .groupBy(F.to_date("snapshot_ts").alias("ddate"), "dept_id")
            .agg(F.approx_count_distinct("group_code", rsd).cast("double").alias("groups")))


def days_of_cover(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days until each own-brand group's regional stock runs out at its recent drawdown.

    The tables carry no shipments, so outflow is estimated from the
    snapshots: a day's drawdown is the fall in regional stock since the
    previous calendar day (0 when stock rose; none when either day is
    missing). ``drawdown_7d`` sums the drawdowns of the last seven observed
    days and ``days_of_cover`` is stock / (drawdown_7d / drawdown_days):
    0 for stock at or below zero, NULL with no drawdown. Stock is the
    measure the mart compares with buffers, once per group (without the
    per-item copies). Locations are reduced per day before the window, so
    a window task holds one row per day of a (region, group).
    """
    groups = mart.own_brand_products(tables.product_dictionary, cfg).select("group_code").distinct()
    loc = mart.location_stock(tables.stock_snapshots, start, end, cfg).join(groups, "group_code", "left_semi")
    measure = F.when(F.col("goods_group").isin(*cfg.measure_groups), mart.daily_amount(cfg))
    regional = (loc.withColumn("region", C.stock_region(F.col("dept_id"), F.col("storage_id"), cfg))
                .groupBy("ddate", "region", "group_code")
                .agg(F.sum(measure).cast(mart.QTY).alias("stock")))
    w = Window.partitionBy("region", "group_code").orderBy("ddate")
    prev_day, prev_stock = F.lag("ddate").over(w), F.lag("stock").over(w)
    observed = (prev_day == F.date_sub(F.col("ddate"), 1)) & prev_stock.isNotNull() & F.col("stock").isNotNull()
    drawn = regional.withColumn("_drawdown", F.when(observed, F.greatest(prev_stock - F.col("stock"), F.lit(0))))
    last7 = w.rowsBetween(-6, Window.currentRow)
    rated = drawn.select("ddate", "region", "group_code", "stock",
                         F.sum("_drawdown").over(last7).cast("decimal(38,4)").alias("drawdown_7d"),
                         F.count("_drawdown").over(last7).alias("drawdown_days"))
    cover = (F.when(F.col("stock") <= 0, F.lit(0.0))
             .when(F.col("drawdown_7d") > 0,
                   F.col("stock").cast("double") * F.col("drawdown_days") / F.col("drawdown_7d").cast("double")))
    return rated.withColumn("days_of_cover", cover)
