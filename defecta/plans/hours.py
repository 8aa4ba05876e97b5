"""How long each group was short, from the stock known at every moment of a day.

A location's snapshot holds until its next one, also over midnight and over days without
any. The order in which rows arrived doesn't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions import columns as C
from defecta.operators import filters, joins
from defecta.plans import mart, supply
from defecta.plans.stock import LOCATION_KEY
from defecta.sources.tables import SourceTables

DAY_SECONDS = 24 * 3600


def _seconds_of_day(ts: Column) -> Column:
    """Wall-clock seconds since midnight, exact to the microsecond."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)).cast("decimal(11,6)")


def stock_changes(snapshots: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                  cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each location adds to its group's regional stock on the days from ``start`` to before ``end``.

    A row is a snapshot: by how much the stock changed, and when (``at``, in seconds of the day).
    ``carried`` is the location's stock at midnight, on its first row of each day and null on others.
    A day without snapshots has one row that changes nothing. A location known only from that
    day on carries nothing.

    All snapshots before ``end`` count, since a location may have been silent for long.
    """
    known = filters.stock_scope_filter(snapshots.where(F.col("snapshot_ts") < C.day_start(end)), cfg.storages, cfg.goods_groups)
    free = C.available_quantity(F.col("amount"), F.col("reserve"))
    # Dealt out by location, rows are summed and then ordered without moving again.
    levels = (joins.only_groups(known, products).select(*LOCATION_KEY, "snapshot_ts", free.alias("free")).repartition(*LOCATION_KEY)
              .groupBy(*LOCATION_KEY, "snapshot_ts").agg(F.coalesce(F.sum("free"), F.lit(0)).cast(mart.QTY).alias("level")))
    in_order = Window.partitionBy(*LOCATION_KEY).orderBy("snapshot_ts")
    first, last = F.greatest("day", C.date_lit(start)), F.greatest("day", F.date_sub(F.coalesce("next_day", C.date_lit(end)), 1))
    held = (levels.select(
                "*", F.to_date("snapshot_ts").alias("day"), F.lag("level").over(in_order).alias("before"),
                F.to_date(F.lag("snapshot_ts").over(in_order)).alias("earlier_day"),
                F.to_date(F.lead("snapshot_ts").over(in_order)).alias("next_day"))
            .where(last >= C.date_lit(start))
            .withColumn("n", F.explode(F.sequence(F.lit(0), F.datediff(last, first))))
            .withColumn("ddate", F.date_add(first, F.col("n"))))
    own = F.col("ddate") == F.col("day")
    return held.select(
        "ddate", C.stock_region(F.col("dept_id"), F.col("storage_id"), cfg).alias("region"), "group_code",
        F.when(own, _seconds_of_day(F.col("snapshot_ts"))).otherwise(F.lit(0)).cast("decimal(11,6)").alias("at"),
        F.when(own, F.col("level") - F.coalesce("before", F.lit(0))).otherwise(F.lit(0)).cast(mart.QTY).alias("change"),
        F.when(~own, F.col("level")).when(F.col("earlier_day") < F.col("day"), F.col("before")).alias("carried"))


def shortage_hours(tables: SourceTables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours of each day on which a group's stock was below a third of its buffer.

    One row per day, region and own-brand group with a buffer. ``unseen_hours`` are those of the
    short hours before the group's first snapshot in the region, when stock reads as 0.
    ``lowest_stock`` is the least stock of the day.

    Each day starts from what its locations carry over midnight, so that a task orders one day
    of a group at a time, however long its history.
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    buffers = supply.regional_buffers(tables, products, start, end, cfg)
    moments = buffers.join(stock_changes(tables.stock_snapshots, products, start, end, cfg), supply.KEY, "left")
    # Rows of one moment share their sum, as a range frame takes them together.
    in_order = Window.partitionBy(*supply.KEY).orderBy("at")
    whole_day = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opening = F.coalesce(F.sum("carried").over(whole_day), F.lit(0)).cast(mart.QTY)
    spans = moments.select(
        *supply.KEY, "buffer", "at", "carried", opening.alias("opening"), F.sum("change").over(in_order).cast(mart.QTY).alias("since"),
        (F.coalesce(F.lead("at").over(in_order), F.lit(DAY_SECONDS)) - F.col("at")).alias("seconds"))
    short = lambda stock: stock * cfg.shortage_divisor < F.col("buffer")
    stock = F.col("opening") + F.col("since")
    days = spans.groupBy(*supply.KEY, "buffer").agg(
        F.max("opening").alias("opening"), (F.count("carried") > 0).alias("seen"), F.min(stock).alias("lowest"),
        F.coalesce(F.min("at"), F.lit(DAY_SECONDS)).alias("until"),
        F.coalesce(F.sum(F.when(short(stock), F.col("seconds"))), F.lit(0)).alias("later"))
    # From midnight to the first moment the opening stock holds.
    before = F.when(short(F.col("opening")), F.col("until")).otherwise(F.lit(0))
    hours = lambda seconds: seconds.cast("double") / 3600
    return days.select(
        *supply.KEY, "buffer", hours(before + F.col("later")).alias("short_hours"),
        hours(F.when(F.col("seen"), F.lit(0)).otherwise(before)).alias("unseen_hours"),
        F.least("lowest", F.when(F.col("until") > 0, F.col("opening"))).cast(mart.QTY).alias("lowest_stock"))
