"""Purchase-price history: price in force, validity intervals and reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import date_lit
from defecta.operators.intervals import next_change
from defecta.plans import mart


def span_days(df: DataFrame, start: dt.date, end: dt.date, name: str = "ddate") -> DataFrame:
    """One row per input row and day of ``[start, end)`` (a generator, not a join)."""
    last = end - dt.timedelta(days=1)
    return df.withColumn(name, F.explode(F.sequence(date_lit(start), date_lit(last),
                                                     F.expr("INTERVAL 1 DAY"))))


def price_in_force(dictionary: DataFrame, prices: DataFrame, start: dt.date, end: dt.date,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The price in force for each own-brand item on each day of ``[start, end)``.

    Days are generated last, so that no step sorts or holds a row per item and day.
    """
    days = F.explode(F.sequence(F.col("from"), F.date_sub("until", 1), F.expr("INTERVAL 1 DAY")))
    return own_price_spans(dictionary, prices, start, end, cfg).select(
        "item_code", days.alias("ddate"), "price_date", "load_ts", "price_net", "price_gross")


def own_price_spans(dictionary: DataFrame, prices: DataFrame, start: dt.date, end: dt.date,
                    cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The prices in force of own-brand items, with the days ``[from, until)`` on which each applies."""
    items = mart.own_brand_products(dictionary, cfg).select("item_code").distinct()
    return mart.window_prices(prices, start, end, items)


def chosen_daily_price(prices: DataFrame) -> DataFrame:
    """One row per (item_code, ddate): the greatest (load_ts, price_net, price_gross)."""
    best = F.max(F.struct("load_ts", "price_net", "price_gross")).alias("_best")
    return (prices.groupBy("item_code", "ddate").agg(best)
            .select("item_code", "ddate", "_best.load_ts", "_best.price_net", "_best.price_gross"))


def price_intervals(prices: DataFrame) -> DataFrame:
    """Validity intervals of each item's price; ``valid_to`` is exclusive, NULL for the latest."""
    daily = chosen_daily_price(prices).withColumnRenamed("ddate", "valid_from")
    return next_change(daily, ["item_code"], "valid_from", "valid_to").select(
        "item_code", "valid_from", "valid_to", "load_ts", "price_net", "price_gross")


def price_changes(prices: DataFrame) -> DataFrame:
    """Net price changes between an item's consecutive intervals."""
    w = Window.partitionBy("item_code").orderBy("valid_from")
    iv = price_intervals(prices).select(
        "item_code", "valid_from", "price_net",
        F.lag("valid_from").over(w).alias("prev_date"),
        F.lag("price_net").over(w).alias("prev_net"))
    ratio = F.when(F.col("prev_net") != 0,
                   F.col("price_net").cast("double") / F.col("prev_net").cast("double") - F.lit(1.0))
    return (iv.where(F.col("prev_date").isNotNull() & (F.col("price_net") != F.col("prev_net")))
            .select("item_code", F.col("valid_from").alias("ddate"), "prev_date", "prev_net",
                    "price_net", ratio.alias("change_ratio")))


def price_conflicts(prices: DataFrame) -> DataFrame:
    """Items loaded more than once on one day."""
    return (prices.groupBy("item_code", "ddate")
            .agg(F.count("*").alias("price_rows"),
                 F.count_distinct(F.struct("price_net", "price_gross")).alias("distinct_prices"),
                 F.min("price_net").alias("min_net"), F.max("price_net").alias("max_net"))
            .where(F.col("price_rows") >= 2))


def price_anomalies(prices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Price rows that are zero, below net with VAT, or for items the dictionary lacks."""
    known = dictionary.where(F.col("item_code").isNotNull()).select("item_code").distinct() \
        .withColumn("_known", F.lit(True))
    checked = prices.join(known, "item_code", "left")
    reason = (F.when(F.col("price_net") == 0, F.lit("zero_net"))
              .when(F.col("price_gross") == 0, F.lit("zero_gross"))
              .when(F.col("price_gross") < F.col("price_net"), F.lit("gross_below_net"))
              .when(F.col("_known").isNull(), F.lit("unknown_item")))
    return (checked.select("load_ts", "ddate", "item_code", "price_gross", "price_net", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def first_price_dates(prices: DataFrame) -> DataFrame:
    return prices.groupBy("item_code").agg(F.min("ddate").alias("first_price_date"))


def unpriced_buffered_items(tables, start: dt.date, end: dt.date,
                            cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Own-brand items with a positive buffer on a day but no price on or before it."""
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    targets = mart.buffer_targets(tables.buffers, products, start, end, cfg) \
        .select("ddate", "item_code").distinct()
    joined = targets.join(first_price_dates(tables.purchase_prices), "item_code", "left")
    return (joined.where(F.col("first_price_date").isNull() | (F.col("first_price_date") > F.col("ddate")))
            .select("ddate", "item_code", "first_price_date"))


def price_coverage_by_concern(tables, start: dt.date, end: dt.date,
                              cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each manufacturer's own-brand items with a price in force, per day.

    An item is priced from its first load on, so the priced count of a day is
    a running sum of first-price days: one small row per (concern, day)
    instead of one per (item, day).
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    items = (products.join(tables.product_dim.select("group_code", "concern_id"), "group_code")
             .select("concern_id", "item_code").distinct()
             .join(first_price_dates(tables.purchase_prices), "item_code", "left"))
    start_c = date_lit(start)
    first_day = F.when(F.col("first_price_date") < start_c, start_c).otherwise(F.col("first_price_date"))
    per_concern = items.groupBy("concern_id").agg(F.count("*").alias("items"))
    newly = (items.where(F.col("first_price_date") < date_lit(end))
             .groupBy("concern_id", first_day.alias("ddate")).agg(F.count("*").alias("_new")))
    days = span_days(per_concern, start, end)
    w = Window.partitionBy("concern_id").orderBy("ddate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cond = days["concern_id"].eqNullSafe(newly["concern_id"]) & (days["ddate"] == newly["ddate"])
    joined = days.join(newly, cond, "left").select(days["concern_id"], days["ddate"], "items", "_new")
    priced = F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w)
    return joined.select(
        "ddate", "concern_id", "items", priced.cast("bigint").alias("priced_items")
    ).withColumn("coverage", F.col("priced_items").cast("double") / F.col("items").cast("double"))


def current_price_table(prices: DataFrame) -> DataFrame:
    """One row per item: its row with the greatest (ddate, load_ts, price_net, price_gross)."""
    best = F.max(F.struct("ddate", "load_ts", "price_net", "price_gross")).alias("_best")
    return (prices.groupBy("item_code").agg(best)
            .select("item_code", "_best.ddate", "_best.load_ts", "_best.price_net", "_best.price_gross"))
