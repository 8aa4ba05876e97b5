"""Reports over the shortage mart and its stages.

The mart reports take the mart as a DataFrame, so they run the same over
the written mart table or over a freshly computed span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.operators.filters import unpivot_regions
from defecta.operators.intervals import day_runs
from defecta.plans import mart, prices


def shortage_rate_by_concern(m: DataFrame) -> DataFrame:
    """Share of shortage rows per day, manufacturer and management class."""
    return (m.groupBy("ddate", "concern_id", "management")
            .agg(F.count("*").alias("mart_rows"),
                 F.count(F.when(F.col("is_shortage") == 1, 1)).alias("shortage_rows"))
            .withColumn("shortage_rate", F.col("shortage_rows").cast("double") / F.col("mart_rows").cast("double")))


def buffer_fill_weekly(m: DataFrame) -> DataFrame:
    """Share of buffers that stock covers in full (amount at least the buffer), per manufacturer and week.

    Weeks start on Monday. A supplier review reads this next to the
    shortage rate: a product can avoid a shortage (a third of the buffer)
    while its buffer is still unfilled. A buffer counts once, however many
    items or purchase-list entries its group has.
    """
    m = m.select("ddate", "concern_id", "group_code", "management", "replenishment", "amount", "buffer").distinct()
    week = F.date_trunc("week", F.col("ddate")).cast("date")
    return (m.groupBy(week.alias("week_start"), "concern_id")
            .agg(F.count("*").alias("buffers"),
                 F.count(F.when(F.col("amount") >= F.col("buffer"), 1)).alias("covered"))
            .withColumn("fill_rate", F.col("covered").cast("double") / F.col("buffers").cast("double")))


def concern_rollup(m: DataFrame) -> DataFrame:
    """Distinct and short products per day at three levels: concern, parent company, day.

    Rows are first reduced to one per (day, names, product) with a short
    flag; each is then copied to its three levels, and a second reduction
    per level keeps every product once, so no distinct aggregate is needed.
    """
    names = ["main_concern_name", "concern_name"]
    base = m.groupBy("ddate", *names, "group_code", "item_code").agg(
        F.max(F.when(F.col("is_shortage") == 1, 1).otherwise(0)).alias("short"))
    no_name = F.lit(None).cast("string")
    levels = base.select("ddate", "group_code", "item_code", "short", F.inline(F.array(
        F.struct(F.lit("concern").alias("level"), F.col("main_concern_name").alias("main_concern_name"),
                 F.col("concern_name").alias("concern_name")),
        F.struct(F.lit("main").alias("level"), F.col("main_concern_name").alias("main_concern_name"),
                 no_name.alias("concern_name")),
        F.struct(F.lit("total").alias("level"), no_name.alias("main_concern_name"), no_name.alias("concern_name")),
    )))
    products = levels.groupBy("ddate", "level", *names, "group_code", "item_code").agg(F.max("short").alias("short"))
    return (products.groupBy("ddate", "level", *names)
            .agg(F.count("*").alias("products"), F.sum("short").cast("bigint").alias("short_products")))


def short_days(m: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, ddate) pairs on which at least one mart row is short."""
    return m.where(F.col("is_shortage") == 1).select(*keys, "ddate").distinct()


def shortage_streaks(m: DataFrame) -> DataFrame:
    """Maximal runs of consecutive shortage days per group and management class."""
    runs = day_runs(short_days(m, ["group_code", "management"]), ["group_code", "management"], "ddate")
    return runs.select("group_code", "management", "start_date", "end_date",
                       (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"))


def newly_short_items(m: DataFrame) -> DataFrame:
    """Products short today that had rows yesterday, none of them short."""
    keys = ["group_code", "management", "item_code"]
    daily = m.groupBy("ddate", *keys).agg(F.max("is_shortage").alias("short"))
    w = Window.partitionBy(*keys).orderBy("ddate")
    prev = daily.select("*", F.lag("ddate").over(w).alias("prev_date"), F.lag("short").over(w).alias("prev_short"))
    return (prev.where((F.col("short") == 1) & (F.col("prev_short") == 0)
                       & (F.col("prev_date") == F.date_sub("ddate", 1)))
            .select("ddate", "group_code", "management", "item_code"))


def listed_vs_computed(m: DataFrame) -> DataFrame:
    """Rows per day by purchase-list flag and computed flag."""
    return m.groupBy("ddate", "listed_shortage", "is_shortage").agg(F.count("*").alias("mart_rows"))


def top_short_groups(m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` groups short on the most days; ties go to the smaller group code."""
    days = (short_days(m, ["group_code"]).groupBy("group_code")
            .agg(F.count("*").alias("short_days")))
    top = days.orderBy(F.desc("short_days"), F.asc("group_code")).limit(k)
    w = Window.orderBy(F.desc("short_days"), F.asc("group_code"))
    return top.select(F.row_number().over(w).cast("int").alias("place"), "group_code", "short_days")


def mart_day_summary(m: DataFrame) -> DataFrame:
    """Per-day and per-management totals for reconciliation and monitoring."""
    unpriced = (F.col("price_net") == 0) & (F.col("price_gross") == 0)
    return (m.groupBy("ddate", "management")
            .agg(F.count("*").alias("mart_rows"),
                 F.count(F.when(F.col("is_shortage") == 1, 1)).alias("shortage_rows"),
                 F.count(F.when(F.col("listed_shortage") == 1, 1)).alias("listed_rows"),
                 F.count(F.when(unpriced, 1)).alias("unpriced_rows"),
                 F.sum("amount").cast("decimal(38,4)").alias("amount_sum"),
                 F.sum("buffer").cast("decimal(38,4)").alias("buffer_sum")))


def buffers_without_stock(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buffers with no in-scope stock in their region (shown as zero stock, so short)."""
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    targets = mart.buffer_targets(tables.buffers, products, start, end, cfg)
    regional = mart.regional_group_stock(tables.stock_snapshots, products, start, end, cfg)
    return (targets.join(regional.select("ddate", "group_code", "region"),
                         ["ddate", "group_code", "region"], "left_anti")
            .select("ddate", "region", "management", "group_code", "item_code", "buffer"))


def span_stock_vs_buffer(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    targets = mart.buffer_targets(tables.buffers, products, start, end, cfg)
    regional = mart.regional_group_stock(tables.stock_snapshots, products, start, end, cfg)
    return mart.stock_vs_buffer(targets, regional, cfg)


def transfer_candidates(svb: DataFrame) -> DataFrame:
    """Rows short in one region paired with rows of the other region fully covered that day.

    An equi-join on (day, group, item) with the regions told apart; a key
    holds at most the rows of its two regions, so the pairs stay few.
    """
    keys = ["ddate", "group_code", "item_code"]
    short = svb.where(F.col("is_shortage") == 1).select(
        *keys, F.col("region").alias("short_region"), F.col("management").alias("short_management"),
        F.col("amount").alias("short_amount"), F.col("buffer").alias("short_buffer"))
    covered = svb.where(F.col("amount") >= F.col("buffer")).select(
        *keys, F.col("region").alias("other_region"), F.col("management").alias("other_management"),
        F.col("amount").alias("other_amount"), F.col("buffer").alias("other_buffer"))
    cond = ([short[k] == covered[k] for k in keys]
            + [short["short_region"] != covered["other_region"]])
    pairs = short.join(covered, cond, "inner")
    return pairs.select(*[short[k] for k in keys], "short_management", "short_amount", "short_buffer",
                        "other_management", "other_amount", "other_buffer")


def unmatched_buffer_groups(tables, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups with positive buffers that the mart drops for lack of products or dimension rows."""
    positive = tables.buffers.where((F.col("buffer_central") > 0) | (F.col("buffer_south") > 0))
    rows = positive.groupBy("group_code").agg(F.count("*").alias("buffer_rows"))
    in_dict = mart.own_brand_products(tables.product_dictionary, cfg).select("group_code").distinct() \
        .withColumn("in_dictionary", F.lit(True))
    in_dim = tables.product_dim.select("group_code").distinct().withColumn("in_dim", F.lit(True))
    flagged = rows.join(in_dict, "group_code", "left").join(in_dim, "group_code", "left")
    return (flagged.select("group_code", "buffer_rows",
                           F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
                           F.coalesce("in_dim", F.lit(False)).alias("in_dim"))
            .where(~(F.col("in_dictionary") & F.col("in_dim"))))


def product_fanout(tables, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups whose several items or dimension rows multiply mart rows."""
    items = mart.group_item_counts(mart.own_brand_products(tables.product_dictionary, cfg)) \
        .withColumnRenamed("items", "dictionary_items")
    dims = tables.product_dim.groupBy("group_code").agg(F.count("*").alias("dim_rows"))
    both = items.join(dims, "group_code", "full")
    return (both.select("group_code",
                        F.coalesce("dictionary_items", F.lit(0)).cast("bigint").alias("dictionary_items"),
                        F.coalesce("dim_rows", F.lit(0)).cast("bigint").alias("dim_rows"))
            .where((F.col("dictionary_items") >= 2) | (F.col("dim_rows") >= 2)))


def regional_item_stock(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    return mart.regional_stock(tables.stock_snapshots, products, start, end, cfg)


def stock_value_at_cost(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Own-brand regional stock valued at the purchase price in force, per day and region."""
    regional = regional_item_stock(tables, start, end, cfg)
    # A price joins with the days on which it applies, so it is neither copied nor sorted once a day.
    spans = prices.own_price_spans(tables.product_dictionary, tables.purchase_prices, start, end, cfg).select(
        F.col("item_code").alias("priced_item"), "from", "until", "price_date", "price_net")
    priced = regional.join(spans, (F.col("item_code") == F.col("priced_item")) & (F.col("ddate") >= F.col("from"))
                           & (F.col("ddate") < F.col("until")), "left")
    has_price = F.col("price_date").isNotNull()
    return (priced.groupBy("ddate", "region")
            .agg(F.sum("stock_total").cast("decimal(38,4)").alias("stock_sum"),
                 F.sum(F.when(has_price, F.col("stock_total") * F.col("price_net")))
                 .cast("decimal(38,8)").alias("value_net"),
                 F.coalesce(F.sum(F.when(~has_price, F.col("stock_total"))), F.lit(0))
                 .cast("decimal(38,4)").alias("unpriced_stock")))


def approx_stock_quantiles(tables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of regional stock per day and region."""
    regional = regional_item_stock(tables, start, end, cfg).where(F.col("stock_total").isNotNull())
    q = F.percentile_approx(F.col("stock_total").cast("double"), [0.5, 0.9], accuracy)
    return (regional.groupBy("ddate", "region")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("ddate", "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def buffer_history_intervals(buffers: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily buffer feed compressed to validity intervals per group, district, value and kind."""
    keys = ["group_code", "region", "buffer", "buffer_kind"]
    regional = unpivot_regions(buffers, ["ddate", "group_code", "buffer_kind"], cfg.region_columns) \
        .where(F.col("buffer").isNotNull())
    runs = day_runs(regional, keys, "ddate", "valid_from", "valid_to")
    return runs.select("group_code", "region", F.col("buffer").cast(mart.QTY).alias("buffer"),
                       "buffer_kind", "valid_from", "valid_to")


def rule_reconciliation(intended: DataFrame, as_written: DataFrame) -> DataFrame:
    """Shortage rows per day and management class under both stock rules, and their difference.

    Both marts have the same rows (the rules change only amounts and flags),
    so each side is reduced to one row per key before the join.
    """
    def counted(m, name):
        return m.groupBy("ddate", "management").agg(
            F.count("*").alias(f"_{name}_rows"),
            F.count(F.when(F.col("is_shortage") == 1, 1)).alias(f"{name}_shortage_rows"))

    joined = counted(intended, "intended").join(counted(as_written, "as_written"), ["ddate", "management"], "full")
    return joined.select(
        "ddate", "management",
        F.coalesce("_intended_rows", "_as_written_rows").alias("mart_rows"),
        F.coalesce("intended_shortage_rows", F.lit(0)).cast("bigint").alias("intended_shortage_rows"),
        F.coalesce("as_written_shortage_rows", F.lit(0)).cast("bigint").alias("as_written_shortage_rows"),
        (F.coalesce("as_written_shortage_rows", F.lit(0)) - F.coalesce("intended_shortage_rows", F.lit(0)))
        .cast("bigint").alias("difference"))
