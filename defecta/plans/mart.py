"""The own-brand stock-shortage mart.

For each day of a window, every positive regional buffer of an own-brand
product is compared with the product group's available stock in that
region; stock below a third of the buffer is a shortage. Each row carries
the manufacturer, the purchase price in force that day and the buyers'
purchase-list flag.

Plan shape. Snapshots are reduced first: one conditional aggregation per
location and day yields the evening and morning sums together (one shuffle
with map-side partial aggregation over the largest table). Items fan out
only after that, on the reduced rows. The source pairs every evening item
row with every morning item row of a location, so a location with both
halves counts ``k`` times for a group of ``k`` items; that multiplicity is
applied as a factor before the regional sum, and as ``k`` copies where the
per-item rows themselves are returned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions import columns as C
from defecta.operators import aggregates, filters, joins
from defecta.sources.tables import SourceTables

LOCATION = ["ddate", "group_code", "dept_id", "storage_id", "goods_group"]
QTY = "decimal(18,4)"

MART_COLUMNS = ["ddate", "management", "group_code", "concern_id", "concern_name",
                "main_concern_name", "item_code", "replenishment", "is_shortage", "db_label",
                "listed_shortage", "amount", "buffer", "price_net", "price_gross"]


def refresh_window(run_date: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date]:
    """The ``[start, end)`` days a refresh for ``run_date`` recomputes."""
    return run_date - dt.timedelta(days=cfg.window_days), run_date


def own_brand_products(dictionary: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct own-brand (group_code, item_code) pairs with a real item code."""
    scoped = filters.own_brand_filter(dictionary, cfg.own_brand_classes, cfg.placeholder_item)
    return aggregates.distinct_products(scoped)


def group_item_counts(products: DataFrame) -> DataFrame:
    """Number of own-brand items per group (the fan-out factor of its rows)."""
    return products.groupBy("group_code").agg(F.count("*").alias("items"))


def buffer_targets(buffers: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positive regional buffers of own-brand products in ``[start, end)``, labelled."""
    window = filters.date_range(buffers, "ddate", start, end)
    regional = filters.unpivot_regions(window, ["ddate", "group_code", "buffer_kind"], cfg.region_columns)
    positive = filters.positive_buffer_filter(regional)
    return classify_buffer(joins.scope_join(positive, products), cfg)


def classify_buffer(df: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label regional buffer rows: management class, replenishment flag and db_label."""
    return df.select(
        "ddate", "region",
        C.management(F.col("region"), F.col("buffer_kind"), cfg).alias("management"),
        "group_code", "item_code",
        F.when(F.col("buffer") > 0, 1).otherwise(0).cast("int").alias("replenishment"),
        F.col("buffer").cast(QTY).alias("buffer"),
        C.db_label(F.col("buffer_kind"), cfg).alias("db_label"),
        "buffer_kind",
    )


def location_stock(snapshots: DataFrame, start: dt.date | None, end: dt.date | None, cfg: MartConfig = DEFAULT_CONFIG,
                   scoped: bool = True, products: DataFrame | None = None) -> DataFrame:
    """Evening and morning available stock per location and day, in one pass.

    ``evening_rows`` / ``morning_rows`` count the snapshots of each half, so a
    half with only NULL quantities still exists. With ``scoped`` only the
    mart's storages and goods groups are kept; without a window every day is.
    Other groups than those of ``products`` may be left out.
    """
    df = snapshots if start is None else filters.date_range(snapshots, "snapshot_ts", start, end)
    if scoped:
        df = filters.stock_scope_filter(df, cfg.storages, cfg.goods_groups)
    if products is not None:
        df = joins.only_groups(df, products)
    evening = F.col("is_evening")
    avail = C.available_quantity(F.col("amount"), F.col("reserve"))
    return (filters.cutoff_split(df, "snapshot_ts", cfg.evening_hour).withColumn("ddate", F.to_date("snapshot_ts"))
            .groupBy(*LOCATION)
            .agg(F.sum(F.when(evening, avail)).cast(QTY).alias("evening_available"),
                 F.count(F.when(evening, 1)).alias("evening_rows"),
                 F.sum(F.when(~evening, avail)).cast(QTY).alias("morning_available"),
                 F.count(F.when(~evening, 1)).alias("morning_rows")))


def daily_amount(cfg: MartConfig = DEFAULT_CONFIG):
    """A location's stock of the day from its ``location_stock`` row: evening preferred, else morning."""
    has_evening = F.col("evening_rows") > 0
    preferred = F.coalesce(F.col("evening_available"), F.col("morning_available"))
    fallback = F.col("morning_available") if cfg.morning_fallback else F.lit(0).cast(QTY)
    return F.when(has_evening, preferred).otherwise(fallback).cast(QTY)


def _pairing_factor():
    """Copies of a location's rows per item: k when both halves exist, else 1."""
    both = (F.col("evening_rows") > 0) & (F.col("morning_rows") > 0)
    return F.when(both, F.col("items")).otherwise(F.lit(1))


def half_day_stock(snapshots: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Available stock summed per half-day, location and own-brand item."""
    loc = location_stock(snapshots, start, end, cfg, products=products)
    halves = loc.select(*LOCATION, F.inline(F.array(
        F.struct(F.lit("evening").alias("half"), F.col("evening_available").alias("available"),
                 F.col("evening_rows").alias("rows")),
        F.struct(F.lit("morning").alias("half"), F.col("morning_available").alias("available"),
                 F.col("morning_rows").alias("rows")),
    ))).where(F.col("rows") > 0)
    return joins.scope_join(halves, products).select(
        "ddate", "half", "group_code", "item_code", "dept_id", "storage_id", "goods_group",
        F.col("available").cast(QTY).alias("available"))


def daily_stock(snapshots: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily stock per location and item: evening preferred, else morning.

    Keeps the source's pairing: where both halves exist, each evening item
    row pairs with each morning item row, giving k copies per item.
    """
    loc = location_stock(snapshots, start, end, cfg, products=products).join(group_item_counts(products), "group_code")
    per_item = joins.scope_join(loc, products)
    copies = per_item.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), _pairing_factor().cast("int"))))
    return copies.select("ddate", "group_code", "item_code", "dept_id", "storage_id", "goods_group",
                         daily_amount(cfg).alias("amount"),
                         (F.col("evening_rows") > 0).alias("from_evening"))


def regional_group_stock(snapshots: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                         cfg: MartConfig = DEFAULT_CONFIG, location: DataFrame | None = None) -> DataFrame:
    """The regional stock measure per (ddate, region, group_code), with the group's item count.

    Equal for every item of the group, since the source's item pairing
    repeats each location's amount per item alike. ``location`` may supply
    precomputed ``location_stock`` rows instead of reading snapshots.
    """
    loc = location_stock(snapshots, start, end, cfg, products=products) if location is None else location
    loc = loc.join(group_item_counts(products), "group_code")
    measure = F.when(F.col("goods_group").isin(*cfg.measure_groups),
                     daily_amount(cfg) * _pairing_factor())
    return (loc.withColumn("region", C.stock_region(F.col("dept_id"), F.col("storage_id"), cfg))
            .groupBy("ddate", "region", "group_code")
            .agg(F.sum(measure).cast(QTY).alias("stock"), F.first("items").alias("items")))


def regional_stock(snapshots: DataFrame, products: DataFrame, start: dt.date, end: dt.date,
                   cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily stock per region, group and item: the three measures compared with buffers."""
    grouped = regional_group_stock(snapshots, products, start, end, cfg)
    return joins.scope_join(grouped.drop("items"), products).select(
        "ddate", "region", "group_code", "item_code",
        F.col("stock").alias("stock_apt"), F.col("stock").alias("stock_opt"),
        F.col("stock").alias("stock_total"))


def stock_vs_buffer(targets: DataFrame, regional_groups: DataFrame,
                    cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each buffer with the regional stock it is compared with and the shortage flag.

    The join ignores the item, so a buffer row matches one regional row per
    item of its group (``items`` copies of the same measure); a buffer with
    no stock gives one row with stock 0.
    """
    joined = joins.attach_stock(targets, regional_groups, ["ddate", "group_code", "region"])
    copies = F.coalesce(F.col("items"), F.lit(1)).cast("int")
    measures = joined.withColumns({"stock_apt": F.col("stock"), "stock_opt": F.col("stock"),
                                   "stock_total": F.col("stock")})
    return (select_stock_measure(measures, cfg)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
            .select("ddate", "region", "management", "group_code", "item_code", "replenishment",
                    "buffer", "db_label", "amount")
            .withColumn("is_shortage", C.shortage_flag(F.col("amount"), F.col("buffer"), cfg.shortage_divisor)))


def select_stock_measure(df: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``amount``: the one of ``stock_apt`` / ``stock_opt`` / ``stock_total`` a buffer is compared with.

    The configured stock rule picks it from the row's db_label (intended
    rule) or management class (the source's literal rule); no measure, or a
    missing one, reads as 0.
    """
    return df.withColumn("amount", C.selected_stock(
        F.col("db_label"), F.col("management"), F.col("stock_apt"), F.col("stock_opt"),
        F.col("stock_total"), cfg))


def purchase_list_entries(lists: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Purchase-list flags per group and day, one row per entry; unset reads as 0."""
    window = filters.date_range(lists, "created_ts", start, end)
    return window.select(F.to_date("created_ts").alias("ddate"), "group_code",
                         F.coalesce(F.col("listed_shortage"), F.lit(0)).cast("int").alias("listed_shortage"))


def price_history(prices: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Price rows that can apply before ``end``; the history is never cut at its start."""
    if end is not None:
        prices = prices.where(F.col("ddate") < C.date_lit(end))
    return prices.select("item_code", "ddate", "load_ts", "price_net", "price_gross")


def attach_prices(df: DataFrame, prices: DataFrame, item: str = "item_code", day: str = "ddate",
                  price_date: str | None = None) -> DataFrame:
    """The price in force on ``day`` for ``item``: its latest load on or before that day.

    Among rows of one item and day, the greatest (load_ts, price_net,
    price_gross) applies. NULL prices without a match.
    """
    right = prices.select(F.col("item_code").alias(item), F.col("ddate").alias(day),
                          "load_ts", "price_net", "price_gross")
    return joins.asof_join(df, right, by=[item], on=day,
                           values=["load_ts", "price_net", "price_gross"],
                           tiebreak=["load_ts", "price_net", "price_gross"],
                           right_on_alias=price_date)


def window_prices(prices: DataFrame, start: dt.date, end: dt.date, items: DataFrame | None = None) -> DataFrame:
    """Each item's prices in force within ``[start, end)``, with the days ``[from, until)`` on which each applies.

    Earlier loads are reduced to the last one before any sort, so an item has at most one row for
    each day of the window, however long its history. With ``items`` (distinct item codes) the result covers
    every day of these items and no others; days before an item's first load have null prices.
    """
    best = F.max(F.struct("ddate", "load_ts", "price_net", "price_gross")).alias("_best")
    loads = price_history(prices, end).where(F.col("item_code").isNotNull() & F.col("ddate").isNotNull())
    if items is not None:  # a row without a price opens each item's window; any real price outranks it
        loads = loads.withColumn("_wanted", F.lit(False)).unionByName(
            items.select("item_code", F.lit(True).alias("_wanted")), allowMissingColumns=True)
    else:
        loads = loads.withColumn("_wanted", F.lit(True))
    loads = (loads.groupBy("item_code", F.greatest("ddate", C.date_lit(start)).alias("from"))
             .agg(best, F.max("_wanted").alias("_wanted")))
    in_order = Window.partitionBy("item_code").orderBy("from")
    until = F.coalesce(F.lead("from", 1).over(in_order), C.date_lit(end))
    return (loads.select("item_code", "from", until.alias("until"), F.col("_best.ddate").alias("price_date"), "_best.load_ts",
                         "_best.price_net", "_best.price_gross", F.max("_wanted").over(in_order).alias("_wanted"))
            .where("_wanted").drop("_wanted"))


def assemble_mart(svb: DataFrame, dim: DataFrame, prices: DataFrame, entries: DataFrame, start: dt.date,
                  end: dt.date, columns: Sequence[str] = MART_COLUMNS) -> DataFrame:
    """Manufacturer, price in force and list flag for each stock-vs-buffer row of ``[start, end)``.

    ``columns`` limits the result to some columns. Prices are looked up only for
    price columns; the other joins always run, since they decide how often a row occurs,
    but read nothing besides their keys.
    """
    if {"price_net", "price_gross"} & set(columns):
        spans = window_prices(prices, start, end).drop("price_date", "load_ts").withColumnRenamed("item_code", "priced_item")
        on = ((F.col("item_code") == F.col("priced_item")) & (F.col("ddate") >= F.col("from"))
              & (F.col("ddate") < F.col("until")))
        priced = svb.join(spans, on, "left").drop("priced_item", "from", "until")
    else:
        priced = svb.withColumns({"price_net": F.lit(None), "price_gross": F.lit(None)})
    with_dim = joins.attach_product(
        priced.withColumnRenamed("item_code", "stock_item"),
        dim.select("group_code", "item_code", "concern_id", "concern_name", "main_concern_name"))
    listed = joins.attach_list_flag(with_dim, entries)
    zero = F.lit(0).cast(QTY)
    return listed.select(
        "ddate", "management", "group_code", "concern_id", "concern_name", "main_concern_name",
        "item_code", "replenishment", "is_shortage", "db_label",
        F.coalesce(F.col("listed_shortage"), F.lit(0)).cast("int").alias("listed_shortage"),
        F.col("amount").cast(QTY).alias("amount"), F.col("buffer").cast(QTY).alias("buffer"),
        F.coalesce(F.col("price_net"), zero).cast(QTY).alias("price_net"),
        F.coalesce(F.col("price_gross"), zero).cast(QTY).alias("price_gross"),
    ).select(*columns)


def shortage_mart(tables: SourceTables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG,
                  location: DataFrame | None = None, columns: Sequence[str] = MART_COLUMNS) -> DataFrame:
    """The 15-column shortage mart for the days ``[start, end)``.

    A day's rows depend only on that day's inputs and on earlier prices, so
    a span computed at once equals the days computed one window at a time.
    ``location`` may supply the window's ``location_stock`` rows (as a
    stream keeps them) instead of reading the snapshots. ``columns`` names the
    columns wanted; rows and their number are the same whichever these are.
    """
    products = own_brand_products(tables.product_dictionary, cfg)
    targets = buffer_targets(tables.buffers, products, start, end, cfg)
    regional = regional_group_stock(tables.stock_snapshots, products, start, end, cfg, location)
    svb = stock_vs_buffer(targets, regional, cfg)
    entries = purchase_list_entries(tables.purchase_lists, start, end)
    return assemble_mart(svb, tables.product_dim, tables.purchase_prices, entries, start, end, columns)


def shortage_mart_for_run(tables: SourceTables, run_date: dt.date,
                          cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The mart rows a refresh for ``run_date`` writes."""
    start, end = refresh_window(run_date, cfg)
    return shortage_mart(tables, start, end, cfg)
