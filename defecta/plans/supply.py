"""What to do about shortages: their causes, what they cost, and what to move, order and expect.

Quantities here are once per product group: a group's several items, dimension rows or
repeated buffer rows multiply nothing, unlike in the mart. A group is short in a region on a
day when its stock is below a third of its buffer.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions import columns as C
from defecta.operators import filters, joins
from defecta.plans import mart, prices
from defecta.sources.tables import SourceTables

KEY = ["ddate", "region", "group_code"]
HISTORY_DAYS = 28


def _region(cfg: MartConfig) -> Column:
    return C.stock_region(F.col("dept_id"), F.col("storage_id"), cfg).alias("region")


def _zero(value: Column, dtype: str = mart.QTY) -> Column:
    return F.coalesce(value, F.lit(0)).cast(dtype)


def _is_short(cfg: MartConfig) -> Column:
    return F.col("stock") * cfg.shortage_divisor < F.col("buffer")


def regional_buffers(tables: SourceTables, products: DataFrame, start: dt.date, end: dt.date,
                     cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The greatest positive buffer of each own-brand group, region and day."""
    window = joins.only_groups(filters.date_range(tables.buffers, "ddate", start, end), products)
    regional = filters.positive_buffer_filter(filters.unpivot_regions(window, ["ddate", "group_code"], cfg.region_columns))
    return (regional.groupBy(*KEY).agg(F.max("buffer").cast(mart.QTY).alias("buffer"))
            .join(products.select("group_code").distinct(), "group_code", "left_semi"))


def group_stock(tables: SourceTables, products: DataFrame, start: dt.date, end: dt.date,
                cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stock per day, region and group: each location's evening snapshots if it has any, else its morning ones."""
    used = F.when(F.col("evening_rows") > 0, F.col("evening_available")).otherwise(F.col("morning_available"))
    return (mart.location_stock(tables.stock_snapshots, start, end, cfg, products=products)
            .groupBy("ddate", _region(cfg), "group_code").agg(_zero(F.sum(used)).alias("stock")))


def buffered_days(tables: SourceTables, products: DataFrame, start: dt.date, end: dt.date,
                  cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each buffer with its group's stock, 0 without any."""
    stock = group_stock(tables, products, start, end, cfg)
    return joins.fill_unmatched(joins.attach_stock(regional_buffers(tables, products, start, end, cfg), stock, KEY), ["stock"])


def group_prices(tables: SourceTables, products: DataFrame, start: dt.date, end: dt.date,
                 cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cheapest item of each group on each day, by net price in force: item_code and price_net.

    Prices of 0 don't count; equal prices go to the smaller item code.
    """
    in_force = prices.price_in_force(tables.product_dictionary, tables.purchase_prices, start, end, cfg)
    best = F.min(F.struct("price_net", "item_code")).alias("best")
    return (products.join(in_force.filter("price_net > 0"), "item_code").groupBy("ddate", "group_code").agg(best)
            .select("ddate", "group_code", "best.item_code", "best.price_net"))


def group_concerns(dim: DataFrame) -> DataFrame:
    """One manufacturer per group, the least id if it has several."""
    return dim.groupBy("group_code").agg(F.min("concern_id").alias("concern_id"))


def replenishment_plan(tables: SourceTables, day: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """How to bring every group back to its buffer: move the other region's surplus, order the rest.

    One row per group and region with less stock than buffer on ``day``. A region gives away
    only what it has above its own buffer. Orders take the group's cheapest item.
    """
    products, end = mart.own_brand_products(tables.product_dictionary, cfg), day + dt.timedelta(days=1)
    both = joins.fill_unmatched(regional_buffers(tables, products, day, end, cfg).join(
        group_stock(tables, products, day, end, cfg), KEY, "full"), ["buffer", "stock"])
    labels = (cfg.central, cfg.regional)
    of = lambda name, label: _zero(F.sum(F.when(F.col("region") == label, F.col(name))))
    groups = both.groupBy("group_code").agg(*[of(n, r).alias(f"{n}_{i}") for i, r in enumerate(labels) for n in ("buffer", "stock")])
    sides = F.inline(F.array(*[F.struct(
        F.lit(r).alias("region"), F.col(f"buffer_{i}").alias("buffer"), F.col(f"stock_{i}").alias("stock"),
        F.greatest(F.col(f"stock_{1 - i}") - F.col(f"buffer_{1 - i}"), F.lit(0)).cast(mart.QTY).alias("surplus"))
        for i, r in enumerate(labels)]))
    need = (F.col("buffer") - F.col("stock")).cast(mart.QTY)
    needs = (groups.select("group_code", sides).filter("buffer > 0 and stock < buffer").withColumn("need", need)
             .withColumn("transfer", F.least("need", "surplus")).withColumn("to_order", (F.col("need") - F.col("transfer")).cast(mart.QTY)))
    return (needs.join(group_concerns(tables.product_dim), "group_code", "left")
            .join(group_prices(tables, products, day, end, cfg).drop("ddate"), "group_code", "left")
            .select("group_code", "region", "concern_id", "item_code", "buffer", "stock", "need", "transfer", "to_order",
                    "price_net", (F.col("to_order") * F.col("price_net")).cast("decimal(38,8)").alias("order_value")))


def stock_by_place(snapshots: DataFrame, products: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per day, region and group, in one pass over the snapshots: where stock is that the mart doesn't count.

    ``stock`` and ``reserved`` cover the storages and goods groups that count, ``outside`` the
    region's others and ``elsewhere`` the other region's stock. ``counted`` is the number of
    locations that count. Snapshots with a null amount or reserve add nothing.
    """
    evening, whole = F.col("is_evening"), F.col("amount").isNotNull() & F.col("reserve").isNotNull()
    sums = lambda half, name: [F.sum(F.when(half, F.col("amount") - F.col("reserve"))).alias(f"{name}_free"),
                               F.sum(F.when(half & whole, F.col("reserve"))).alias(f"{name}_reserved")]
    split = filters.cutoff_split(joins.only_groups(snapshots, products), "snapshot_ts", cfg.evening_hour)
    places = (split.withColumn("ddate", F.to_date("snapshot_ts")).groupBy(*mart.LOCATION)
              .agg(F.count(F.when(evening, 1)).alias("evenings"), *sums(evening, "evening"), *sums(~evening, "morning")))
    used = lambda name: F.when(F.col("evenings") > 0, F.col(f"evening_{name}")).otherwise(F.col(f"morning_{name}"))
    counts = F.col("storage_id").isin(*cfg.storages) & F.col("goods_group").isin(*cfg.goods_groups)
    labels, aggs = (cfg.central, cfg.regional), []
    for i, label in enumerate(labels):
        here = F.col("region") == label
        aggs += [_zero(F.sum(F.when(here & counts, used("free")))).alias(f"stock_{i}"),
                 _zero(F.sum(F.when(here & counts, used("reserved")))).alias(f"reserved_{i}"),
                 _zero(F.sum(F.when(here & ~counts, used("free")))).alias(f"outside_{i}"),
                 F.count(F.when(here & counts, 1)).alias(f"counted_{i}")]
    sides = F.inline(F.array(*[F.struct(
        F.lit(label).alias("region"), *[F.col(f"{n}_{i}").alias(n) for n in ("stock", "reserved", "outside", "counted")],
        F.col(f"stock_{1 - i}").alias("elsewhere")) for i, label in enumerate(labels)]))
    return places.withColumn("region", _region(cfg)).groupBy("ddate", "group_code").agg(*aggs).select("ddate", "group_code", sides)


def shortage_causes(tables: SourceTables, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Why each group was short: the first assumption under which it would not have been.

    In order: its snapshots are missing that day though other days have some
    (``missing_snapshot``); stock is there but ``reserved``; it lies ``outside`` the storages and goods
    groups that count; it lies in the ``other_region``; else there is ``no_stock``.
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    places = stock_by_place(tables.stock_snapshots, products, cfg)
    seen = places.filter("counted > 0").select("region", "group_code").distinct().withColumn("seen", F.lit(True))
    amounts = ["stock", "reserved", "outside", "elsewhere"]
    known = joins.fill_unmatched(regional_buffers(tables, products, start, end, cfg).join(places, KEY, "left"), [*amounts, "counted"])
    short = known.filter(_is_short(cfg)).join(seen, ["region", "group_code"], "left")
    enough = lambda more: (F.col("stock") + F.col(more)) * cfg.shortage_divisor >= F.col("buffer")
    cause = (F.when((F.col("counted") == 0) & F.col("seen").isNotNull(), "missing_snapshot")
             .when(enough("reserved"), "reserved").when(enough("outside"), "outside")
             .when(enough("elsewhere"), "other_region").otherwise("no_stock"))
    return short.select(*KEY, "buffer", *amounts, cause.alias("cause"))


def daily_outflow(movements: DataFrame, products: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quantity shipped per day, region and own-brand group, less returns."""
    return (joins.only_groups(movements, products).groupBy("ddate", _region(cfg), "group_code")
            .agg(_zero(F.sum("shipped"), "decimal(38,4)").alias("outflow"))
            .join(products.select("group_code").distinct(), "group_code", "left_semi"))


def lost_outflow(tables: SourceTables, movements: DataFrame, start: dt.date, end: dt.date,
                 cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """What shortages kept from being shipped: the outflow of covered days, carried over to the short ones.

    One row per group and region with a short day. ``lost_quantity`` is null without a covered
    day, never negative, and exact until it is rounded half up to cents.
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    outflow = daily_outflow(filters.date_range(movements, "ddate", start, end), products, cfg)
    days = joins.fill_unmatched(buffered_days(tables, products, start, end, cfg).join(outflow, KEY, "left"), ["outflow"])
    short = _is_short(cfg)
    total = lambda which: _zero(F.sum(F.when(which, F.col("outflow"))), "decimal(38,4)")
    pairs = (days.groupBy("group_code", "region")
             .agg(F.count(F.when(short, 1)).alias("short_days"), F.count(F.when(~short, 1)).alias("covered_days"),
                  total(short).alias("short_outflow"), total(~short).alias("covered_outflow"))
             .filter("short_days > 0"))
    # In ten-thousandths and times covered_days all terms are whole, so halves are seen exactly.
    cents = F.expr("""(cast(2 * 10000 * (covered_outflow * short_days - short_outflow * covered_days) as decimal(38,0))
                       + 100 * covered_days) div (200 * greatest(covered_days, 1))""")
    lost = F.when(F.col("covered_days") > 0, F.greatest(cents, F.lit(0)).cast("decimal(36,0)") / F.lit(100))
    return pairs.withColumn("lost_quantity", lost.cast("decimal(38,2)"))


def buffer_proposal(tables: SourceTables, movements: DataFrame, start: dt.date, end: dt.date, cfg: MartConfig = DEFAULT_CONFIG,
                    run_days: int = 3, short_percent: int = 5) -> DataFrame:
    """The buffer that would have carried each group and region through almost every run without delivery.

    A run is ``run_days`` consecutive days of ``[start, end)``. It ends short from a buffer if what is left is
    below a third of it. ``short_runs`` counts such runs for the buffer of the last day (0 without
    one); ``proposed_buffer`` is the smallest whole one from which at most ``short_percent`` of them end
    short. Short days count at least as the mean covered day, so that shortages don't lower the buffer.
    One row per own-brand group and region with a movement or a buffer on the last day.
    """
    products, last = mart.own_brand_products(tables.product_dictionary, cfg), end - dt.timedelta(days=1)
    pair, exact = ["group_code", "region"], "decimal(38,4)"
    outflow = daily_outflow(filters.date_range(movements, "ddate", start, end), products, cfg)
    state = buffered_days(tables, products, start, end, cfg).withColumn("short", _is_short(cfg))
    pairs = outflow.select(*pair).unionByName(state.filter(F.col("ddate") == C.date_lit(last)).select(*pair)).distinct()
    days = (pairs.select("*", F.explode(F.sequence(C.date_lit(start), C.date_lit(last))).alias("ddate"))
            .join(outflow, KEY, "left").join(state.select(*KEY, "buffer", "short"), KEY, "left"))
    days = days.withColumn("outflow", _zero(F.col("outflow"), exact))
    # The mean of the covered days in ten-thousandths, halves away from zero; all terms are whole.
    over_pair, covered = Window.partitionBy(*pair), ~F.col("short")
    sums = days.withColumns({"total": _zero(F.sum(F.when(covered, F.col("outflow"))).over(over_pair), exact),
                             "n": F.count(F.when(covered, 1)).over(over_pair)})
    mean = F.expr("sign(total) * ((cast(20000 * abs(total) as decimal(38,0)) + n) div (2 * greatest(n, 1)))").cast("decimal(34,0)") / F.lit(10000)
    wanted = F.when(F.col("short") & (F.col("n") > 0), F.greatest("outflow", mean.cast(exact))).otherwise(F.col("outflow"))
    in_run = over_pair.orderBy("ddate").rowsBetween(0, run_days - 1)
    needs = sums.withColumn("outflow", wanted).withColumn("need", F.when(
        F.col("ddate") <= C.date_lit(end - dt.timedelta(days=run_days)), F.sum("outflow").over(in_run).cast(exact)))
    found = needs.groupBy(*pair).agg(
        _zero(F.max(F.when(F.col("ddate") == C.date_lit(last), F.col("buffer")))).alias("current_buffer"),
        F.sort_array(F.collect_list("need"), asc=False).alias("needs"))
    divisor, runs = cfg.shortage_divisor, (end - start).days - run_days + 1
    short_runs = F.size(F.filter("needs", lambda need: (F.col("current_buffer") - need) * divisor < F.col("current_buffer")))
    # From buffer B a run ends short if B * (divisor - 1) < need * divisor. The first need that may not is the one after those allowed.
    decisive = F.greatest(F.coalesce(F.get("needs", F.lit(runs * short_percent // 100)), F.lit(0)), F.lit(0)).cast("decimal(30,4)")
    return found.select(*pair, "current_buffer", short_runs.cast("bigint").alias("short_runs"),
                        F.ceil(decisive * divisor / (divisor - 1)).cast("bigint").alias("proposed_buffer"))


def demand_forecast(tables: SourceTables, movements: DataFrame, weeks: list[dt.date], known_before: dt.date,
                    cfg: MartConfig = DEFAULT_CONFIG, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Expected outflow per own-brand group, region and day of the weeks that begin on ``weeks``.

    A pair's mean over the last ``history_days`` (whole weeks) before its week, times the weekday's
    share of all outflow. Few products ship enough for a weekday pattern of their own, while all
    follow the same week. Only movements before a week enter its forecasts. Pairs are those with a
    movement before ``known_before``.
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    own = joins.only_groups(movements, products).join(products.select("group_code").distinct(), "group_code", "left_semi")
    own = own.select("ddate", _region(cfg), "group_code", "shipped")
    pairs = own.filter(F.col("ddate") < C.date_lit(known_before)).select("group_code", "region").distinct()
    history = [filters.trailing_window(own, "ddate", week, history_days).withColumn("week", C.date_lit(week)) for week in weeks]
    weekday = F.dayofweek("ddate").alias("weekday")
    sums = functools.reduce(DataFrame.unionByName, history).groupBy("week", "group_code", "region", weekday).agg(F.sum("shipped").cast("double").alias("shipped"))
    means = sums.groupBy("week", "group_code", "region").agg((F.sum("shipped") / history_days).alias("mean"))
    shares = sums.groupBy("week", "weekday").agg(F.sum("shipped").alias("of_day"))
    whole = shares.groupBy("week").agg((F.sum("of_day") / 7).alias("of_mean_day"))
    factors = shares.join(whole, "week").select("week", "weekday", F.try_divide("of_day", "of_mean_day").alias("factor"))
    days = pairs.select("*", F.explode(F.array(*map(C.date_lit, weeks))).alias("week")).select(
        "*", F.explode(F.sequence(F.col("week"), F.date_add("week", 6))).alias("ddate"), F.dayofweek("ddate").alias("weekday"))
    expected = F.greatest(F.coalesce(F.col("mean") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
    return (days.join(means, ["week", "group_code", "region"], "left").join(F.broadcast(factors), ["week", "weekday"], "left")
            .select("group_code", "region", "ddate", expected.alias("forecast")))


def price_change_cost(tables: SourceTables, movements: DataFrame, start: dt.date, end: dt.date,
                      cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly purchase cost of the goods shipped, at the prices in force and at the period's first ones.

    One row per Monday and manufacturer. Each group is valued at its cheapest item. What was shipped
    on days without a price stands apart. Prices join with the days on which they apply.
    """
    products = mart.own_brand_products(tables.product_dictionary, cfg)
    shipped = (joins.only_groups(filters.date_range(movements, "ddate", start, end), products)
               .groupBy("ddate", "group_code").agg(_zero(F.sum("shipped"), "decimal(38,4)").alias("shipped"))
               .join(products.select("group_code").distinct(), "group_code", "left_semi"))
    # The cheapest of the prices that apply first in a group is its base.
    first = F.min(F.struct("from", "price_net")).over(Window.partitionBy("group_code"))
    spans = (products.join(mart.window_prices(tables.purchase_prices, start, end).filter("price_net > 0"), "item_code")
             .select(F.col("group_code").alias("priced_group"), "from", "until", "price_net", first["price_net"].alias("base")))
    applies = ((F.col("group_code") == F.col("priced_group")) & (F.col("ddate") >= F.col("from")) & (F.col("ddate") < F.col("until")))
    valued = (shipped.join(spans, applies, "left").groupBy("ddate", "group_code", "shipped")
              .agg(F.min("price_net").alias("unit"), F.min("base").alias("base"))
              .join(group_concerns(tables.product_dim), "group_code", "left"))
    priced, quantity = F.col("unit").isNotNull(), F.col("shipped").cast("decimal(20,4)")
    total = lambda value, which, dtype: _zero(F.sum(F.when(which, value)), dtype)
    return (valued.groupBy(F.date_trunc("week", "ddate").cast("date").alias("week_start"), "concern_id")
            .agg(total(F.col("shipped"), priced, "decimal(38,4)").alias("quantity"),
                 total(quantity * F.col("unit"), priced, "decimal(38,8)").alias("cost"),
                 total(quantity * F.col("base"), priced, "decimal(38,8)").alias("base_cost"),
                 total(F.col("shipped"), ~priced, "decimal(38,4)").alias("unpriced_quantity"))
            .select("week_start", "concern_id", "quantity", "cost", "base_cost",
                    (F.col("cost") - F.col("base_cost")).cast("decimal(38,8)").alias("price_effect"), "unpriced_quantity"))
