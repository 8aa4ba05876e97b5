"""Input checks: source defects that change mart results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.operators import aggregates


def _checks_of(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """One pass over ``df``: rows are grouped by all columns (NULLs equal), then each
    check counts the rows of the groups it fails, and repeated_row the copies beyond the first.
    """
    grouped = aggregates.count_copies(df, "_n")
    aggs = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).alias(name) for name, cond in checks.items()]
    aggs.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    names = [*checks, "repeated_row"]
    stack = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failing"))
                      for n in names])
    return grouped.agg(*aggs).select(F.lit(table).alias("table_name"), F.inline(stack))


def input_quality_report(tables, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of source defects, one row per (table, check), zeros included."""
    own = cfg.own_brand_classes[0]
    d, dim, b, s, p, pl = (tables.product_dictionary, tables.product_dim, tables.buffers,
                           tables.stock_snapshots, tables.purchase_prices, tables.purchase_lists)
    variant = (F.col("brand_class") != F.lit(own)) & \
        (F.lower(F.trim(F.col("brand_class"))) == F.lower(F.trim(F.lit(own))))
    known_kinds = [cfg.kind_db, cfg.kind_apt, cfg.kind_symphony]
    dim_groups = dim.groupBy("group_code").agg(F.count("*").alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("failing"))
    parts = [
        _checks_of(d, "product_dictionary", {
            "null_item": F.col("item_code").isNull(),
            "placeholder_item": F.col("item_code") == F.lit(cfg.placeholder_item),
            "own_brand_variant": variant,
        }),
        _named(dim_groups, "product_dim", "repeated_group"),
        _checks_of(b, "buffers", {
            "null_buffer": F.col("buffer_central").isNull() | F.col("buffer_south").isNull(),
            "negative_buffer": (F.col("buffer_central") < 0) | (F.col("buffer_south") < 0),
            "unknown_kind": F.col("buffer_kind").isNull() | ~F.col("buffer_kind").isin(*known_kinds),
        }),
        _checks_of(s, "stock_snapshots", {
            "null_quantity": F.col("amount").isNull() | F.col("reserve").isNull(),
            "reserve_above_amount": F.col("reserve") > F.col("amount"),
        }),
        _price_checks(p),
        _checks_of(pl, "purchase_lists", {"null_flag": F.col("listed_shortage").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)


def _varies(c: str) -> Column:
    """True when a group holds two values of ``c`` that differ, NULL counting as a value."""
    some_null = (F.count(c) > 0) & (F.count(c) < F.count("*"))
    return (F.min(c) != F.max(c)) | some_null


def _price_checks(p: DataFrame) -> DataFrame:
    """repeated_row and conflicting_price of the price table in one scan.

    Rows are grouped by all columns first; each (item, day) then fails
    when some price field varies across its rows, since two (net, gross)
    pairs differ exactly when one of their fields does. Only plain
    aggregates, so every step combines map-side.
    """
    grouped = p.groupBy(*p.columns).agg(F.count("*").alias("_n"))
    days = grouped.groupBy("item_code", "ddate").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeated"),
        (_varies("price_net") | _varies("price_gross")).alias("_conflict"))
    totals = days.agg(
        F.coalesce(F.sum("_repeated"), F.lit(0)).cast("bigint").alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("_conflict"), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("conflicting_price"))
    stack = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failing"))
                      for n in ("repeated_row", "conflicting_price")])
    return totals.select(F.lit("purchase_prices").alias("table_name"), F.inline(stack))


def _named(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failing")


def purchase_list_conflicts(lists: DataFrame) -> DataFrame:
    """Group-days whose list entries include both a 1 and a 0 (unset reads as 0)."""
    flag = F.coalesce(F.col("listed_shortage"), F.lit(0))
    return (lists.groupBy(F.to_date("created_ts").alias("ddate"), "group_code")
            .agg(F.count("*").alias("entries"),
                 F.count(F.when(flag == 1, 1)).alias("flagged_entries"),
                 F.count(F.when(flag == 0, 1)).alias("_unflagged"))
            .where((F.col("flagged_entries") > 0) & (F.col("_unflagged") > 0))
            .drop("_unflagged"))
