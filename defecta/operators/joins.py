"""Joins of the mart, including the as-of join Spark does not offer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scope_join(fact: DataFrame, products: DataFrame, key: str = "group_code") -> DataFrame:
    """Inner equi-join restricting facts to product groups and adding their items.

    Not a semi join: a group with several items gives one row per item.
    """
    return fact.join(products, key, "inner")


def only_groups(fact: DataFrame, groups: DataFrame, key: str = "group_code", max_bytes: int = 32 << 20) -> DataFrame:
    """Drop facts of other groups before they are aggregated, if the groups are few enough to broadcast.

    Spark's estimate of the groups' size decides. Larger sides leave the facts as they are, since
    a shuffle of all facts would cost more than it saves; the later join drops the rest.
    """
    wanted = groups.select(key).distinct()
    size = int(wanted._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return fact.join(F.broadcast(wanted), key, "left_semi") if size <= max_bytes else fact


def attach_stock(buffers: DataFrame, stock: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join keeping buffers that have no stock row."""
    return buffers.join(stock, list(keys), "left")


def attach_product(df: DataFrame, dim: DataFrame, key: str = "group_code") -> DataFrame:
    """Inner equi-join adding dimension columns; unknown groups drop out."""
    return df.join(dim, key, "inner")


def attach_list_flag(df: DataFrame, lists: DataFrame, keys: Sequence[str] = ("ddate", "group_code")) -> DataFrame:
    """Left equi-join to list entries; one output row per matching entry."""
    return df.join(lists, list(keys), "left")


def default_for(dtype: T.DataType) -> Column:
    """The value a non-nullable column of this type takes when a join finds no match."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def fill_unmatched(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give NULLs left by an outer join their type's default: 0, '' or 1970-01-01."""
    return df.withColumns({c: F.coalesce(F.col(c), default_for(df.schema[c].dataType)) for c in columns})


def reconcile_snapshots(earlier: DataFrame, later: DataFrame, keys: Sequence[str],
                        carry: Sequence[str], value: str, fallback: bool = True) -> DataFrame:
    """Full outer join of two snapshot sides, preferring the later one.

    Rows match on ``keys``; the ``carry`` columns (for example the item) are
    not part of the match and are taken from the later side when it exists.
    ``value`` is the later value, or the earlier one when the later is NULL
    or missing; with ``fallback=False`` a row with no later partner gets 0.
    ``from_later`` tells which rows involve a later row.
    """
    e = earlier.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in carry],
                       F.col(value).alias("_e_value"), F.lit(True).alias("_e_hit"))
    lt = later.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in carry],
                      F.col(value).alias("_l_value"), F.lit(True).alias("_l_hit"))
    joined = lt.join(e, list(keys), "full")
    has_later = F.col("_l_hit").isNotNull()
    merged = F.coalesce(F.col("_l_value"), F.col("_e_value"))
    if not fallback:
        merged = F.when(has_later, merged).otherwise(F.lit(0).cast(earlier.schema[value].dataType))
    return joined.select(
        *keys,
        *[F.when(has_later, F.col(f"_l_{c}")).otherwise(F.col(f"_e_{c}")).alias(c) for c in carry],
        merged.cast(earlier.schema[value].dataType).alias(value),
        has_later.alias("from_later"),
    )


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str,
              values: Sequence[str], tiebreak: Sequence[str] = (),
              right_on_alias: str | None = None) -> DataFrame:
    """Backward, inclusive, left as-of join with no age limit.

    For every left row, the right row with the same ``by`` keys and the
    greatest ``on`` not after the left's ``on``; among right rows with equal
    ``on``, the greatest ``tiebreak``. Exactly one output row per left row;
    ``values`` (and the matched ``on`` as ``right_on_alias``) are NULL
    without a match.

    Both sides are reduced before the sort, so neither a hot key's left
    rows nor its repeated right rows reach one window task: the right side
    keeps one row per (``by``, ``on``), its greatest ``tiebreak``, by an
    aggregation that combines map-side; the left side contributes its
    distinct (``by``, ``on``) keys. These are unioned, sorted per ``by`` key
    and the latest right payload is carried forward as one struct (a NULL
    inside a newer payload never lets an older value through). A window
    task thus holds at most two rows per distinct ``on`` of a key. The
    result returns to the left side by an equi-join, which AQE can split
    when a key is skewed.
    """
    by = list(by)
    payload_cols = list(values) + ([on] if right_on_alias else [])
    payload = F.struct(*[F.col(c).alias(c) for c in payload_cols])
    keyed = [F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]
    by_keys = [f"_by{i}" for i in range(len(by))]
    # Struct order is field by field with NULL smallest, so the max is the
    # row the tiebreak prefers.
    best = F.max(F.struct(*[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)],
                          payload.alias("_payload"))).alias("_best")
    r = (right.where(_all_not_null([*by, on]))
         .groupBy(*keyed, F.col(on).alias("_on")).agg(best)
         .select(*by_keys, "_on", F.lit(0).alias("_side"), F.col("_best._payload").alias("_payload")))
    lookups = (left.where(_all_not_null([*by, on]))
               .select(*keyed, F.col(on).alias("_on")).distinct()
               .select("*", F.lit(1).alias("_side"),
                       F.lit(None).cast(r.schema["_payload"].dataType).alias("_payload")))
    w = (Window.partitionBy(*by_keys).orderBy("_on", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (r.unionByName(lookups)
               .withColumn("_match", F.last("_payload", ignorenulls=True).over(w))
               .where(F.col("_side") == 1)
               .select(*by_keys, "_on", "_match"))
    cond = [left[c] == matched[k] for c, k in zip(by, by_keys)] + [left[on] == matched["_on"]]
    joined = left.join(matched, cond, "left")
    out = [left[c] for c in left.columns]
    out += [F.col("_match")[c].alias(c) for c in values]
    if right_on_alias:
        out.append(F.col("_match")[on].alias(right_on_alias))
    return joined.select(*out)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
