"""Projections, filters and reshaping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defecta.functions.columns import date_lit, day_start


def trailing_window(df: DataFrame, col: str, end: dt.date, days: int) -> DataFrame:
    """Keep rows with ``end - days <= date(col) < end``."""
    return date_range(df, col, end - dt.timedelta(days=days), end)


def date_range(df: DataFrame, col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Keep rows with ``start <= date(col) < end``.

    A timestamp column is bounded by the two midnights, so the range reaches
    the Parquet scan as pushed filters.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        lo, hi = day_start(start), day_start(end)
        if isinstance(dtype, T.TimestampType):
            lo, hi = lo.cast("timestamp"), hi.cast("timestamp")
    else:
        lo, hi = date_lit(start), date_lit(end)
    return df.where((F.col(col) >= lo) & (F.col(col) < hi))


def own_brand_filter(df: DataFrame, classes: Sequence[str], placeholder: str,
                     class_col: str = "brand_class", item_col: str = "item_code") -> DataFrame:
    """Own-brand rows with a real item code; NULL codes drop out too."""
    return df.where(F.col(class_col).isin(*classes) & F.col(item_col).isNotNull()
                    & (F.col(item_col) != F.lit(placeholder)))


def stock_scope_filter(df: DataFrame, storages: Sequence[int], groups: Sequence[int]) -> DataFrame:
    """Keep the listed storages and goods groups."""
    return df.where(F.col("storage_id").isin(*storages) & F.col("goods_group").isin(*groups))


def cutoff_split(df: DataFrame, ts: str, hour: int, name: str = "is_evening") -> DataFrame:
    """Tag each row as evening (hour >= cutoff) or morning."""
    return df.withColumn(name, F.hour(F.col(ts)) >= F.lit(hour))


def positive_buffer_filter(df: DataFrame, col: str = "buffer") -> DataFrame:
    """Drop zero, negative and NULL buffers."""
    return df.where(F.col(col) > F.lit(0))


class EmptySheetError(ValueError):
    """A price sheet holds a header but no data row."""


def require_rows(df: DataFrame, label: str) -> DataFrame:
    """Fail when ``df`` has no rows; run before any cleaning."""
    if df.isEmpty():
        raise EmptySheetError(f"no data rows in {label}")
    return df


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    return df.dropna(subset=list(required))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by their defaults, keeping each column's type."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()
    })


def stamp_load(df: DataFrame, run_ts: str) -> DataFrame:
    """Add the logical load time of column ``run_ts``, truncated to whole seconds, and its date."""
    return df.withColumns({"load_ts": F.date_trunc("second", run_ts).cast("timestamp_ntz"), "ddate": F.to_date(run_ts)})


def conform_columns(df: DataFrame, schema: T.StructType,
                    mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename, order and type columns for a target schema (bound by name)."""
    mapping = mapping or {}
    return df.select(*[
        F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def unpivot_regions(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]],
                    label_col: str = "region", value_col: str = "buffer") -> DataFrame:
    """One row per (input row, region): turn one value column per region into rows.

    NULL values are kept; filter them afterwards when needed.
    """
    pairs = F.array(*[
        F.struct(F.lit(label).alias(label_col), F.col(c).alias(value_col)) for c, label in columns
    ])
    return df.select(*ids, F.inline(pairs))
