"""Column expressions of the mart's business rules.

Every function returns a ``Column`` built from Spark's own functions, so
the rules stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from defecta.config import DEFAULT_CONFIG, MartConfig


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def ntz_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def day_start(value: dt.date) -> Column:
    return ntz_lit(dt.datetime.combine(value, dt.time()))


def management(region: Column, kind: Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """Management class of a buffer from its region and replenishment kind.

    A central buffer of unknown or missing kind is labelled regional, while
    it is still compared with central stock.
    """
    central = region == F.lit(cfg.central)
    south = region == F.lit(cfg.regional)
    return (F.when(central & (kind == F.lit(cfg.kind_apt)), F.lit(cfg.central_ab))
            .when(central & kind.isin(cfg.kind_db, cfg.kind_symphony), F.lit(cfg.central))
            .when(south & (kind == F.lit(cfg.kind_apt)), F.lit(cfg.regional_ab))
            .otherwise(F.lit(cfg.regional)))


def db_label(kind: Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """'ДБ' for the DB kind exactly, otherwise (a NULL kind too) 'Не ДБ'."""
    return F.when(kind == F.lit(cfg.kind_db), F.lit(cfg.db_label_db)).otherwise(F.lit(cfg.db_label_other))


def stock_region(dept: Column, storage: Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """Region a stock location counts toward."""
    regional = dept.isin(*cfg.regional_depts) | ((dept == F.lit(cfg.split_dept)) & storage.isin(*cfg.split_storages))
    return F.when(regional, F.lit(cfg.regional)).otherwise(F.lit(cfg.central))


def available_quantity(amount: Column, reserve: Column) -> Column:
    """Stock free for sale; negative when the reserve exceeds the amount, NULL when either is."""
    return amount - reserve


def is_evening(ts: Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """True for a snapshot at or after the evening cutoff (wall-clock hour)."""
    return F.hour(ts) >= F.lit(cfg.evening_hour)


def half_label(ts: Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    return F.when(is_evening(ts, cfg), F.lit("evening")).otherwise(F.lit("morning"))


def shortage_flag(amount: Column, buffer: Column, divisor: int = 3) -> Column:
    """1 when stock is strictly below buffer / divisor, compared exactly in decimals."""
    return F.when(amount * F.lit(divisor) < buffer, F.lit(1)).otherwise(F.lit(0)).cast("int")


def selected_stock(db_label_col: Column, management_col: Column, stock_apt: Column,
                   stock_opt: Column, stock_total: Column,
                   cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """The stock measure a buffer is compared with; a missing measure reads as 0."""
    zero = F.lit(0).cast("decimal(18,4)")
    if cfg.stock_rule == "intended":
        chosen = (F.when(db_label_col == F.lit(cfg.db_label_other), stock_total)
                  .when(db_label_col == F.lit(cfg.db_label_db), stock_opt))
    else:
        chosen = F.when(management_col.isin(cfg.central_ab, cfg.regional_ab), stock_apt)
    return F.coalesce(chosen, zero).cast("decimal(18,4)")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def archive_name(path: Column, run_ts: dt.datetime | Column, cfg: MartConfig = DEFAULT_CONFIG) -> Column:
    """File stem, '_', the run time as yyyy-MM-dd_HH-mm-ss, then the extension.

    The extension starts at the last dot of the name; a name without a dot,
    or whose only dot leads it, has none.
    """
    name = file_name(path)
    pattern = r"^(\.*[^.].*?)(\.[^.]*)?$"
    stem = F.regexp_extract(name, pattern, 1)
    ext = F.regexp_extract(name, pattern, 2)
    stamp = F.date_format(run_ts if isinstance(run_ts, Column) else ntz_lit(run_ts), cfg.archive_time_format)
    return F.concat(stem, F.lit("_"), stamp, ext)
