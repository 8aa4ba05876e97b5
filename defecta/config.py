"""Business settings of the shortage mart and the price load.

All labels, codes and thresholds live in one frozen dataclass so that a
caller can run the same jobs with other labels (for example Latin ones)
without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

STOCK_RULES = ("intended", "as_written")


@dataclass(frozen=True)
class MartConfig:
    # Product scope: brand classes counted as own brand, and the placeholder item code.
    own_brand_classes: tuple[str, ...] = ("СТМ",)
    placeholder_item: str = "-"

    # Buffer column of each federal district and the stock region it is compared with.
    region_columns: tuple[tuple[str, str], ...] = (
        ("buffer_central", "ЦС"),
        ("buffer_south", "РС"),
    )
    central: str = "ЦС"
    regional: str = "РС"
    central_ab: str = "ЦС_АБ"
    regional_ab: str = "РС_АБ"

    # Replenishment kinds as the buffer feed writes them.
    kind_db: str = "DB"
    kind_apt: str = "DB APT"
    kind_symphony: str = "Symphony"

    # db_label values: the kind is DB, or it is not.
    db_label_db: str = "ДБ"
    db_label_other: str = "Не ДБ"

    # Stock scope and the evening cutoff (hour 16 and later is evening).
    evening_hour: int = 16
    storages: tuple[int, ...] = (31, 34, 36, 39)
    goods_groups: tuple[int, ...] = (7, 31, 26, 25)
    # Goods groups summed by each of the three stock measures.
    measure_groups: tuple[int, ...] = (7, 31, 26, 25, 44)

    # Locations counted toward the regional stock: these depts, or the split
    # dept together with one of the split storages.
    regional_depts: tuple[int, ...] = (26, 126)
    split_dept: int = 15
    split_storages: tuple[int, ...] = (36, 39)

    # A buffer is short when stock * divisor < buffer.
    shortage_divisor: int = 3
    # Days recomputed by a refresh, ending the day before the run date.
    window_days: int = 3

    # "intended": DB buffers compare with stock_opt, others with stock_total.
    # "as_written": only the _AB classes get stock_apt, every other row 0.
    stock_rule: str = "intended"
    # Use the morning sum when a location has no evening snapshot.
    morning_fallback: bool = True

    # Price workbooks.
    landing_folder: str = "/landing/prices/"
    workbook_suffix: str = ".xlsx"
    lock_prefix: str = "~$"
    sheet_name: str = "products_stm_only"
    header_item: str = "Код товара И"
    header_gross: str = "Закупочная цена с НДС"
    header_net: str = "Закупочная цена без НДС"
    # Cell texts read as a missing price.
    null_texts: tuple[str, ...] = ("N/A", "NA", "#N/A", "NULL", "null", "nan", "None")
    # Timestamp pattern added to an archived file name.
    archive_time_format: str = "yyyy-MM-dd_HH-mm-ss"

    def __post_init__(self):
        if self.stock_rule not in STOCK_RULES:
            raise ValueError(f"stock_rule must be one of {STOCK_RULES}, got {self.stock_rule!r}")
        if self.shortage_divisor <= 0:
            raise ValueError("shortage_divisor must be positive")
        if self.window_days <= 0:
            raise ValueError("window_days must be positive")

    @property
    def management_labels(self) -> tuple[str, ...]:
        return (self.central, self.central_ab, self.regional, self.regional_ab)

    def with_(self, **changes) -> "MartConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = MartConfig()
# The source's literal stock rules, for reconciling with marts it produced.
AS_WRITTEN_CONFIG = MartConfig(stock_rule="as_written", morning_fallback=False)
