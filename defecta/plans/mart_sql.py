"""Reference SQL (DuckDB dialect) for the mart and its stages.

Written the literal way, step by step, over tables registered under their
own names; the Spark plans take a different, shuffle-saving route to the
same rows, and the tests compare the two. ``{start}`` and ``{end}`` are the
window's first day and the day after its last, as ISO dates; ``render``
fills them in.
"""

from __future__ import annotations

import datetime as dt

OWN_BRAND_PRODUCTS_SQL = """
SELECT DISTINCT group_code, item_code
FROM product_dictionary
WHERE brand_class = 'СТМ' AND item_code IS NOT NULL AND item_code <> '-'
"""

BUFFER_TARGETS_SQL = """
SELECT b.ddate, b.region,
       CASE WHEN b.region = 'ЦС' AND b.buffer_kind = 'DB APT' THEN 'ЦС_АБ'
            WHEN b.region = 'ЦС' AND b.buffer_kind IN ('DB', 'Symphony') THEN 'ЦС'
            WHEN b.region = 'РС' AND b.buffer_kind = 'DB APT' THEN 'РС_АБ'
            ELSE 'РС' END AS management,
       b.group_code, p.item_code, CAST(1 AS INTEGER) AS replenishment,
       CAST(b.buffer AS DECIMAL(18,4)) AS buffer,
       CASE WHEN b.buffer_kind = 'DB' THEN 'ДБ' ELSE 'Не ДБ' END AS db_label,
       b.buffer_kind
FROM (
    SELECT ddate, group_code, buffer_kind, 'ЦС' AS region, buffer_central AS buffer
    FROM buffers WHERE ddate >= DATE '{start}' AND ddate < DATE '{end}'
    UNION ALL
    SELECT ddate, group_code, buffer_kind, 'РС' AS region, buffer_south AS buffer
    FROM buffers WHERE ddate >= DATE '{start}' AND ddate < DATE '{end}'
) b
JOIN (""" + OWN_BRAND_PRODUCTS_SQL + """) p ON p.group_code = b.group_code
WHERE b.buffer > 0
"""

HALF_DAY_STOCK_SQL = """
SELECT CAST(s.snapshot_ts AS DATE) AS ddate,
       CASE WHEN hour(s.snapshot_ts) >= 16 THEN 'evening' ELSE 'morning' END AS half,
       s.group_code, p.item_code, s.dept_id, s.storage_id, s.goods_group,
       CAST(SUM(s.amount - s.reserve) AS DECIMAL(18,4)) AS available
FROM stock_snapshots s
JOIN (""" + OWN_BRAND_PRODUCTS_SQL + """) p ON p.group_code = s.group_code
WHERE CAST(s.snapshot_ts AS DATE) >= DATE '{start}' AND CAST(s.snapshot_ts AS DATE) < DATE '{end}'
  AND s.storage_id IN (31, 34, 36, 39) AND s.goods_group IN (7, 31, 26, 25)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

# {fallback} is the amount of a location with a morning row only.
_DAILY_STOCK_TEMPLATE = """
SELECT COALESCE(e.ddate, m.ddate) AS ddate,
       COALESCE(e.group_code, m.group_code) AS group_code,
       CASE WHEN e.ddate IS NOT NULL THEN e.item_code ELSE m.item_code END AS item_code,
       COALESCE(e.dept_id, m.dept_id) AS dept_id,
       COALESCE(e.storage_id, m.storage_id) AS storage_id,
       COALESCE(e.goods_group, m.goods_group) AS goods_group,
       CAST(CASE WHEN e.ddate IS NOT NULL THEN COALESCE(e.available, m.available)
                 ELSE {fallback} END AS DECIMAL(18,4)) AS amount,
       e.ddate IS NOT NULL AS from_evening
FROM (SELECT * FROM (""" + HALF_DAY_STOCK_SQL + """) WHERE half = 'evening') e
FULL JOIN (SELECT * FROM (""" + HALF_DAY_STOCK_SQL + """) WHERE half = 'morning') m
  ON e.ddate = m.ddate AND e.group_code = m.group_code AND e.dept_id = m.dept_id
 AND e.storage_id = m.storage_id AND e.goods_group = m.goods_group
"""

DAILY_STOCK_SQL = _DAILY_STOCK_TEMPLATE.replace("{fallback}", "m.available")
DAILY_STOCK_NO_FALLBACK_SQL = _DAILY_STOCK_TEMPLATE.replace("{fallback}", "0")

_REGIONAL_STOCK_TEMPLATE = """
SELECT ddate,
       CASE WHEN dept_id IN (26, 126) OR (dept_id = 15 AND storage_id IN (36, 39)) THEN 'РС' ELSE 'ЦС' END AS region,
       group_code, item_code,
       CAST(SUM(CASE WHEN goods_group IN (7, 31, 26, 25, 44) THEN amount END) AS DECIMAL(18,4)) AS stock_apt,
       CAST(SUM(CASE WHEN goods_group IN (7, 31, 26, 25, 44) THEN amount END) AS DECIMAL(18,4)) AS stock_opt,
       CAST(SUM(CASE WHEN goods_group IN (7, 31, 26, 25, 44) THEN amount END) AS DECIMAL(18,4)) AS stock_total
FROM ({daily}) d
GROUP BY 1, 2, 3, 4
"""

REGIONAL_STOCK_SQL = _REGIONAL_STOCK_TEMPLATE.replace("{daily}", DAILY_STOCK_SQL)

# {measure} picks the compared stock from regional row r and buffer row t.
_STOCK_VS_BUFFER_TEMPLATE = """
SELECT ddate, region, management, group_code, item_code, replenishment, buffer, db_label, amount,
       CAST(CASE WHEN amount * 3 < buffer THEN 1 ELSE 0 END AS INTEGER) AS is_shortage
FROM (
    SELECT t.ddate, t.region, t.management, t.group_code, t.item_code, t.replenishment,
           t.buffer, t.db_label,
           CAST(COALESCE({measure}, 0) AS DECIMAL(18,4)) AS amount
    FROM (""" + BUFFER_TARGETS_SQL + """) t
    LEFT JOIN ({regional}) r
      ON r.ddate = t.ddate AND r.group_code = t.group_code AND r.region = t.region
)
"""

_INTENDED_MEASURE = ("CASE WHEN t.db_label = 'Не ДБ' THEN r.stock_total "
                     "WHEN t.db_label = 'ДБ' THEN r.stock_opt END")
_AS_WRITTEN_MEASURE = "CASE WHEN t.management IN ('ЦС_АБ', 'РС_АБ') THEN r.stock_apt END"

STOCK_VS_BUFFER_SQL = (_STOCK_VS_BUFFER_TEMPLATE.replace("{measure}", _INTENDED_MEASURE)
                       .replace("{regional}", REGIONAL_STOCK_SQL))
STOCK_VS_BUFFER_AS_WRITTEN_SQL = (
    _STOCK_VS_BUFFER_TEMPLATE.replace("{measure}", _AS_WRITTEN_MEASURE)
    .replace("{regional}", _REGIONAL_STOCK_TEMPLATE.replace("{daily}", DAILY_STOCK_NO_FALLBACK_SQL)))

PURCHASE_LIST_ENTRIES_SQL = """
SELECT CAST(created_ts AS DATE) AS ddate, group_code,
       CAST(COALESCE(listed_shortage, 0) AS INTEGER) AS listed_shortage
FROM purchase_lists
WHERE CAST(created_ts AS DATE) >= DATE '{start}' AND CAST(created_ts AS DATE) < DATE '{end}'
"""

# One price row per item and load day: the greatest (load_ts, price_net, price_gross).
PRICE_PER_DAY_SQL = """
SELECT item_code, ddate, load_ts, price_net, price_gross
FROM purchase_prices
QUALIFY row_number() OVER (PARTITION BY item_code, ddate
                           ORDER BY load_ts DESC, price_net DESC, price_gross DESC) = 1
"""

_MART_TEMPLATE = """
SELECT s.ddate, s.management, s.group_code, d.concern_id, d.concern_name, d.main_concern_name,
       d.item_code, s.replenishment, s.is_shortage, s.db_label,
       CAST(COALESCE(e.listed_shortage, 0) AS INTEGER) AS listed_shortage,
       s.amount, s.buffer,
       CAST(COALESCE(p.price_net, 0) AS DECIMAL(18,4)) AS price_net,
       CAST(COALESCE(p.price_gross, 0) AS DECIMAL(18,4)) AS price_gross
FROM ({svb}) s
JOIN product_dim d ON d.group_code = s.group_code
ASOF LEFT JOIN (""" + PRICE_PER_DAY_SQL + """) p ON p.item_code = s.item_code AND s.ddate >= p.ddate
LEFT JOIN (""" + PURCHASE_LIST_ENTRIES_SQL + """) e ON e.ddate = s.ddate AND e.group_code = s.group_code
"""

SHORTAGE_MART_SQL = _MART_TEMPLATE.replace("{svb}", STOCK_VS_BUFFER_SQL)
SHORTAGE_MART_AS_WRITTEN_SQL = _MART_TEMPLATE.replace("{svb}", STOCK_VS_BUFFER_AS_WRITTEN_SQL)


def render(sql: str, start: dt.date, end: dt.date) -> str:
    """Fill a window into one of the templates above."""
    return sql.replace("{start}", start.isoformat()).replace("{end}", end.isoformat())
