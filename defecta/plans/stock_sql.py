"""Reference SQL (DuckDB dialect) for the stock-feed queries and input checks.

``{as_of}`` is a date and ``{as_of_ts}`` a wall-clock timestamp.
"""

from __future__ import annotations

import datetime as dt

_LOCATION_HALVES = """
SELECT CAST(snapshot_ts AS DATE) AS ddate, group_code, dept_id, storage_id, goods_group,
       CAST(SUM(amount - reserve) FILTER (WHERE hour(snapshot_ts) < 16) AS DECIMAL(18,4)) AS morning_available,
       CAST(SUM(amount - reserve) FILTER (WHERE hour(snapshot_ts) >= 16) AS DECIMAL(18,4)) AS evening_available,
       COUNT(*) FILTER (WHERE hour(snapshot_ts) < 16) AS morning_rows,
       COUNT(*) FILTER (WHERE hour(snapshot_ts) >= 16) AS evening_rows
FROM stock_snapshots GROUP BY 1, 2, 3, 4, 5
"""

MORNING_EVENING_DELTA_SQL = """
SELECT ddate, group_code, dept_id, storage_id, goods_group, morning_available, evening_available,
       CAST(evening_available - morning_available AS DECIMAL(18,4)) AS delta
FROM (""" + _LOCATION_HALVES + """) WHERE morning_rows > 0 AND evening_rows > 0
"""

STOCK_STREAM_DAILY_SQL = """
SELECT ddate, group_code, dept_id, storage_id, goods_group,
       CASE WHEN evening_rows > 0 THEN evening_available ELSE morning_available END AS available,
       evening_rows > 0 AS from_evening
FROM (""" + _LOCATION_HALVES + """)
"""

MULTI_SNAPSHOT_HALVES_SQL = """
SELECT CAST(snapshot_ts AS DATE) AS ddate,
       CASE WHEN hour(snapshot_ts) < 16 THEN 'morning' ELSE 'evening' END AS half,
       group_code, dept_id, storage_id, goods_group,
       COUNT(*) AS snapshots, COUNT(DISTINCT snapshot_ts) AS distinct_times
FROM stock_snapshots GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) >= 2
"""

STALE_STOCK_LOCATIONS_SQL = """
SELECT group_code, dept_id, storage_id, goods_group, MAX(snapshot_ts) AS last_snapshot_ts,
       CAST(DATE '{as_of}' - CAST(MAX(snapshot_ts) AS DATE) AS INTEGER) AS days_silent
FROM stock_snapshots WHERE CAST(snapshot_ts AS DATE) <= DATE '{as_of}'
GROUP BY 1, 2, 3, 4
HAVING DATE '{as_of}' - CAST(MAX(snapshot_ts) AS DATE) >= 3
"""

CURRENT_STOCK_SQL = """
WITH s AS (SELECT * FROM stock_snapshots WHERE snapshot_ts <= TIMESTAMP '{as_of_ts}'),
l AS (SELECT group_code, dept_id, storage_id, goods_group, MAX(snapshot_ts) AS last_ts FROM s GROUP BY 1, 2, 3, 4)
SELECT l.group_code, l.dept_id, l.storage_id, l.goods_group, l.last_ts,
       CAST(SUM(s.amount - s.reserve) AS DECIMAL(18,4)) AS available
FROM l JOIN s ON s.group_code = l.group_code AND s.dept_id = l.dept_id AND s.storage_id = l.storage_id
 AND s.goods_group = l.goods_group AND s.snapshot_ts = l.last_ts
GROUP BY 1, 2, 3, 4, 5
"""

STOCK_LOCATION_REGIONS_SQL = """
SELECT dept_id, storage_id,
       CASE WHEN dept_id IN (26, 126) OR (dept_id = 15 AND storage_id IN (36, 39)) THEN 'РС' ELSE 'ЦС' END AS region,
       storage_id IN (31, 34, 36, 39) AS in_scope, COUNT(*) AS snapshots
FROM stock_snapshots GROUP BY 1, 2
"""

DUPLICATE_SNAPSHOTS_SQL = """
SELECT snapshot_ts, group_code, dept_id, storage_id, goods_group, amount, reserve, COUNT(*) AS copies
FROM stock_snapshots GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING COUNT(*) >= 2
"""

PURCHASE_LIST_CONFLICTS_SQL = """
SELECT CAST(created_ts AS DATE) AS ddate, group_code, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE COALESCE(listed_shortage, 0) = 1) AS flagged_entries
FROM purchase_lists GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE COALESCE(listed_shortage, 0) = 1) > 0
   AND COUNT(*) FILTER (WHERE COALESCE(listed_shortage, 0) = 0) > 0
"""


def _repeated(table: str, cols: str) -> str:
    return f"SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {cols})"


INPUT_QUALITY_REPORT_SQL = f"""
SELECT table_name, check_name, CAST(failing AS BIGINT) AS failing FROM (
SELECT 'product_dictionary' AS table_name, 'null_item' AS check_name,
       (SELECT COUNT(*) FROM product_dictionary WHERE item_code IS NULL) AS failing
UNION ALL SELECT 'product_dictionary', 'placeholder_item',
       (SELECT COUNT(*) FROM product_dictionary WHERE item_code = '-')
UNION ALL SELECT 'product_dictionary', 'own_brand_variant',
       (SELECT COUNT(*) FROM product_dictionary
        WHERE brand_class <> 'СТМ' AND lower(trim(brand_class)) = lower('СТМ'))
UNION ALL SELECT 'product_dictionary', 'repeated_row',
       ({_repeated('product_dictionary', 'group_code, item_code, brand_class')})
UNION ALL SELECT 'product_dim', 'repeated_group', ({_repeated('product_dim', 'group_code')})
UNION ALL SELECT 'buffers', 'null_buffer',
       (SELECT COUNT(*) FROM buffers WHERE buffer_central IS NULL OR buffer_south IS NULL)
UNION ALL SELECT 'buffers', 'negative_buffer',
       (SELECT COUNT(*) FROM buffers WHERE buffer_central < 0 OR buffer_south < 0)
UNION ALL SELECT 'buffers', 'unknown_kind',
       (SELECT COUNT(*) FROM buffers WHERE buffer_kind IS NULL OR buffer_kind NOT IN ('DB', 'DB APT', 'Symphony'))
UNION ALL SELECT 'buffers', 'repeated_row',
       ({_repeated('buffers', 'ddate, group_code, buffer_central, buffer_south, buffer_kind')})
UNION ALL SELECT 'stock_snapshots', 'null_quantity',
       (SELECT COUNT(*) FROM stock_snapshots WHERE amount IS NULL OR reserve IS NULL)
UNION ALL SELECT 'stock_snapshots', 'reserve_above_amount',
       (SELECT COUNT(*) FROM stock_snapshots WHERE reserve > amount)
UNION ALL SELECT 'stock_snapshots', 'repeated_row',
       ({_repeated('stock_snapshots', 'snapshot_ts, group_code, dept_id, storage_id, goods_group, amount, reserve')})
UNION ALL SELECT 'purchase_prices', 'repeated_row',
       ({_repeated('purchase_prices', 'load_ts, ddate, item_code, price_gross, price_net')})
UNION ALL SELECT 'purchase_prices', 'conflicting_price',
       (SELECT COALESCE(SUM(n), 0) FROM (
            SELECT COUNT(*) AS n, COUNT(DISTINCT CAST(price_net AS VARCHAR) || '|' || CAST(price_gross AS VARCHAR)) AS k
            FROM purchase_prices GROUP BY item_code, ddate) WHERE k >= 2)
UNION ALL SELECT 'purchase_lists', 'null_flag',
       (SELECT COUNT(*) FROM purchase_lists WHERE listed_shortage IS NULL)
UNION ALL SELECT 'purchase_lists', 'repeated_row',
       ({_repeated('purchase_lists', 'created_ts, group_code, listed_shortage')})
)
"""


def render(sql: str, as_of: dt.date, as_of_ts: dt.datetime) -> str:
    return (sql.replace("{as_of_ts}", as_of_ts.strftime("%Y-%m-%d %H:%M:%S"))
            .replace("{as_of}", as_of.isoformat()))


# Days of cover over a window; {start} and {end} as in the mart templates.
DAYS_OF_COVER_SQL = """
WITH loc AS (
    SELECT CAST(snapshot_ts AS DATE) AS ddate, group_code, dept_id, storage_id, goods_group,
           SUM(CASE WHEN hour(snapshot_ts) >= 16 THEN amount - reserve END) AS ev,
           COUNT(CASE WHEN hour(snapshot_ts) >= 16 THEN 1 END) AS ev_rows,
           SUM(CASE WHEN hour(snapshot_ts) < 16 THEN amount - reserve END) AS mo
    FROM stock_snapshots
    WHERE CAST(snapshot_ts AS DATE) >= DATE '{start}' AND CAST(snapshot_ts AS DATE) < DATE '{end}'
      AND storage_id IN (31, 34, 36, 39) AND goods_group IN (7, 31, 26, 25)
      AND group_code IN (SELECT group_code FROM product_dictionary
                         WHERE brand_class = 'СТМ' AND item_code IS NOT NULL AND item_code <> '-')
    GROUP BY 1, 2, 3, 4, 5
),
r AS (
    SELECT ddate,
           CASE WHEN dept_id IN (26, 126) OR (dept_id = 15 AND storage_id IN (36, 39)) THEN 'РС' ELSE 'ЦС' END AS region,
           group_code,
           CAST(SUM(CASE WHEN goods_group IN (7, 31, 26, 25, 44)
                         THEN CASE WHEN ev_rows > 0 THEN COALESCE(ev, mo) ELSE mo END END) AS DECIMAL(18,4)) AS stock
    FROM loc
    GROUP BY 1, 2, 3
),
d AS (
    SELECT *,
           CASE WHEN lag(ddate) OVER w = ddate - 1 AND lag(stock) OVER w IS NOT NULL AND stock IS NOT NULL
                THEN GREATEST(lag(stock) OVER w - stock, 0) END AS drawdown
    FROM r
    WINDOW w AS (PARTITION BY region, group_code ORDER BY ddate)
),
s AS (
    SELECT ddate, region, group_code, stock,
           CAST(SUM(drawdown) OVER w7 AS DECIMAL(38,4)) AS drawdown_7d,
           COUNT(drawdown) OVER w7 AS drawdown_days
    FROM d
    WINDOW w7 AS (PARTITION BY region, group_code ORDER BY ddate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT *,
       CASE WHEN stock <= 0 THEN 0.0
            WHEN drawdown_7d > 0 THEN CAST(stock AS DOUBLE) * drawdown_days / CAST(drawdown_7d AS DOUBLE) END
           AS days_of_cover
FROM s
"""
