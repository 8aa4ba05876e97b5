"""Reference SQL (DuckDB dialect) for the supply plans, written the literal way for the tests.

``{start}`` and ``{end}`` are the first day and the day after the last, as ISO dates.
"""

from __future__ import annotations

from defecta.plans.mart_sql import OWN_BRAND_PRODUCTS_SQL
from defecta.plans.prices_sql import PRICE_IN_FORCE_SQL
from defecta.plans.stock_sql import STOCK_STREAM_DAILY_SQL

_REGION = "CASE WHEN dept_id IN (26, 126) OR (dept_id = 15 AND storage_id IN (36, 39)) THEN 'РС' ELSE 'ЦС' END"

_COMMON = """
WITH own AS (""" + OWN_BRAND_PRODUCTS_SQL + """),
buf AS (
    SELECT ddate, region, group_code, MAX(buffer) AS buffer FROM (
        SELECT ddate, group_code, 'ЦС' AS region, buffer_central AS buffer FROM buffers
        UNION ALL SELECT ddate, group_code, 'РС', buffer_south FROM buffers)
    WHERE buffer > 0 AND ddate >= DATE '{start}' AND ddate < DATE '{end}' AND group_code IN (SELECT group_code FROM own)
    GROUP BY ALL),
stock AS (
    SELECT ddate, """ + _REGION + """ AS region, group_code, SUM(available) AS stock
    FROM (""" + STOCK_STREAM_DAILY_SQL + """)
    WHERE storage_id IN (31, 34, 36, 39) AND goods_group IN (7, 31, 26, 25) GROUP BY ALL),
flow AS (
    SELECT ddate, """ + _REGION + """ AS region, group_code, COALESCE(SUM(shipped), 0) AS outflow
    FROM stock_movements GROUP BY ALL),
known AS (
    SELECT b.*, COALESCE(s.stock, 0) AS stock FROM buf b LEFT JOIN stock s USING (ddate, region, group_code))
"""

_UNIT_PRICES = """
unit AS (
    SELECT o.group_code, f.ddate, MIN({'p': f.price_net, 'i': f.item_code}) AS best
    FROM own o JOIN (""" + PRICE_IN_FORCE_SQL + """) f USING (item_code) WHERE f.price_net > 0 GROUP BY ALL),
dim AS (SELECT group_code, MIN(concern_id) AS concern_id FROM product_dim GROUP BY 1)
"""

REPLENISHMENT_PLAN_SQL = _COMMON + "," + _UNIT_PRICES + """,
short AS (
    SELECT k.*, buffer - k.stock AS need,
           LEAST(buffer - k.stock, GREATEST(0, COALESCE((SELECT SUM(s.stock) FROM stock s
               WHERE s.ddate = k.ddate AND s.group_code = k.group_code AND s.region <> k.region), 0)
             - COALESCE((SELECT SUM(b.buffer) FROM buf b
               WHERE b.ddate = k.ddate AND b.group_code = k.group_code AND b.region <> k.region), 0))) AS transfer
    FROM known k WHERE k.stock < buffer)
SELECT s.group_code, region, concern_id, best.i AS item_code, buffer, stock, need, transfer, need - transfer AS to_order,
       best.p AS price_net, CAST((need - transfer) * best.p AS DECIMAL(38,8)) AS order_value
FROM short s LEFT JOIN dim USING (group_code) LEFT JOIN unit u ON u.group_code = s.group_code AND u.ddate = s.ddate
"""

SHORTAGE_CAUSES_SQL = _COMMON + """,
snaps AS (
    SELECT CAST(snapshot_ts AS DATE) AS ddate, group_code, """ + _REGION + """ AS region,
           storage_id IN (31, 34, 36, 39) AND goods_group IN (7, 31, 26, 25) AS counted, amount - reserve AS free,
           CASE WHEN amount IS NOT NULL THEN reserve END AS reserve, hour(snapshot_ts) >= 16 AS evening,
           MAX(hour(snapshot_ts) >= 16) OVER (PARTITION BY CAST(snapshot_ts AS DATE), group_code, dept_id, storage_id, goods_group) AS has_evening
    FROM stock_snapshots),
sums AS (
    SELECT ddate, region, group_code, COALESCE(SUM(free) FILTER (counted), 0) AS stock,
           COALESCE(SUM(reserve) FILTER (counted), 0) AS reserved, COALESCE(SUM(free) FILTER (NOT counted), 0) AS outside,
           COUNT(*) FILTER (counted) AS n
    FROM snaps WHERE evening = has_evening GROUP BY ALL),
full_rows AS (
    SELECT b.ddate, b.region, b.group_code, b.buffer, COALESCE(s.stock, 0) AS stock, COALESCE(s.reserved, 0) AS reserved,
           COALESCE(s.outside, 0) AS outside, COALESCE(o.stock, 0) AS elsewhere, COALESCE(s.n, 0) AS n
    FROM buf b LEFT JOIN sums s USING (ddate, region, group_code)
    LEFT JOIN sums o ON o.ddate = b.ddate AND o.group_code = b.group_code AND o.region <> b.region)
SELECT ddate, region, group_code, buffer, stock, reserved, outside, elsewhere,
       CASE WHEN n = 0 AND (region, group_code) IN (SELECT (region, group_code) FROM sums WHERE n > 0) THEN 'missing_snapshot'
            WHEN (stock + reserved) * 3 >= buffer THEN 'reserved' WHEN (stock + outside) * 3 >= buffer THEN 'outside'
            WHEN (stock + elsewhere) * 3 >= buffer THEN 'other_region' ELSE 'no_stock' END AS cause
FROM full_rows WHERE stock * 3 < buffer
"""

LOST_OUTFLOW_SQL = _COMMON + """,
days AS (
    SELECT k.group_code, k.region, stock * 3 < buffer AS short, COALESCE(outflow, 0) AS outflow
    FROM known k LEFT JOIN flow USING (ddate, region, group_code)),
pairs AS (
    SELECT group_code, region, COUNT(*) FILTER (short) AS short_days, COUNT(*) FILTER (NOT short) AS covered_days,
           COALESCE(SUM(outflow) FILTER (short), 0) AS short_outflow, COALESCE(SUM(outflow) FILTER (NOT short), 0) AS covered_outflow
    FROM days GROUP BY ALL)
SELECT *, CAST(CASE WHEN covered_days > 0 THEN CAST(GREATEST(0, (CAST(20000 * (covered_outflow * short_days - short_outflow * covered_days)
              AS HUGEINT) + 100 * covered_days) // (200 * covered_days)) AS DECIMAL(30,2)) / 100 END AS DECIMAL(30,2)) AS lost_quantity
FROM pairs WHERE short_days > 0
"""

PRICE_CHANGE_COST_SQL = _COMMON + "," + _UNIT_PRICES + """,
moved AS (
    SELECT date_trunc('week', m.ddate)::DATE AS week_start, concern_id, COALESCE(shipped, 0) AS shipped, best.p AS unit,
           (SELECT MIN({'d': f.ddate, 'p': f.best.p}).p FROM unit f WHERE f.group_code = m.group_code) AS base
    FROM stock_movements m LEFT JOIN unit u ON u.group_code = m.group_code AND u.ddate = m.ddate LEFT JOIN dim ON dim.group_code = m.group_code
    WHERE m.group_code IN (SELECT group_code FROM own) AND m.ddate >= DATE '{start}' AND m.ddate < DATE '{end}')
SELECT week_start, concern_id, COALESCE(SUM(shipped) FILTER (unit IS NOT NULL), 0) AS quantity,
       COALESCE(SUM(shipped * unit), 0) AS cost, COALESCE(SUM(shipped * base) FILTER (unit IS NOT NULL), 0) AS base_cost,
       COALESCE(SUM(shipped * unit), 0) - COALESCE(SUM(shipped * base) FILTER (unit IS NOT NULL), 0) AS price_effect,
       COALESCE(SUM(shipped) FILTER (unit IS NULL), 0) AS unpriced_quantity
FROM moved GROUP BY ALL
"""

# Runs of three days, of which 5% may end short.
BUFFER_PROPOSAL_SQL = _COMMON + """,
flows AS (SELECT * FROM flow WHERE ddate >= DATE '{start}' AND ddate < DATE '{end}' AND group_code IN (SELECT group_code FROM own)),
pairs AS (
    SELECT group_code, region FROM flows UNION SELECT group_code, region FROM buf WHERE ddate = DATE '{end}' - 1),
days AS (
    SELECT p.*, d.ddate::DATE AS ddate, COALESCE(outflow, 0) AS outflow, k.buffer, k.stock * 3 < k.buffer AS short
    FROM pairs p, generate_series(DATE '{start}', DATE '{end}' - 1, INTERVAL 1 DAY) d(ddate)
    LEFT JOIN flows f ON f.group_code = p.group_code AND f.region = p.region AND f.ddate = d.ddate
    LEFT JOIN known k ON k.group_code = p.group_code AND k.region = p.region AND k.ddate = d.ddate),
means AS (
    SELECT group_code, region, CAST(sign(SUM(outflow)) * ((CAST(20000 * abs(SUM(outflow)) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)))
           AS DECIMAL(30,4)) / 10000 AS mean
    FROM days WHERE NOT short GROUP BY ALL),
raised AS (
    SELECT d.*, CASE WHEN short THEN GREATEST(outflow, COALESCE(CAST(mean AS DECIMAL(30,4)), outflow)) ELSE outflow END AS wanted
    FROM days d LEFT JOIN means USING (group_code, region)),
runs AS (
    SELECT a.group_code, a.region, a.ddate, SUM(b.wanted) AS need
    FROM raised a JOIN raised b ON a.group_code = b.group_code AND a.region = b.region AND b.ddate BETWEEN a.ddate AND a.ddate + 2
    GROUP BY ALL HAVING COUNT(*) = 3),
bounds AS (
    SELECT r.*, COALESCE(b.buffer, 0) AS current_buffer, CAST(GREATEST(0, CEIL(need * 3 / 2)) AS BIGINT) AS least,
           ROW_NUMBER() OVER (PARTITION BY r.group_code, r.region ORDER BY need DESC) AS place, COUNT(*) OVER (PARTITION BY r.group_code, r.region) AS n
    FROM runs r LEFT JOIN buf b ON b.group_code = r.group_code AND b.region = r.region AND b.ddate = DATE '{end}' - 1)
SELECT group_code, region, current_buffer, COUNT(*) FILTER ((current_buffer - need) * 3 < current_buffer) AS short_runs,
       MAX(least) FILTER (place > n * 5 // 100) AS proposed_buffer
FROM bounds GROUP BY ALL
"""

# Stock is summed anew at each midnight and snapshot from the snapshots that hold at that moment.
SHORTAGE_HOURS_SQL = _COMMON + """,
levels AS (
    SELECT group_code, dept_id, storage_id, goods_group, """ + _REGION + """ AS region, snapshot_ts AS since, COALESCE(SUM(amount - reserve), 0) AS level
    FROM stock_snapshots WHERE storage_id IN (31, 34, 36, 39) AND goods_group IN (7, 31, 26, 25) AND snapshot_ts < DATE '{end}' GROUP BY ALL),
holding AS (
    SELECT *, LEAD(since) OVER (PARTITION BY group_code, dept_id, storage_id, goods_group ORDER BY since) AS until FROM levels),
moments AS (
    SELECT ddate, region, group_code, buffer, ddate::TIMESTAMP AS moment FROM buf
    UNION SELECT b.ddate, b.region, b.group_code, b.buffer, since FROM buf b
    JOIN levels l ON l.group_code = b.group_code AND l.region = b.region AND since::DATE = b.ddate),
sums AS (
    SELECT m.ddate, m.region, m.group_code, m.buffer, m.moment, COALESCE(SUM(level), 0) AS stock, COUNT(level) > 0 AS seen
    FROM moments m LEFT JOIN holding h ON h.group_code = m.group_code AND h.region = m.region AND h.since <= m.moment AND (until IS NULL OR until > m.moment)
    GROUP BY ALL),
spans AS (
    SELECT *, epoch(COALESCE(LEAD(moment) OVER (PARTITION BY ddate, region, group_code ORDER BY moment), ddate + INTERVAL 1 DAY) - moment) / 3600 AS hours FROM sums)
SELECT ddate, region, group_code, buffer, COALESCE(SUM(hours) FILTER (stock * 3 < buffer), 0) AS short_hours,
       COALESCE(SUM(hours) FILTER (stock * 3 < buffer AND NOT seen), 0) AS unseen_hours, MIN(stock) AS lowest_stock
FROM spans GROUP BY ALL
"""
