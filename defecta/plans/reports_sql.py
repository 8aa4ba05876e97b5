"""Reference SQL (DuckDB dialect) for the mart reports.

``{mart}`` stands for the mart over the reporting span and ``{svb}`` for the
stock-vs-buffer rows of the span; ``render`` fills both in from the mart
templates, with the window ``{start}``..``{end}``.
"""

from __future__ import annotations

import datetime as dt

from defecta.plans import mart_sql

# The mart over the span, as a backfill leaves it.
MART_SQL = "{mart}"

SHORTAGE_RATE_BY_CONCERN_SQL = """
SELECT ddate, concern_id, management, COUNT(*) AS mart_rows,
       COUNT(*) FILTER (WHERE is_shortage = 1) AS shortage_rows,
       CAST(COUNT(*) FILTER (WHERE is_shortage = 1) AS DOUBLE) / COUNT(*) AS shortage_rate
FROM ({mart}) m
GROUP BY 1, 2, 3
"""

BUFFER_FILL_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', ddate) AS DATE) AS week_start, concern_id, COUNT(*) AS buffers,
       COUNT(*) FILTER (WHERE amount >= buffer) AS covered,
       CAST(COUNT(*) FILTER (WHERE amount >= buffer) AS DOUBLE) / COUNT(*) AS fill_rate
FROM (SELECT DISTINCT ddate, concern_id, group_code, management, replenishment, amount, buffer FROM ({mart}) r) m
GROUP BY 1, 2
"""

CONCERN_ROLLUP_SQL = """
WITH m AS ({mart}),
c AS (SELECT ddate, main_concern_name, concern_name, group_code, item_code, MAX(is_shortage) AS s
      FROM m GROUP BY 1, 2, 3, 4, 5),
p AS (SELECT ddate, main_concern_name, group_code, item_code, MAX(is_shortage) AS s
      FROM m GROUP BY 1, 2, 3, 4),
t AS (SELECT ddate, group_code, item_code, MAX(is_shortage) AS s FROM m GROUP BY 1, 2, 3)
SELECT ddate, 'concern' AS level, main_concern_name, concern_name,
       COUNT(*) AS products, COUNT(*) FILTER (WHERE s = 1) AS short_products
FROM c GROUP BY 1, 3, 4
UNION ALL
SELECT ddate, 'main', main_concern_name, CAST(NULL AS VARCHAR), COUNT(*), COUNT(*) FILTER (WHERE s = 1)
FROM p GROUP BY 1, 3
UNION ALL
SELECT ddate, 'total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), COUNT(*), COUNT(*) FILTER (WHERE s = 1)
FROM t GROUP BY 1
"""

SHORTAGE_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT group_code, management, ddate FROM ({mart}) m WHERE is_shortage = 1),
r AS (SELECT *, ddate - CAST(row_number() OVER (PARTITION BY group_code, management ORDER BY ddate) AS INTEGER) AS grp
      FROM d)
SELECT group_code, management, MIN(ddate) AS start_date, MAX(ddate) AS end_date,
       CAST(MAX(ddate) - MIN(ddate) + 1 AS INTEGER) AS days
FROM r GROUP BY group_code, management, grp
"""

NEWLY_SHORT_ITEMS_SQL = """
WITH d AS (SELECT ddate, group_code, management, item_code, MAX(is_shortage) AS s
           FROM ({mart}) m GROUP BY 1, 2, 3, 4)
SELECT c.ddate, c.group_code, c.management, c.item_code
FROM d c JOIN d p
  ON p.ddate = c.ddate - 1 AND p.group_code = c.group_code AND p.management = c.management
 AND p.item_code IS NOT DISTINCT FROM c.item_code
WHERE c.s = 1 AND p.s = 0
"""

LISTED_VS_COMPUTED_SQL = """
SELECT ddate, listed_shortage, is_shortage, COUNT(*) AS mart_rows
FROM ({mart}) m GROUP BY 1, 2, 3
"""

TOP_SHORT_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY short_days DESC, group_code) AS INTEGER) AS place,
       group_code, short_days
FROM (SELECT group_code, COUNT(DISTINCT ddate) AS short_days
      FROM ({mart}) m WHERE is_shortage = 1 GROUP BY group_code)
QUALIFY place <= 20
"""

MART_DAY_SUMMARY_SQL = """
SELECT ddate, management, COUNT(*) AS mart_rows,
       COUNT(*) FILTER (WHERE is_shortage = 1) AS shortage_rows,
       COUNT(*) FILTER (WHERE listed_shortage = 1) AS listed_rows,
       COUNT(*) FILTER (WHERE price_net = 0 AND price_gross = 0) AS unpriced_rows,
       CAST(SUM(amount) AS DECIMAL(38,4)) AS amount_sum,
       CAST(SUM(buffer) AS DECIMAL(38,4)) AS buffer_sum
FROM ({mart}) m GROUP BY 1, 2
"""

BUFFERS_WITHOUT_STOCK_SQL = """
SELECT t.ddate, t.region, t.management, t.group_code, t.item_code, t.buffer
FROM ({targets}) t
WHERE NOT EXISTS (SELECT 1 FROM ({regional}) r
                  WHERE r.ddate = t.ddate AND r.group_code = t.group_code AND r.region = t.region)
"""

TRANSFER_CANDIDATES_SQL = """
WITH s AS ({svb})
SELECT a.ddate, a.group_code, a.item_code,
       a.management AS short_management, a.amount AS short_amount, a.buffer AS short_buffer,
       b.management AS other_management, b.amount AS other_amount, b.buffer AS other_buffer
FROM s a JOIN s b
  ON a.ddate = b.ddate AND a.group_code = b.group_code AND a.item_code = b.item_code
 AND a.region <> b.region
WHERE a.is_shortage = 1 AND b.amount >= b.buffer
"""

UNMATCHED_BUFFER_GROUPS_SQL = """
WITH rows AS (SELECT group_code, COUNT(*) AS buffer_rows FROM buffers
              WHERE buffer_central > 0 OR buffer_south > 0 GROUP BY 1),
f AS (SELECT r.group_code, r.buffer_rows,
             EXISTS (SELECT 1 FROM (""" + mart_sql.OWN_BRAND_PRODUCTS_SQL + """) p WHERE p.group_code = r.group_code) AS in_dictionary,
             EXISTS (SELECT 1 FROM product_dim d WHERE d.group_code = r.group_code) AS in_dim
      FROM rows r)
SELECT * FROM f WHERE NOT (in_dictionary AND in_dim)
"""

PRODUCT_FANOUT_SQL = """
WITH i AS (SELECT group_code, COUNT(*) AS n FROM (""" + mart_sql.OWN_BRAND_PRODUCTS_SQL + """) GROUP BY 1),
d AS (SELECT group_code, COUNT(*) AS n FROM product_dim GROUP BY 1)
SELECT COALESCE(i.group_code, d.group_code) AS group_code,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS dictionary_items, CAST(COALESCE(d.n, 0) AS BIGINT) AS dim_rows
FROM i FULL JOIN d ON i.group_code = d.group_code
WHERE COALESCE(i.n, 0) >= 2 OR COALESCE(d.n, 0) >= 2
"""

STOCK_VALUE_AT_COST_SQL = """
WITH r AS ({regional}),
p AS (""" + mart_sql.PRICE_PER_DAY_SQL + """),
j AS (SELECT r.*, p.ddate AS price_date, p.price_net
      FROM r ASOF LEFT JOIN p ON p.item_code = r.item_code AND r.ddate >= p.ddate)
SELECT ddate, region,
       CAST(SUM(stock_total) AS DECIMAL(38,4)) AS stock_sum,
       CAST(SUM(CASE WHEN price_date IS NOT NULL THEN stock_total * price_net END) AS DECIMAL(38,8)) AS value_net,
       CAST(COALESCE(SUM(CASE WHEN price_date IS NULL THEN stock_total END), 0) AS DECIMAL(38,4)) AS unpriced_stock
FROM j GROUP BY 1, 2
"""

BUFFER_HISTORY_INTERVALS_SQL = """
WITH u AS (SELECT DISTINCT group_code, region, buffer, buffer_kind, ddate FROM (
             SELECT ddate, group_code, buffer_kind, 'ЦС' AS region, buffer_central AS buffer FROM buffers
             UNION ALL
             SELECT ddate, group_code, buffer_kind, 'РС' AS region, buffer_south AS buffer FROM buffers)
           WHERE buffer IS NOT NULL),
r AS (SELECT *, ddate - CAST(row_number() OVER (PARTITION BY group_code, region, buffer, buffer_kind
                                                ORDER BY ddate) AS INTEGER) AS grp FROM u)
SELECT group_code, region, CAST(buffer AS DECIMAL(18,4)) AS buffer, buffer_kind,
       MIN(ddate) AS valid_from, MAX(ddate) AS valid_to
FROM r GROUP BY group_code, region, buffer, buffer_kind, grp
"""


RULE_RECONCILIATION_SQL = """
WITH a AS (SELECT ddate, management, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_shortage = 1) AS s
           FROM ({mart}) GROUP BY 1, 2),
b AS (SELECT ddate, management, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_shortage = 1) AS s
      FROM ({mart_as_written}) GROUP BY 1, 2)
SELECT COALESCE(a.ddate, b.ddate) AS ddate, COALESCE(a.management, b.management) AS management,
       COALESCE(a.n, b.n) AS mart_rows, COALESCE(a.s, 0) AS intended_shortage_rows,
       COALESCE(b.s, 0) AS as_written_shortage_rows, COALESCE(b.s, 0) - COALESCE(a.s, 0) AS difference
FROM a FULL JOIN b ON a.ddate = b.ddate AND a.management = b.management
"""


def render(sql: str, start: dt.date, end: dt.date) -> str:
    """Fill the mart, stage templates and window into a report query."""
    filled = (sql.replace("{mart_as_written}", mart_sql.SHORTAGE_MART_AS_WRITTEN_SQL)
              .replace("{mart}", mart_sql.SHORTAGE_MART_SQL)
              .replace("{svb}", mart_sql.STOCK_VS_BUFFER_SQL)
              .replace("{targets}", mart_sql.BUFFER_TARGETS_SQL)
              .replace("{regional}", mart_sql.REGIONAL_STOCK_SQL))
    return mart_sql.render(filled, start, end)
