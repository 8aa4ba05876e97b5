"""Reference SQL (DuckDB dialect) for the price-history queries.

``{start}`` and ``{end}`` bound the span of days, as in ``mart_sql``.
"""

from __future__ import annotations

from defecta.plans import mart_sql

PRICE_IN_FORCE_SQL = """
WITH items AS (SELECT DISTINCT item_code FROM (""" + mart_sql.OWN_BRAND_PRODUCTS_SQL + """)),
g AS (SELECT item_code, CAST(d AS DATE) AS ddate
      FROM items, range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)),
p AS (""" + mart_sql.PRICE_PER_DAY_SQL + """)
SELECT g.item_code, g.ddate, p.ddate AS price_date, p.load_ts,
       CAST(p.price_net AS DECIMAL(18,4)) AS price_net, CAST(p.price_gross AS DECIMAL(18,4)) AS price_gross
FROM g ASOF LEFT JOIN p ON p.item_code = g.item_code AND g.ddate >= p.ddate
"""

PRICE_INTERVALS_SQL = """
SELECT item_code, ddate AS valid_from,
       lead(ddate) OVER (PARTITION BY item_code ORDER BY ddate) AS valid_to,
       load_ts, price_net, price_gross
FROM (""" + mart_sql.PRICE_PER_DAY_SQL + """)
"""

PRICE_CHANGES_SQL = """
WITH iv AS (SELECT item_code, valid_from, price_net,
                   lag(valid_from) OVER (PARTITION BY item_code ORDER BY valid_from) AS prev_date,
                   lag(price_net) OVER (PARTITION BY item_code ORDER BY valid_from) AS prev_net
            FROM (""" + PRICE_INTERVALS_SQL + """))
SELECT item_code, valid_from AS ddate, prev_date, prev_net, price_net,
       CASE WHEN prev_net <> 0 THEN CAST(price_net AS DOUBLE) / CAST(prev_net AS DOUBLE) - 1 END AS change_ratio
FROM iv WHERE prev_date IS NOT NULL AND price_net <> prev_net
"""

PRICE_CONFLICTS_SQL = """
SELECT item_code, ddate, COUNT(*) AS price_rows,
       COUNT(DISTINCT CAST(price_net AS VARCHAR) || '|' || CAST(price_gross AS VARCHAR)) AS distinct_prices,
       MIN(price_net) AS min_net, MAX(price_net) AS max_net
FROM purchase_prices GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

PRICE_ANOMALIES_SQL = """
SELECT * FROM (
    SELECT load_ts, ddate, item_code, price_gross, price_net,
           CASE WHEN price_net = 0 THEN 'zero_net'
                WHEN price_gross = 0 THEN 'zero_gross'
                WHEN price_gross < price_net THEN 'gross_below_net'
                WHEN NOT EXISTS (SELECT 1 FROM product_dictionary d WHERE d.item_code = p.item_code)
                     THEN 'unknown_item' END AS reason
    FROM purchase_prices p)
WHERE reason IS NOT NULL
"""

UNPRICED_BUFFERED_ITEMS_SQL = """
WITH t AS (SELECT DISTINCT ddate, item_code FROM (""" + mart_sql.BUFFER_TARGETS_SQL + """)),
f AS (SELECT item_code, MIN(ddate) AS first_price_date FROM purchase_prices GROUP BY 1)
SELECT t.ddate, t.item_code, f.first_price_date
FROM t LEFT JOIN f ON f.item_code = t.item_code
WHERE f.first_price_date IS NULL OR f.first_price_date > t.ddate
"""

PRICE_COVERAGE_BY_CONCERN_SQL = """
WITH ci AS (SELECT DISTINCT d.concern_id, p.item_code
            FROM (""" + mart_sql.OWN_BRAND_PRODUCTS_SQL + """) p JOIN product_dim d ON d.group_code = p.group_code),
f AS (SELECT item_code, MIN(ddate) AS first_price_date FROM purchase_prices GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS ddate FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d))
SELECT days.ddate, ci.concern_id, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE f.first_price_date <= days.ddate) AS priced_items,
       CAST(COUNT(*) FILTER (WHERE f.first_price_date <= days.ddate) AS DOUBLE) / COUNT(*) AS coverage
FROM ci CROSS JOIN days LEFT JOIN f ON f.item_code = ci.item_code
GROUP BY 1, 2
"""
