"""Reference SQL (DuckDB dialect) for the drop-folder queries and the mart table.

``{run_date}`` is the run date and ``{stamp}`` the run time as yyyy-MM-dd_HH-mm-ss.
"""

from __future__ import annotations

import datetime as dt

PENDING_WORKBOOKS_SQL = """
SELECT path, modificationTime, length
FROM landing_files
WHERE regexp_matches(path, '^/landing/prices/[^/]+$')
  AND suffix(path, '.xlsx')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~$')
  AND length > 0
"""

LATEST_WORKBOOK_SQL = """
SELECT * FROM (""" + PENDING_WORKBOOKS_SQL + """)
ORDER BY modificationTime DESC, path DESC
LIMIT 1
"""

ARCHIVE_LEDGER_SQL = """
SELECT f.path, f.modificationTime, f.length, f.content, DATE '{run_date}' AS run_date,
       regexp_extract(regexp_extract(f.path, '[^/]*$'), '^(\\.*[^.].*?)(\\.[^.]*)?$', 1)
       || '_{stamp}' ||
       regexp_extract(regexp_extract(f.path, '[^/]*$'), '^(\\.*[^.].*?)(\\.[^.]*)?$', 2) AS archive_name
FROM landing_files f JOIN (""" + LATEST_WORKBOOK_SQL + """) l ON l.path = f.path
"""

CURRENT_PRICES_SQL = """
SELECT item_code, ddate, load_ts, price_net, price_gross
FROM purchase_prices
QUALIFY row_number() OVER (PARTITION BY item_code
                           ORDER BY ddate DESC, load_ts DESC, price_net DESC, price_gross DESC) = 1
"""


def render(sql: str, run_ts: dt.datetime) -> str:
    return (sql.replace("{run_date}", run_ts.date().isoformat())
            .replace("{stamp}", run_ts.strftime("%Y-%m-%d_%H-%M-%S")))
