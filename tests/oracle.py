"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("product_dictionary", "product_dim", "buffers", "stock_snapshots",
          "purchase_prices", "purchase_lists", "landing_files", "stock_movements")


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.00000001")).normalize()) if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v


def rows_of(records, float_digits=9):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in records)


def diff(spark_df, con, sql, float_digits=9, show=5):
    """Counter differences (spark - duck, duck - spark) between the two results."""
    cols = spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()], float_digits)
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in cols], (names, cols)
    want = rows_of(rel.fetchall(), float_digits)
    extra = got - want
    missing = want - got
    return list(extra.items())[:show], list(missing.items())[:show], sum(got.values()), sum(want.values())


def assert_same(spark_df, con, sql, float_digits=9):
    extra, missing, n_got, n_want = diff(spark_df, con, sql, float_digits)
    assert not extra and not missing, f"spark {n_got} rows, duckdb {n_want}; extra {extra}; missing {missing}"
    return n_got
