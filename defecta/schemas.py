"""Declared schemas of the source tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 4)

PRODUCT_DICTIONARY = T.StructType([
    T.StructField("group_code", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("brand_class", T.StringType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("group_code", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("concern_id", T.IntegerType()),
    T.StructField("concern_name", T.StringType()),
    T.StructField("main_concern_name", T.StringType()),
])

BUFFERS = T.StructType([
    T.StructField("ddate", T.DateType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("buffer_central", QTY),
    T.StructField("buffer_south", QTY),
    T.StructField("buffer_kind", T.StringType()),
])

STOCK_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("storage_id", T.IntegerType()),
    T.StructField("goods_group", T.IntegerType()),
    T.StructField("amount", QTY),
    T.StructField("reserve", QTY),
])

PURCHASE_PRICES = T.StructType([
    T.StructField("load_ts", T.TimestampNTZType()),
    T.StructField("ddate", T.DateType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("price_gross", QTY),
    T.StructField("price_net", QTY),
])

PURCHASE_LISTS = T.StructType([
    T.StructField("created_ts", T.TimestampNTZType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("listed_shortage", T.IntegerType()),
])

# The drop folder as Spark's binaryFile source lists it.
LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SHORTAGE_MART = T.StructType([
    T.StructField("ddate", T.DateType()),
    T.StructField("management", T.StringType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("concern_id", T.IntegerType()),
    T.StructField("concern_name", T.StringType()),
    T.StructField("main_concern_name", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("replenishment", T.IntegerType()),
    T.StructField("is_shortage", T.IntegerType()),
    T.StructField("db_label", T.StringType()),
    T.StructField("listed_shortage", T.IntegerType()),
    T.StructField("amount", QTY),
    T.StructField("buffer", QTY),
    T.StructField("price_net", QTY),
    T.StructField("price_gross", QTY),
])

ARCHIVE_LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("archive_name", T.StringType()),
])

STOCK_MOVEMENTS = T.StructType([
    T.StructField("ddate", T.DateType()),
    T.StructField("group_code", T.LongType()),
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("storage_id", T.IntegerType()),
    T.StructField("shipped", QTY),
])

# Rows decoded from a price sheet, before cleaning.
PRICE_SHEET_ROWS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("price_gross", QTY),
    T.StructField("price_net", QTY),
])

SOURCE_TABLES = {
    "product_dictionary": PRODUCT_DICTIONARY,
    "product_dim": PRODUCT_DIM,
    "buffers": BUFFERS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "purchase_prices": PURCHASE_PRICES,
    "purchase_lists": PURCHASE_LISTS,
    "landing_files": LANDING_FILES,
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL string of a schema, for documentation and SQL users."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
